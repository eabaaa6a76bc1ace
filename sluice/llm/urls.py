"""Allow and block decisions for URLs.

A list of host and path rules decides the URLs it covers.  Gradient-boosted
trees, trained on those decided URLs, judge all others by lexical features:
lengths, depth, digit ratio, character entropy, parameter count, and how often
decided URLs with the same host suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expr import let

# (host and path prefix, verdict)
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
FEATURES = (
    "n_chars", "host_chars", "host_labels", "depth", "path_chars", "digit_ratio",
    "entropy", "n_parameters", "has_fragment", "suffix_rate", "suffix_seen",
)
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, ASCII letters in small; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """Path up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution."""
    n = F.greatest(F.length(text), F.lit(1))

    def bits(c: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
        return -share * F.log2(share)

    chars = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(F.transform(chars, bits), F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and
    whose path starts the URL's path; null where none fits."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _features(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return pages.withColumns({
        "n_chars": F.length(url),
        "host_chars": F.length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.length(F.regexp_replace("path", "[^/]", "")),
        "path_chars": F.length("path"),
        "digit_ratio": _count(url, "[0-9]") / n,
        "entropy": let(url, entropy),
        "n_parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "suffix": F.regexp_extract("host", r"([^.]*\.[^.]*)\z", 1),
    })


def judge_urls(pages: DataFrame, rules=RULES, max_training_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule,
    verdict, and blocked_score, the model's probability of ``block`` (null
    where a rule decides).

    The model is fitted on at most ``max_training_rows`` decided URLs, chosen
    by hash, and applied to all others.  A null or odd URL has an empty host
    and path and is judged like any other.  Where the decided URLs show fewer
    than two verdicts, no model can be fitted and the rest is allowed.
    """
    verdicts = dict(rules)
    url = F.col("url").cast("string")
    pages = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in verdicts.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    rows = _features(pages).withColumn("decided", decided)

    sample = (
        rows.where("decided is not null")
        .withColumn("label", (F.col("decided") == "block").cast("double"))
        .orderBy(F.xxhash64("url", F.lit(seed)), "page_id").limit(max_training_rows)
    ).cache()
    # One row per suffix in the bounded sample.
    rates = sample.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate"),
        F.log1p(F.count("*").cast("double")).alias("suffix_seen"),
    )
    with_rates = lambda df: df.join(F.broadcast(rates), "suffix", "left").fillna({"suffix_rate": 0.5, "suffix_seen": 0.0})
    out = ["page_id", "host", "path", "rule"]
    if sample.select("label").distinct().count() < 2:
        return rows.select(*out, F.coalesce("decided", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("blocked_score"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, stepSize=0.2, seed=seed, cacheNodeIds=False)
    model = trees.fit(assembler.transform(with_rates(sample)).select("features", "label").coalesce(2))
    judged = model.transform(assembler.transform(with_rates(rows)))
    score = F.when(F.col("decided").isNull(), vector_to_array("probability")[1])
    return judged.select(
        *out,
        F.coalesce("decided", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("blocked_score"),
    )


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
