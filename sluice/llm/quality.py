"""Quality rules for documents: repetition inside a text, and lines that many
documents of one host share.

Lines are normalised and hashed.  A line above the limit for its host is
removed, and a document that loses most of its text this way is rejected.
Exact copies of a document count once.  Near copies count one by one, so they can
raise their own lines above the limit; for that case one of each group of near
copies keeps all its lines.  They are recognised by min-hashes of their five-word
windows, of which COPY_PERCENT must agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.expr import let, packed, row_key, window_hashes, with_text, words
from sluice.llm.store import Workspace

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COPY_PERCENT = 80
_HAS_WORD = r"[^\x20\x09-\x0D]"


def repeated_words(hashes: Column, n: int) -> Column:
    """How many words lie in ``n``-word windows whose hash occurs twice or more."""

    def covered(sorted_windows: Column) -> Column:
        k = F.size(sorted_windows)
        twice = F.filter(
            sorted_windows,
            lambda w, i: (w.h == F.get(sorted_windows, i - 1).h) | (w.h == F.get(sorted_windows, i + 1).h),
        )
        starts = F.array_sort(F.transform(F.when(k > 1, twice), lambda w: w.at))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(n), F.coalesce(F.get(s, i + 1) - at, F.lit(n)))),
            F.lit(0), lambda a, b: a + b,
        ))

    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))


def normal_line(line: Column) -> Column:
    """Lines that differ in case, spacing or digits only are the same line."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))


def _lines(text: Column) -> Column:
    """Hash and length of each distinct normalised line of a text."""
    lines = F.filter(F.transform(F.split(text, "\n"), normal_line), lambda s: s != "")
    return F.array_distinct(F.transform(lines, lambda s: F.struct(F.xxhash64(s).alias("line"), F.length(s).alias("chars"))))


def _bin(value: Column) -> Column:
    """The one of 128 ranges that a 32-bit hash lies in."""
    return F.shiftright(value, 25)


def min_hashes(hashes: Column) -> Column:
    """The least hash in each of 128 equal ranges, shortened to 32 bits; null
    without hashes.  Two texts agree on about as large a share of these as
    their windows have in common."""
    short = lambda h: F.shiftright(h, 32).cast("int")
    least = let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: ~_bin(short(h)).eqNullSafe(_bin(short(F.get(s, i - 1))))))
    return F.when(F.size(hashes) > 0, F.transform(least, short))


def measure(documents: DataFrame) -> DataFrame:
    """Per row: word and repetition counts, ``base_failed``, and the hashes that
    the comparison across documents needs."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        row_key().alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        let(words(text), lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            let(window_hashes(w, 5), lambda h: F.struct(
                repeated_words(h, 5).alias("n_repeat_words"), min_hashes(h).alias("sketch"),
            )).alias("windows"),
        )).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(F.filter(F.split(text, "\n"), lambda s: s.rlike(_HAS_WORD)),
            lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        _lines(text).alias("lines"),
    )
    n_words, n_repeat = F.col("w.n_words").cast("long"), F.col("w.windows.n_repeat_words").cast("long")
    return rows.select(
        "row", "host",
        n_words.alias("n_words"), F.col("w.word_chars").cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"),
        ((n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)).alias("base_failed"),
        F.when(F.col("w.windows.sketch").isNull(), F.xxhash64("row")).otherwise(F.xxhash64("host", "w.windows.sketch")).alias("node"),
        F.col("w.windows.sketch").alias("sketch"), "lines",
    )


def copy_groups(sketches: DataFrame, space: Workspace) -> DataFrame:
    """(node, component) of the texts that have near copies on their host, from
    distinct (node, host, sketch).

    Copies agree on all min-hashes of some of 32 bands.  Texts that share a band
    are compared with one of them, a different one for each band, so the work
    grows with the number of texts and not with its square.
    """
    band = lambda h: F.shiftright(h, 27)
    keys = F.filter(
        F.transform(F.sequence(F.lit(-16), F.lit(15)), lambda b: F.struct(b.alias("band"), F.filter("sketch", lambda h: band(h) == b).alias("part"))),
        lambda k: F.size(k.part) > 0)
    keyed = space.keep(
        sketches.select("node", "host", F.explode(keys).alias("k")).select("node", F.xxhash64("host", "k.band", "k.part").alias("key")), "bands")
    hubs = keyed.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", "key"), "node")).alias("least"), F.count("*").alias("n"))
    pairs = (
        keyed.join(hubs.where("n > 1").select("key", F.col("least.node").alias("hub")), "key")
        .where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    )
    side = lambda name: sketches.select(F.col("node").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    shared = F.size(F.array_intersect("a_sketch", "b_sketch"))
    either = F.size(F.array_union(F.transform("a_sketch", _bin), F.transform("b_sketch", _bin)))
    links = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * shared >= COPY_PERCENT * either)
    return components(links.select("a", "b"), space, "copies")


def removed_lines(measured: DataFrame, max_documents: int, space: Workspace) -> DataFrame:
    """(row, removed) with hash and length of the row's lines that more than
    ``max_documents`` documents of its host have.  One document of each group of
    near copies is left out, and so keeps them."""
    lines = measured.select("host", "node", "row", F.explode("lines").alias("l")).select("host", "node", "row", "l.line", "l.chars")
    too_many = lambda df: df.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "line")
    # Lines in too few rows are in too few documents as well.
    documents = lines.select("host", "line", "node").join(too_many(lines), ["host", "line"]).distinct()
    found = space.keep(lines.join(too_many(documents), ["host", "line"]), "found")
    sketches = measured.where("sketch is not null").join(found.select("node").distinct(), "node", "left_semi")
    sketches = space.keep(sketches.groupBy("node").agg(F.first("host").alias("host"), F.first("sketch").alias("sketch")), "sketches")
    first = copy_groups(sketches, space).where("node = component").select("node")
    return found.join(first, "node", "left_anti").groupBy("row").agg(F.collect_set(F.struct("line", "chars")).alias("removed"))


def judge_documents(documents: DataFrame, max_documents: int = 20, min_left_percent: int = 20) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, source): doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, and
    removed_lines, the hashes of its lines above the host's limit.

    ``kept`` is false where the rules on the text itself fail, or where less
    than ``min_left_percent`` of the lines' characters remain.  Of a group of near
    copies one document keeps all its lines and is not rejected for them.  A null text is
    an empty one and fails; a null source is a host of its own.  Rows without a
    doc_id, and different rows that repeat one, are judged one by one.
    """
    return _judge(documents, max_documents, min_left_percent).select("row.doc_id", "*").drop("row")


def _judge(documents: DataFrame, max_documents: int = 20, min_left_percent: int = 20) -> DataFrame:
    """The same by ``row`` instead of doc_id."""
    space = Workspace(documents, "quality")
    measured = space.keep(measure(documents), "measured")
    removed = removed_lines(measured, max_documents, space)
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)
    chars = total(F.col("lines.chars"))
    depleted = 100 * (chars - F.coalesce(total(F.col("removed.chars")), F.lit(0))) < min_left_percent * chars
    return measured.join(removed, "row", "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"), F.col("removed.line").alias("removed_lines"),
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their lines above the limits.
    ``n_chars`` follows the text; all columns and repeated rows stay."""
    judged = _judge(documents).where("kept").select("row", "removed_lines").dropDuplicates(["row"])
    old = F.col("document.text")
    lines = F.filter(F.split(old, "\n"), lambda s: ~F.array_contains("removed_lines", F.xxhash64(normal_line(s))))
    text = F.when(F.col("removed_lines").isNull(), old).otherwise(F.array_join(lines, "\n"))
    return packed(documents).join(judged, "row").select("document", text.alias("text")).select(with_text(documents))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
