"""Search for benchmark items inside documents.

An item is contained in a document when at least the given share of its
five-word shingles occurs there, however long the document is.

For an item of q shingles of which at most m
may be missing, its m + 1 smallest hashes (a bottom-k MinHash sketch) cannot
all be missing, so every document that contains the item shares a sketch hash
with it.  The sketch length follows the item's size; candidates found this way
are verified on the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expr import let, numbered, window_hashes
from sluice.llm.store import Workspace

SHINGLE = 5
MAX_BROADCAST_HASHES = 1_000_000


def plain_words(text: Column) -> Column:
    """Small-letter words without punctuation, so that quoting or layout does
    not hide an item."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(tokens: Column, width: int) -> Column:
    return F.when(F.size(tokens) >= width, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
        lambda i: F.array_join(F.slice(tokens, i, width), " "),
    )))


def item_sketches(benchmark: DataFrame, percent: int, width: int = SHINGLE) -> DataFrame:
    """(item_id, hash): the smallest hashes of each item, as many as its size
    needs."""
    hashes = F.array_sort(F.array_distinct(let(plain_words(F.col("text").cast("string")), lambda w: window_hashes(w, width))))
    q = F.size("hashes")
    missing = q - F.ceil(q * percent / 100).cast("int")
    return (
        benchmark.select("item_id", hashes.alias("hashes")).where("size(hashes) > 0")
        .select("item_id", F.explode(F.slice("hashes", F.lit(1), missing + 1)).alias("hash"))
    )


def find_items(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item): each item of ``benchmark`` (item_id,
    text) that a row of ``documents`` (doc_id, text) contains to ``percent`` or
    more.  An item of fewer than five words is one shingle, so it is found where
    all its words follow each other.  Null texts, and items without words, are
    found nowhere.  Repeated rows give one result row.
    """
    width = F.least(F.size(plain_words(F.col("text").cast("string"))), F.lit(SHINGLE))
    sized = benchmark.select("item_id", "text", width.alias("width")).where("width > 0")
    # Each shingle width is a search of its own; there are five at most.
    widths = [r.width for r in sized.select("width").distinct().orderBy("width").collect()]
    found = [_find(documents, sized.where(F.col("width") == w), percent, w) for w in widths or [SHINGLE]]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0].groupBy("doc_id", "item_id").agg(F.max("n_shared").alias("n_shared"), F.max("n_item").alias("n_item"))


def _find(documents: DataFrame, benchmark: DataFrame, percent: int, width: int) -> DataFrame:
    space = Workspace(documents, "decontaminate")
    sketches = space.keep(item_sketches(benchmark, percent, width), "sketches")
    n, highest = sketches.agg(F.count("*"), F.max("hash")).first()
    text = F.col("text").cast("string")
    in_reach = F.filter(let(plain_words(text), lambda w: window_hashes(w, width)), lambda h: h <= F.lit(highest).cast("long"))
    # Items of equal sketch hash differ little; each document meets a hash once.
    hashes = documents.select("doc_id", F.explode(in_reach).alias("hash"))
    # Beyond the size that is safe to send to every task, Spark shuffles both sides.
    known = F.broadcast(sketches) if n <= MAX_BROADCAST_HASHES else sketches
    pairs = space.keep(hashes.join(known, "hash").select("doc_id", "item_id").distinct(), "pairs")

    items = benchmark.select("item_id", _shingles(plain_words(text), width).alias("item")).where("item is not null").distinct()
    found = documents.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", let(plain_words(text), lambda w: _shingles(w, width)).alias("document"))
    return (
        found.join(pairs, "doc_id").join(items, "item_id")
        .select("doc_id", "item_id", F.size(F.array_intersect("item", "document")).alias("n_shared"), F.size("item").alias("n_item"))
        .where(F.col("n_shared") * 100 >= F.col("n_item") * percent)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item.  Rows without a doc_id, or
    that repeat one, are judged by their own text."""
    rows = numbered(documents)
    found = find_items(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_items(read("documents"), read("benchmark"))
