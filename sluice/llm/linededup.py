"""Removal of repeated passages, found as windows of three lines.

Every three consecutive lines with a word form a window.  Where a window's
lines occurred before (in a smaller doc_id, or earlier in the same document),
the positions it covers are removed; overlapping windows merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expr import let, packed, row_key, with_text
from sluice.llm.store import Workspace

WINDOW = 3


def _windows(text: Column) -> Column:
    """Hash and line positions of each window; lines are compared without
    surrounding white space, and blank lines are passed over."""
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda s, i: F.struct(F.trim(F.regexp_replace(s, r"[\x09-\x0D]", " ")).alias("s"), i.alias("at"))),
        lambda x: x.s != "",
    )
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(x.s).alias("h"), x["at"].alias("at")))
    return let(hashed, lambda x: F.when(F.size(x) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(x) - (WINDOW - 1)),
        lambda i: let(F.slice(x, i, WINDOW), lambda w: F.struct(F.xxhash64(w.h).alias("window"), w["at"].alias("at"))),
    )))


def _cut(documents: DataFrame) -> DataFrame:
    """(document, text, n_lines, n_removed_lines): each row, and what is left of
    its text."""
    space = Workspace(documents, "linededup")
    windows = space.keep(
        documents.select(row_key().alias("row"), F.explode(_windows(F.col("text").cast("string"))).alias("w"))
        .select("row", "w.window", "w.at").distinct(),
        "windows",
    )
    place = F.struct("row", F.col("at")[0])
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("window", "first")
    removed = (
        windows.join(first, "window").where(place > F.col("first"))
        .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("removed"))
    )

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    lines = F.split("document.text", "\n")
    count = lambda items: F.when(items.isNull(), 0).otherwise(F.size(items)).cast("long")
    return packed(documents).join(removed, "row", "left").select(
        "document",
        F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(let(lines, rest)).alias("text"),
        count(lines).alias("n_lines"),
        count(F.col("removed")).alias("n_removed_lines"),
    )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text), with all its columns:
    the text without lines that belong to a repeated window, and n_lines and
    n_removed_lines (long), which replace columns of these names.

    A null text stays null; documents with fewer than three lines with words
    stay as they are.  A later copy of a whole document keeps its row, with
    what no repeated window covers.  Rows without a doc_id come first.
    Different rows that repeat a doc_id are ordered by a hash of their text;
    equal rows count as one.
    """
    counts = ["n_lines", "n_removed_lines"]
    return _cut(documents).select(*with_text(documents.drop(*counts)), *counts)


def keep_first_passages(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, with their own columns.  One that
    loses every word was a copy of earlier passages and goes."""
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return _cut(documents).where((F.col("n_removed_lines") == 0) | has_word).select(with_text(documents))


def documents_without_repeated_lines(spark, tables_dir: str) -> DataFrame:
    """Every document's id, line counts and remaining text."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
