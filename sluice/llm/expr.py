"""Column expressions on whole texts, made of SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space and 0x09-0x0D.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once.  A lambda that refers to
    an outer expression would evaluate it again for each element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def window_hashes(items: Column, n: int) -> Column:
    """Hashes of the ``n``-item windows of an array column, in order; an empty
    array where there are fewer items."""
    return F.when(
        F.size(items) >= n,
        F.transform(F.sequence(F.lit(1), F.size(items) - (n - 1)), lambda i: F.xxhash64(F.slice(items, i, n))),
    ).otherwise(F.array().cast("array<bigint>"))


def packed(documents: DataFrame) -> DataFrame:
    """(row, document): all columns of ``documents`` in one struct, so that they
    clash with no other name, and a key that tells rows apart even where doc_id
    is null or repeated.  Equal rows share the key."""
    return documents.select(row_key().alias("row"), F.struct("*").alias("document"))


def row_key() -> Column:
    return F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("content"))


def numbered(documents: DataFrame) -> DataFrame:
    """The same with the key as one number, never null."""
    return packed(documents).select(F.xxhash64("row").alias("row"), "document")


def with_text(documents: DataFrame) -> list[Column]:
    """The columns of ``documents`` out of ``document``, with what is now in the
    column ``text``; ``n_chars``, where the table has it, follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return [(new[f.name].cast(f.dataType) if f.name in new else F.col("document")[f.name]).alias(f.name) for f in documents.schema]
