"""CSV files from content lines: records, headers and bound columns.

Records are cut from lines without gathering a file in one place.  A quote
opens a quoted value only at the start of a field, so for each line it is known
whether it ends inside a quoted value, once for each way it can begin.  Lines
are scanned in blocks under both beginnings; the blocks' results, one row each,
then settle which of the two holds.  A single huge file stays spread over many
tasks, and its rows are shuffled once.  Only records that really span several
lines are grouped, and each such group is one record.

Rules: the first record is the header; a leading byte-order mark and a
trailing carriage return are not data; blank lines outside quotes are skipped;
every value is a string; an unquoted empty field or ``""`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import csvtext as C

BLOCK_LINES = 4096
# Whole fields, each with its comma, then a quoted value that does not end.
_LEFT_OPEN = r'(?s)^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+$'


def ends_open(text: Column, begins_open: bool) -> Column:
    """Whether a quoted value is still open at the end of a line."""
    whole = F.concat(F.lit('"'), text) if begins_open else text
    return F.when(F.contains(text, F.lit('"')), whole.rlike(_LEFT_OPEN)).otherwise(F.lit(begins_open))


def _add_open_before(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``before_closed`` and ``before_open``: whether a quoted value is open
    before each row of its group, if the group begins closed or open.

    A row (``after_closed``, ``after_open``: its state afterwards, by the state
    before) keeps the state, swaps it or sets it.  The state is that of the last
    row that set one, swapped as often as rows since then did."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.sum((F.col("after_closed") & ~F.col("after_open")).cast("long")).over(earlier), F.lit(0))
    df = df.withColumn("_swaps", swaps)
    sets = F.col("after_closed") == F.col("after_open")
    mark = F.when(sets, F.col(order) * 2 + F.pmod(F.col("after_closed").cast("long") + F.col("_swaps"), F.lit(2)))
    df = df.withColumn("_set", F.max(mark).over(earlier))
    state = lambda begin: F.pmod(F.coalesce("_set", F.lit(begin)) + F.col("_swaps"), F.lit(2)) == 1
    return df.withColumns({"before_closed": state(0), "before_open": state(1)}).drop("_swaps", "_set")


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Cut ``(object_id, line_no, text)`` lines into CSV records.

    Returns ``object_id, record_no, first_line_no, raw, open_quote`` where
    ``record_no`` is 0 for the header and counts data records from 1, ``raw``
    is the record's text (lines joined by newline, carriage returns removed)
    and ``open_quote`` marks a record whose quote is still open at the end of
    the file.
    """
    at = lambda line_no: F.floor(F.col(line_no) / F.lit(block_lines)).alias("_block")
    first = lines.groupBy("object_id").agg(F.min("line_no").alias("_first")).select("object_id", "_first", at("_first"))
    t = F.regexp_replace("text", "\r$", "")
    # A file's first line is looked for in its own block only: no task gets a whole file.
    rows = lines.select("object_id", "line_no", "text", at("line_no")).join(first, ["object_id", "_block"], "left").select(
        "object_id",
        "line_no",
        F.when(F.col("line_no") == F.col("_first"), F.regexp_replace(t, "^\ufeff", "")).otherwise(t).alias("t"),
        "_block",
    )
    rows = rows.withColumns({"after_closed": ends_open(F.col("t"), False), "after_open": ends_open(F.col("t"), True)})
    block = ["object_id", "_block"]
    rows = _add_open_before(rows, block, "line_no")
    so_far = Window.partitionBy(*block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    begun = lambda before: F.sum((~F.col(before) & (F.col("t") != "")).cast("long")).over(so_far)
    rows = rows.withColumns({"_n_closed": begun("before_closed"), "_n_open": begun("before_open")})

    after = lambda before: F.when(F.col(before), F.col("after_open")).otherwise(F.col("after_closed"))
    blocks = rows.groupBy(*block).agg(
        F.max_by(after("before_closed"), "line_no").alias("after_closed"),
        F.max_by(after("before_open"), "line_no").alias("after_open"),
        F.max("_n_closed").alias("_all_closed"),
        F.max("_n_open").alias("_all_open"),
    )
    blocks = _add_open_before(blocks, ["object_id"], "_block").withColumnRenamed("before_closed", "_opens")
    earlier = Window.partitionBy("object_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    n = F.when(F.col("_opens"), F.col("_all_open")).otherwise(F.col("_all_closed"))
    blocks = blocks.select(*block, "_opens", F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias("_n_before"))

    p2 = (
        rows.join(blocks, block)
        .withColumn("open_before", F.when(F.col("_opens"), F.col("before_open")).otherwise(F.col("before_closed")))
        .withColumn("open_after", after("open_before"))
        .withColumn("record_no", F.col("_n_before") + F.when(F.col("_opens"), F.col("_n_open")).otherwise(F.col("_n_closed")) - 1)
        .filter(F.col("open_before") | (F.col("t") != ""))
        .withColumn("starts", ~F.col("open_before"))
    )
    single = F.col("starts") & ~F.col("open_after")
    one_line = p2.filter(single).select(
        "object_id",
        "record_no",
        F.col("line_no").alias("first_line_no"),
        F.col("t").alias("raw"),
        F.lit(False).alias("open_quote"),
    )
    parts = (
        p2.filter(~single)
        .groupBy("object_id", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "t", "open_after"))).alias("_ls"))
    )
    many = parts.select(
        "object_id",
        "record_no",
        F.col("_ls")[0]["line_no"].alias("first_line_no"),
        F.array_join(F.transform("_ls", lambda x: x["t"]), "\n").alias("raw"),
        F.element_at("_ls", -1)["open_after"].alias("open_quote"),
    )
    return one_line.unionByName(many)


def headers(recs: DataFrame) -> DataFrame:
    """``object_id, header`` (names as written, blank names as empty strings)."""
    return recs.filter(F.col("record_no") == 0).select("object_id", C.names("raw").alias("header"))


def data_records(recs: DataFrame, hdrs: DataFrame | None = None, first: int = 1) -> DataFrame:
    """Data records (from ``first`` = 0 on with the header record too) with their values and their file's header:
    ``object_id, record_no, first_line_no, raw, open_quote, values, header,
    n_fields, n_expected``."""
    hdrs = headers(recs) if hdrs is None else hdrs
    d = recs.filter(F.col("record_no") >= first).withColumn("values", C.values("raw"))
    return (
        d.join(hdrs, "object_id")
        .withColumn("n_fields", F.size("values"))
        .withColumn("n_expected", F.size("header"))
    )


def bind(data: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``columns`` by header name from parsed data records."""
    return data.select(*keep, *[C.bound("values", "header", c).alias(c) for c in columns])


def record_counts(recs: DataFrame) -> DataFrame:
    """``object_id, n_records`` (data records) for files with a header."""
    return recs.groupBy("object_id").agg(F.count(F.when(F.col("record_no") >= 1, 1)).alias("n_records"))


def header_text(header_col="header"):
    """Header names joined by commas (the exact header, for grouping)."""
    return F.array_join(F.col(header_col), ",")


def header_has_issue(header_col="header"):
    """True when a name is blank or two names are equal ignoring case."""
    h = F.col(header_col)
    blank = F.exists(h, lambda n: F.trim(n) == "")
    dup = F.size(F.array_distinct(F.transform(h, F.lower))) < F.size(h)
    return blank | dup
