"""Whole-file JSON and XML documents from content lines.

A JSON file is never gathered in one row.  No JSON string contains a line break,
so each line shows by itself how many brackets it opens and closes.  A running
sum gives the depth at the end of each line, and where an array's top level shows
behind a comma the file can be cut.  The parts hold whole elements; tasks parse
them independently (:func:`json_parts`).

XML documents are assembled per file.  All parsing stays JVM-side
(``from_json``, ``json_array_length``, ``from_xml``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import running
from sluice.session import run_folder
from sluice.sources import fs

_BOM = "^\ufeff"
LINES_PER_BLOCK = 4096
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def texts(lines: DataFrame) -> DataFrame:
    """``object_id, text, n_lines, n_nonblank``: each file's text (lines in
    order, joined by newline, a leading byte-order mark removed)."""
    g = lines.groupBy("object_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_ls"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.trim("text") != "", 1)).alias("n_nonblank"),
    )
    return g.select(
        "object_id",
        F.regexp_replace(F.array_join(F.transform("_ls", lambda x: x["text"]), "\n"), _BOM, "").alias("text"),
        "n_lines",
        "n_nonblank",
    )


def is_one_json_value(text) -> Column:
    """True when the text, surrounding white space aside, is exactly one JSON
    value.  In brackets it must be an array of length one, and with another
    value behind it one of length two: text after a complete value would hide
    the second.  The parser takes strings in single quotes; JSON does not."""
    t = F.col(text) if isinstance(text, str) else text
    size = lambda end: F.json_array_length(F.concat(F.lit("["), t, F.lit(end)))
    single = F.contains(t, F.lit("'")) & F.contains(F.regexp_replace(t, _JSON_STRING, ""), F.lit("'"))
    return F.coalesce((size("]") == 1) & (size(",0]") == 2) & ~single, F.lit(False))


def json_parts(lines: DataFrame, path: str | None = None) -> DataFrame:
    """JSON files cut into parts of whole records: ``object_id, part, records``
    (JSON texts; null where the part is malformed), ``shape`` (array, object or
    scalar, by the file's first character) and ``ends`` (the value ends here).

    A part ends behind a line that leaves all brackets closed, or that ends with
    a comma between the elements of a top-level array.  So an array with many
    lines has many parts, a value in one line has one, and only an element that
    itself spans lines is put together.

    Lines and parts are written below ``path`` (a new run folder, if not given), so
    that each line is scanned and each part parsed once, however often they are used."""
    spark, path = lines.sparkSession, path or run_folder(lines.sparkSession, "json_parts")
    text = F.regexp_replace("text", rf"{_BOM}|\s+$", "")
    d = lines.filter(F.col("text").rlike(rf"{_BOM}?+\s*+\S")).select("object_id", "line_no", text.alias("text"))
    marks = F.regexp_replace("text", _JSON_STRING + r'|[^"\[\]{}]++|"', "")
    opened = F.length(F.regexp_replace(marks, r"[\]}]", ""))
    d.withColumn("_change", 2 * opened - F.length(marks)).write.mode("overwrite").parquet(f"{path}/lines")
    d = spark.read.parquet(f"{path}/lines")
    first = d.groupBy("object_id").agg(F.min_by(F.regexp_extract("text", r"^\s*(\S)", 1), "line_no").alias("_first"))
    d = d.join(first, "object_id")
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    d = running(d, ["object_id"], ["line_no"], block, {"_depth": ("sum", "_change", True)})
    closed = F.col("_depth") <= 0
    between = (F.col("_first") == "[") & (F.col("_depth") == 1) & F.endswith("text", F.lit(","))
    d = d.withColumn("_cut", (closed | between).cast("int"))
    d = running(d, ["object_id"], ["line_no"], block, {"part": ("sum", "_cut", False)})
    parts = d.groupBy("object_id", "part").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n").alias("text"),
        F.first("_first").alias("_first"), F.bool_or(closed).alias("ends"),
    )
    # What an array's part holds between the outer brackets and without its last comma.
    inner = F.when(F.col("part") == 0, F.regexp_replace("text", r"^\s*\[", "")).otherwise(F.col("text"))
    inner = F.when(F.col("ends"), F.regexp_replace(inner, r"\]$", "")).otherwise(F.regexp_replace(inner, ",$", ""))
    parts = parts.withColumn("_elements", F.when(F.col("_first") == "[", F.concat(F.lit("["), inner, F.lit("]"))))
    parts = parts.withColumn("_found", F.from_json("_elements", "array<string>"))
    found = F.col("_found")
    # Only a whole array may be empty; else a comma has nothing at one side.
    filled = (F.size(found) > 0) | ((F.col("part") == 0) & F.col("ends"))
    parts.select(
        "object_id", "part", "ends",
        F.when(F.col("_first") == "[", "array").when(F.col("_first") == "{", "object").otherwise("scalar").alias("shape"),
        F.when(F.col("_first") == "[", F.when(is_one_json_value("_elements") & filled, found))
        .when(is_one_json_value("text"), F.array("text")).alias("records"),
    ).write.mode("overwrite").parquet(f"{path}/parts")
    fs.delete_own(spark, f"{path}/lines")
    return spark.read.parquet(f"{path}/parts")


def json_values(parts: DataFrame) -> DataFrame:
    """``object_id, one_value, shape, n_records`` per file with text: whether
    it is exactly one JSON value, and how many records an array or object has."""
    one = F.bool_and(F.col("records").isNotNull()) & (F.count_if("ends") == 1) & F.max_by("ends", "part")
    return parts.groupBy("object_id").agg(
        one.alias("one_value"), F.first("shape").alias("shape"), F.sum(F.size("records")).alias("n_records"))


def json_line_flags(lines: DataFrame) -> DataFrame:
    """Per line: ``blank``, ``complete`` (one JSON value) and ``is_object``."""
    t = F.regexp_replace(F.col("text"), _BOM, "")
    return (
        lines.withColumn("_t", F.trim(t))
        .withColumn("blank", F.regexp_replace("_t", r"\s", "") == "")
        .withColumn("complete", ~F.col("blank") & is_one_json_value("_t"))
        .withColumn("is_object", F.col("complete") & F.col("_t").startswith("{"))
    )


ROW_TAG = "row"
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_COMMENT = "<!--.*?-->"


def row_elements(text, tag: str = ROW_TAG) -> Column:
    """The ``<tag>`` elements of a document, as text, at any depth.  Comments
    are no content, and a ``>`` in an attribute does not end the tag.  Of
    elements inside each other the innermost counts."""
    t = F.col(text) if isinstance(text, str) else text
    opening = rf"""<{tag}(?=[\s/>])(?:"[^"]*+"|'[^']*+'|[^>"'])*+>"""
    content = rf"(?:{_CDATA}|[^<]++|<(?!/?{tag}[\s/>]))*+"
    pat = rf"(?s){opening}(?:(?<=/>)|{content}</{tag}\s*>)"
    return F.regexp_extract_all(F.regexp_replace(t, rf"(?s)({_CDATA})|{_COMMENT}", "$1"), F.lit(pat), 0)


def row_openings(text, tag: str = ROW_TAG) -> Column:
    """How many ``<tag>`` elements are opened in the document."""
    t = F.regexp_replace(text, rf"(?s){_CDATA}|{_COMMENT}", "")
    return F.size(F.regexp_extract_all(t, F.lit(rf"<{tag}(?=[\s>/])"), 0))


def row_well_formed(element, tag: str = ROW_TAG) -> Column:
    """True when an extracted element parses as XML."""
    e = F.col(element) if isinstance(element, str) else element
    parsed = F.from_xml(e, "_corrupt_record string", {"mode": "PERMISSIVE", "rowTag": tag})
    return parsed.isNotNull() & parsed["_corrupt_record"].isNull()
