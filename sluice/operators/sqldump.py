"""SQL ``INSERT`` dumps as records, one statement per line.

A dump is read as lines, so statements are found with a filter and parsed
with regular expressions -- no parser, no gathering of a file.  Supported
input is one statement per line holding literals only; anything else is
reported with a cause instead of being guessed at:

* ``no_column_list``  -- the statement names no columns;
* ``not_tuples``      -- the values text is not a list of parenthesised tuples
  ending the line (for example a statement split over lines);
* ``non_literal``     -- a value that is not a quoted string, a number or NULL
  (a function call, say);
* ``count_mismatch``  -- a tuple's value count differs from the column list.

Values: one outer quote pair removed, ``''`` becomes ``'``, bare NULL (any
case) is null, quoted ``'NULL'`` stays text, numbers stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_Q = r"'(?:[^']++|'')*+'"  # a quoted string with doubled quotes


_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_QUOTED = rf"^{_Q}$"
_STATEMENT = r"(?i)^insert\s+into\s"
_START = "(?i)^\ufeff?+\\s*+insert\\s"
_TABLE = r"(?i)^insert\s+into\s+([^\s(]+)"
_COLUMNS = r"(?i)^insert\s+into\s+[^\s(]+\s*\(([^)]*)\)\s*values\b"
# The keyword follows the table and its column list, which can name a column so.
_VALUES = r"(?is)^insert\s+into\s+[^\s(]+\s*(?:\([^)]*\))?.*?\bvalues\b(.*)$"
# Everything before a -- comment that is outside quotes.
_BEFORE_COMMENT = r"^((?:'(?:[^']++|'')*+'|[^'-]|-(?!-))*+)--.*$"
_IDENT_QUOTES = r"^[`\"\[]|[`\"\]]$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _depth(text: Column) -> Column:
    """How deep parentheses nest in a text, those in quotes aside."""
    marks = F.regexp_replace(text, rf"{_Q}|[^'()]++|'", "")

    def step(acc, mark):
        now = F.greatest(acc["now"] + F.when(mark == "(", 1).when(mark == ")", -1).otherwise(0), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(acc["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    scanned = F.aggregate(F.split(marks, ""), start, step, lambda acc: acc["most"])
    return F.when(marks.contains("(("), scanned).when(marks.contains("("), F.lit(1)).otherwise(F.lit(0))


def _inside(levels: Column) -> Column:
    """Pattern of a text whose parentheses nest up to ``levels`` deep."""
    levels = F.greatest(levels, F.lit(0))
    return F.concat(
        F.repeat(F.lit(rf"(?:{_Q}|\("), levels), F.lit(rf"(?:{_Q}|[^'()])*+"), F.repeat(F.lit(r"\)|[^'()])*+"), levels)
    )


def _is_tuple_list(text: Column) -> Column:
    """The whole text is tuples separated by commas and an optional semicolon."""
    one = F.concat(F.lit(r"\("), _inside(_depth(text) - 1), F.lit(r"\)"))
    return F.rlike(text, F.concat(F.lit("^"), one, F.lit(r"(?:\s*,\s*"), one, F.lit(r")*+\s*;?$")))


def _tuple_texts(text: Column) -> Column:
    """What stands between the parentheses of each top-level group."""
    return F.regexp_extract_all(text, F.concat(F.lit(r"\(("), _inside(_depth(text) - 1), F.lit(r")\)")), 1)


def _tokens(tuple_text: Column) -> Column:
    """The values of one tuple as written, trimmed.  Each is matched with the
    comma before it, so that empty ones count."""
    value = F.concat(F.lit(rf",((?:{_Q}|\("), _inside(_depth(tuple_text) - 1), F.lit(r"\)|[^,'()])*+)"))
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), tuple_text), value, 1), _strip)


def _unident(c: Column) -> Column:
    return F.regexp_replace(_strip(c), _IDENT_QUOTES, "")


def clean_line(text="text") -> Column:
    """A line without a byte-order mark and surrounding white space."""
    return _strip(F.regexp_replace(F.col(text), "^\ufeff", ""))


def statements(lines: DataFrame) -> DataFrame:
    """INSERT statements among ``(object_id, line_no, text)`` lines:
    ``object_id, line_no, table_name, columns, values_text``."""
    # Most lines are told from a statement by their start, without being cleaned.
    t = lines.filter(F.col("text").rlike(_START)).withColumn("_t", clean_line())
    s = t.filter(F.col("_t").rlike(_STATEMENT))
    has_cols = F.col("_t").rlike(_COLUMNS)
    cols = F.when(
        has_cols,
        F.transform(F.split(F.regexp_extract("_t", _COLUMNS, 1), ","), _unident),
    )
    has_values = F.col("_t").rlike(_VALUES)
    vals = F.regexp_extract("_t", _VALUES, 1)
    vals = F.regexp_replace(vals, _BEFORE_COMMENT, "$1")
    keep = [c for c in lines.columns if c not in ("text",)]
    return s.select(
        *keep,
        _unident(F.regexp_extract("_t", _TABLE, 1)).alias("table_name"),
        cols.alias("columns"),
        F.when(has_values, _strip(vals)).alias("values_text"),
    )


def orphan_values(lines: DataFrame) -> DataFrame:
    """Lines that start with VALUES without an INSERT INTO before them."""
    t = lines.withColumn("_t", clean_line())
    return t.filter(F.col("_t").rlike(r"(?i)^values\b")).drop("_t")


def literal_kind(v: Column) -> Column:
    """quoted, number, null, or null for a non-literal."""
    return (
        F.when(v.rlike(_QUOTED), F.lit("quoted"))
        .when(v.rlike(_NUMBER), F.lit("number"))
        .when(F.upper(v) == "NULL", F.lit("null"))
    )


def literal_value(v: Column) -> Column:
    """The value of a literal: unquoted text, the number as written, or null."""
    inner = F.regexp_replace(v, "^'", "")
    inner = F.regexp_replace(inner, "'$", "")
    return (
        F.when(v.rlike(_QUOTED), F.replace(inner, F.lit("''"), F.lit("'")))
        .when(v.rlike(_NUMBER), v)
    )


def tuples(stmts: DataFrame) -> DataFrame:
    """One row per tuple of each statement: the statement's columns plus
    ``is_list`` (values text is a tuple list), ``tuple_no`` (1-based),
    ``tokens`` (values as written, trimmed), ``kinds`` and ``vals``.

    A statement whose values text is not a tuple list still gives one row
    (``tuple_no`` 1, no tokens) so it can be reported."""
    vt = F.coalesce(F.col("values_text"), F.lit(""))
    is_list = _is_tuple_list(vt)
    arr = F.when(is_list, _tuple_texts(vt)).otherwise(F.array(F.lit(None).cast("string")))
    x = stmts.withColumn("is_list", is_list).select("*", F.posexplode(arr).alias("_pos", "_inner"))
    return (
        x.withColumn("tuple_no", (F.col("_pos") + 1).cast("int"))
        .withColumn("tokens", F.when(F.col("is_list"), _tokens(F.col("_inner"))))
        .withColumn("kinds", F.transform("tokens", literal_kind))
        .withColumn("vals", F.transform("tokens", literal_value))
        .drop("_pos", "_inner")
    )


def tuple_problem(t: DataFrame | None = None) -> Column:
    """Why a tuple cannot become a record, first that applies, or null."""
    return (
        F.when(F.col("columns").isNull(), F.lit("no_column_list"))
        .when(~F.col("is_list"), F.lit("not_tuples"))
        .when(F.exists("kinds", lambda k: k.isNull()), F.lit("non_literal"))
        .when(F.size("tokens") != F.size("columns"), F.lit("count_mismatch"))
    )


def first_problem(problem: str) -> Column:
    """Aggregate: a statement's problem from those of its tuples, as
    :func:`statement_problem` names it."""
    names = F.array(*[F.lit(p) for p in ("no_column_list", "not_tuples", "non_literal", "count_mismatch")])
    return F.get(names, (F.min(F.array_position(names, F.col(problem))) - 1).cast("int"))


def top_level_groups(values_text) -> Column:
    """Number of parenthesised groups at the top level of a values text,
    parentheses inside quoted strings ignored."""
    v = F.col(values_text) if isinstance(values_text, str) else values_text
    return F.size(_tuple_texts(F.coalesce(v, F.lit(""))))


def value_of(column: str | Column) -> Column:
    """The value bound to ``column`` by name in the statement's column list."""
    return F.get("vals", (F.array_position("columns", F.lit(column)) - 1).cast("int"))


def statement_tokens(values_text="values_text") -> Column:
    """Tokens of every top-level tuple: ``array<array<string>>``."""
    return F.transform(_tuple_texts(F.coalesce(F.col(values_text), F.lit(""))), _tokens)


def statement_problem() -> Column:
    """Why a statement cannot be turned into records, first that applies
    over all its tuples, or null.  Needs ``columns`` and ``values_text``."""
    v = F.coalesce(F.col("values_text"), F.lit(""))
    toks = statement_tokens()
    return (
        F.when(F.col("columns").isNull(), F.lit("no_column_list"))
        .when(~_is_tuple_list(v), F.lit("not_tuples"))
        .when(F.exists(toks, lambda tk: F.exists(tk, lambda x: literal_kind(x).isNull())), F.lit("non_literal"))
        .when(F.exists(toks, lambda tk: F.size(tk) != F.size("columns")), F.lit("count_mismatch"))
    )


def of_first_table(statements: DataFrame) -> DataFrame:
    """The statements for the table that a dump fills first."""
    first = statements.groupBy("object_id").agg(F.min_by("table_name", "line_no").alias("_first"))
    return statements.join(first, "object_id").filter(F.lower("table_name") == F.lower("_first")).drop("_first")
