"""Column expressions over landing object keys.

Keys have two intended layouts:

* entity layout, seven parts:  ``<entity>/<load>/<folder>/yyyy/MMM/dd/<file>``
* daily layout, six parts:     ``<fmt>_files/Full_load/yyyy/MMM/dd/<file>``

Everything here is a plain Spark expression (no Python UDF), so it runs inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, exactly as they must appear in keys.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Load types of the entity layout.
LOAD_TYPES = ["Full_load", "Delta_load"]

# File formats the ingestion jobs read, as lower-case extensions.
FORMATS = ["csv", "json", "xml", "sql"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parts(key) -> Column:
    """The key split on ``/``, keeping empty parts."""
    return F.split(col(key), "/", -1)


def part(key, i: int) -> Column:
    """Part ``i`` (0-based) of the key, null when absent."""
    return F.get(parts(key), i)


def month_number(month) -> Column:
    """1..12 for an exact English abbreviation, else null."""
    m = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), col(month))
    return F.when(m > 0, m.cast("int"))


def key_date(year, month, day) -> Column:
    """The date written as ``yyyy/MMM/dd``; null unless the year has four
    digits, the month is an exact English abbreviation and the two-digit day
    exists in that month."""
    y, m, d = col(year), month_number(month), col(day)
    text = F.concat_ws("-", y, F.lpad(m.cast("string"), 2, "0"), d)
    ok = y.rlike("^[0-9]{4}$") & d.rlike("^[0-9]{2}$") & m.isNotNull()
    return F.when(ok, F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def base_name(file_name) -> Column:
    """File name minus its final extension (``a.csv.old.csv`` -> ``a.csv.old``)."""
    return F.regexp_replace(col(file_name), r"\.[^.]*$", "")


def extension(file_name) -> Column:
    """Text after the last dot, as written; null when the name has no dot."""
    fn = col(file_name)
    return F.when(fn.contains("."), F.substring_index(fn, ".", -1))


def date_path(d) -> Column:
    """``yyyy/MMM/dd`` for a date (English month abbreviation)."""
    return F.date_format(col(d), "yyyy/MMM/dd")


def entity_key_reason(key) -> Column:
    """Why a key does not fit the seven-part entity layout, or null when it does.

    Reasons, first that applies: too_few_segments, too_many_segments,
    unknown_load_type, invalid_date.
    """
    p = parts(key)
    n = F.size(p)
    return (
        F.when(n < 7, F.lit("too_few_segments"))
        .when(n > 7, F.lit("too_many_segments"))
        .when(~F.get(p, 1).isin(*LOAD_TYPES), F.lit("unknown_load_type"))
        .when(key_date(F.get(p, 3), F.get(p, 4), F.get(p, 5)).isNull(), F.lit("invalid_date"))
    )


def entity_target(key) -> Column:
    """``bronze/<first six parts>/<base>.parquet`` for an entity-layout key."""
    p = parts(key)
    return F.concat(
        F.lit("bronze/"),
        F.array_join(F.slice(p, 1, 6), "/"),
        F.lit("/"),
        base_name(F.get(p, 6)),
        F.lit(".parquet"),
    )


def daily_prefix(fmt: str, day) -> Column:
    """``<fmt>_files/Full_load/yyyy/MMM/dd/`` for a day."""
    return F.concat(F.lit(f"{fmt}_files/Full_load/"), date_path(day), F.lit("/"))


def daily_target(key, fmt) -> Column:
    """Bronze key of a daily-layout file: ``bronze/yyyy/MMM/dd/<base>.parquet``
    for csv and xml, ``bronze/json/...`` for json and ``bronze/sql/...`` for sql."""
    p = parts(key)
    fmt = col(fmt)
    sub = F.when(fmt.isin("json", "sql"), F.concat(fmt, F.lit("/"))).otherwise(F.lit(""))
    return F.concat(
        F.lit("bronze/"),
        sub,
        F.array_join(F.slice(p, 3, 3), "/"),
        F.lit("/"),
        base_name(F.element_at(p, -1)),
        F.lit(".parquet"),
    )
