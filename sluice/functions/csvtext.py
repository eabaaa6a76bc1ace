"""Column expressions for CSV text: splitting a record into fields and
removing quotes, following RFC 4180 conventions (double-quote quoting, doubled
quotes as escapes, commas and newlines allowed inside quotes).

All patterns use possessive quantifiers so a value thousands of characters
long is matched without backtracking or deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted section (closed, possibly followed by stray text up to
# the next comma, or left open to the end of the record), or unquoted text.
FIELD = r'"(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+'
# Each field preceded by its comma; the record is prefixed with one comma so
# every field, the first included, is a non-empty match.
_FIELDS = "," + "(" + FIELD + ")"
# A field that opens with a closed quoted section: group 1 its content,
# group 2 any text after the closing quote.
_CLOSED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def raw_fields(record) -> Column:
    """The record's fields as written (quotes still in place)."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(_FIELDS), 1)


def _unquoted(f: Column) -> Column:
    closed = f.rlike(_CLOSED)
    inner = F.regexp_extract(f, _CLOSED, 1)
    rest = F.regexp_extract(f, _CLOSED, 2)
    opened = F.replace(F.regexp_replace(f, '^"', ""), F.lit('""'), F.lit('"'))
    return F.when(closed, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(opened)


def field_value(f: Column) -> Column:
    """A field's value: quotes removed, ``""`` unescaped; an empty unquoted
    field and ``""`` are null; white space is kept."""
    return F.when((f == "") | (f == '""'), F.lit(None).cast("string")).when(
        f.startswith('"'), _unquoted(f)
    ).otherwise(f)


def field_name(f: Column) -> Column:
    """A header name: like a value, but blank names stay empty strings."""
    return F.when(f.startswith('"'), _unquoted(f)).otherwise(f)


def values(record) -> Column:
    """The record's values as ``array<string>``."""
    return F.transform(raw_fields(record), field_value)


def names(record) -> Column:
    """The record's header names as ``array<string>``."""
    return F.transform(raw_fields(record), field_name)


def bound(values_col, header_col, name: str) -> Column:
    """The value of column ``name``, bound by header name (first occurrence);
    null when the header lacks it or the record is short."""
    v = F.col(values_col) if isinstance(values_col, str) else values_col
    h = F.col(header_col) if isinstance(header_col, str) else header_col
    return F.get(v, (F.array_position(h, F.lit(name)) - 1).cast("int"))


def padded(values_col, width_col) -> Column:
    """Values cut or padded with nulls to ``width`` fields."""
    v = F.col(values_col) if isinstance(values_col, str) else values_col
    w = F.col(width_col) if isinstance(width_col, str) else width_col
    seq = F.when(w > 0, F.sequence(F.lit(0), w - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(seq, lambda i: F.get(v, i.cast("int")))


def unique_names(names: list[str], taken: list[str] = ()) -> list[str]:
    """Parquet column names for a header: blank names become ``_c<i>``; names
    that are repeated (ignoring case) or ``taken`` get their position appended."""
    out, seen = [], set(taken)
    for i, n in enumerate(names):
        name = n if n.strip() else f"_c{i}"
        while name.lower() in seen:
            name = f"{name}{i}"
        seen.add(name.lower())
        out.append(name)
    return out
