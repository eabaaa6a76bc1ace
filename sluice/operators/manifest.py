"""Manifest operators: choosing, parsing, validating and routing landing keys.

A manifest is any DataFrame with a ``key`` column (plus, usually, ``size``
and ``modified_at``).  The same operators serve a bucket inventory, a listing
of real files and keys decoded from upload notifications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import keys as K


class InvalidKeyError(ValueError):
    """Raised in fail mode when a named key does not fit the entity layout."""


def select_by_format(manifest: DataFrame, fmt: str) -> DataFrame:
    """Entries whose key ends with ``.<fmt>``, compared case-sensitively."""
    return manifest.filter(F.col("key").endswith(f".{fmt}"))


def select_formats(manifest: DataFrame, formats=K.FORMATS) -> DataFrame:
    cond = None
    for f in formats:
        c = F.col("key").endswith(f".{f}")
        cond = c if cond is None else cond | c
    return manifest.filter(cond)


def select_daily_drop(manifest: DataFrame, fmt: str, day) -> DataFrame:
    """One day's full-load folder of one format in the daily layout, at any
    depth below ``<fmt>_files/Full_load/yyyy/MMM/dd/``; the key decides, not
    the upload time."""
    prefix = K.daily_prefix(fmt, F.lit(day).cast("date"))
    return manifest.filter(F.col("key").startswith(prefix) & F.col("key").endswith(f".{fmt}"))


def parse_landing_keys(manifest: DataFrame) -> DataFrame:
    """Add the key's parts: n_parts, entity, load_type, folder, year, month,
    day, file_name (parts 1..7, null where absent), base_name, extension and
    load_date (null unless a real date).  Never fails."""
    p = K.parts("key")
    named = ["entity", "load_type", "folder", "year", "month", "day", "file_name"]
    out = manifest.withColumn("n_parts", F.size(p))
    for i, name in enumerate(named):
        out = out.withColumn(name, F.get(p, i))
    return (
        out.withColumn("base_name", K.base_name("file_name"))
        .withColumn("extension", K.extension("file_name"))
        .withColumn("load_date", K.key_date("year", "month", "day"))
    )


def validate_landing_keys(manifest: DataFrame) -> DataFrame:
    """Add ``reason`` (first rule broken, or null) and ``valid`` for the
    seven-part entity layout."""
    return manifest.withColumn("reason", K.entity_key_reason("key")).withColumn(
        "valid", F.col("reason").isNull()
    )


def require_valid(checked: DataFrame) -> None:
    """Fail mode: raise before anything is written when any key is rejected.

    Only a bounded sample of the offending keys reaches the driver."""
    bad = checked.filter(~F.col("valid")).select("key", "reason").limit(20).collect()
    if bad:
        listed = ", ".join(f"{r['key']} ({r['reason']})" for r in bad)
        raise InvalidKeyError(f"invalid landing keys: {listed}")


def entity_parts(manifest: DataFrame) -> DataFrame:
    """Valid entity-layout keys with entity, load_type, folder, load_date,
    file_name, base_name and target."""
    p = K.parts("key")
    return (
        validate_landing_keys(manifest)
        .filter(F.col("valid"))
        .drop("valid", "reason")
        .withColumn("entity", F.get(p, 0))
        .withColumn("load_type", F.get(p, 1))
        .withColumn("folder", F.get(p, 2))
        .withColumn("load_date", K.key_date(F.get(p, 3), F.get(p, 4), F.get(p, 5)))
        .withColumn("file_name", F.get(p, 6))
        .withColumn("base_name", K.base_name(F.get(p, 6)))
        .withColumn("target", K.entity_target("key"))
    )


def key_format(key="key") -> Column:
    """csv, json, xml or sql by the key's lower-case extension, else null."""
    k = K.col(key)
    out = None
    for f in K.FORMATS:
        out = (F.when(k.endswith(f".{f}"), F.lit(f))) if out is None else out.when(k.endswith(f".{f}"), F.lit(f))
    return out


def route_to_bronze(manifest: DataFrame) -> DataFrame:
    """Bronze target of each routable key: ``layout`` is ``entity`` for valid
    seven-part keys and ``daily`` for ``<fmt>_files/Full_load/yyyy/MMM/dd/<file>``
    keys of a real date whose extension matches the folder's format.  Other keys
    are dropped.  ``collides`` marks targets reached by more than one key."""
    p = K.parts("key")
    fmt = key_format()
    daily_ok = (
        (F.size(p) == 6)
        & (F.get(p, 0) == F.concat(fmt, F.lit("_files")))
        & (F.get(p, 1) == F.lit("Full_load"))
        & K.key_date(F.get(p, 2), F.get(p, 3), F.get(p, 4)).isNotNull()
    )
    routed = (
        manifest.withColumn("_fmt", fmt)
        .filter(F.col("_fmt").isNotNull())
        .withColumn("_reason", K.entity_key_reason("key"))
        .withColumn(
            "layout",
            F.when(F.col("_reason").isNull(), F.lit("entity")).when(daily_ok, F.lit("daily")),
        )
        .filter(F.col("layout").isNotNull())
        .withColumn(
            "target",
            F.when(F.col("layout") == "entity", K.entity_target("key")).otherwise(
                K.daily_target("key", "_fmt")
            ),
        )
        .drop("_reason", "_fmt")
    )
    return mark_collisions(routed)


def mark_collisions(routed: DataFrame, target: str = "target") -> DataFrame:
    """``collides`` is true when another distinct key shares the target."""
    w = Window.partitionBy(target)
    # Two distinct keys exist exactly when the least and greatest differ;
    # this keeps constant state per target however many keys share it.
    return routed.withColumn("collides", F.min("key").over(w) != F.max("key").over(w))


def target_collisions(routed: DataFrame) -> DataFrame:
    """Targets reached by two or more distinct keys, keys sorted by bytes."""
    return (
        routed.groupBy("target")
        .agg(F.sort_array(F.collect_set("key")).alias("keys"))
        .withColumn("n_keys", F.size("keys").cast("bigint"))
        .filter(F.col("n_keys") > 1)
        .select("target", "n_keys", "keys")
    )
