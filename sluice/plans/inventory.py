"""Reports over the landing inventory (no file content is read).

Each job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds the
inventory export (``landing_objects.parquet`` and friends) and returns a
DataFrame.  Parameters default to the values an operator would use for a
routine run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.operators import manifest as M
from sluice.operators.scan import kth_smallest
from sluice.sources import landing as L


def _objects(spark, tables_dir):
    return L.read_table(spark, tables_dir, L.OBJECTS)


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current object of the bucket as a manifest of key, size and
    upload time; folder markers are left out, zero-byte files kept."""
    return L.manifest(_objects(spark, tables_dir)).select("key", "size", "modified_at")


def select_by_format(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """Manifest entries of one format by a case-sensitive extension match."""
    m = L.manifest(_objects(spark, tables_dir))
    return M.select_by_format(m, fmt).select("key", "size", "modified_at")


def select_daily_drop(
    spark: SparkSession, tables_dir: str, fmt: str = "json", day: str = "2026-03-05"
) -> DataFrame:
    """One day's full-load folder of one format in the daily layout."""
    m = L.current_objects(_objects(spark, tables_dir))
    return M.select_daily_drop(m, fmt, day).select("key", "size", "modified_at")


def parse_landing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current key split into its layout parts, with base name,
    extension and key date."""
    m = L.manifest(_objects(spark, tables_dir))
    return M.parse_landing_keys(m).select(
        "key", "n_parts", "entity", "load_type", "folder", "year", "month", "day",
        "file_name", "base_name", "extension", "load_date",
    )


def _format_manifest(spark, tables_dir):
    return M.select_formats(L.current_objects(_objects(spark, tables_dir)))


def validate_landing_keys(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Valid and rejected keys of the ingestible formats, with the reason.
    With ``fail=True`` any rejected key raises before anything is written."""
    checked = M.validate_landing_keys(_format_manifest(spark, tables_dir))
    if fail:
        M.require_valid(checked)
    return checked.select("key", "valid", "reason")


def route_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze output key of every routable current file, with collisions."""
    m = L.current_objects(_objects(spark, tables_dir))
    return M.route_to_bronze(m).select("key", "layout", "target", "collides")


def target_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that two or more landing files would both write."""
    m = L.current_objects(_objects(spark, tables_dir))
    return M.target_collisions(M.route_to_bronze(m))


def landing_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per entity, load type, format and key date."""
    parsed = M.parse_landing_keys(L.manifest(_objects(spark, tables_dir)))
    return (
        parsed.withColumn("format", F.lower("extension"))
        .groupBy("entity", "load_type", "format", "load_date")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size").alias("total_bytes"),
            F.count(F.when(F.col("size") == 0, 1)).alias("zero_byte_files"),
        )
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files uploaded on another UTC day than the date their key claims."""
    parsed = M.parse_landing_keys(L.manifest(_objects(spark, tables_dir)))
    return (
        parsed.filter(F.col("load_date").isNotNull())
        .withColumn("upload_date", F.to_date("modified_at"))
        .filter(F.col("upload_date") != F.col("load_date"))
        .select(
            "key", "load_date", "upload_date",
            F.datediff("upload_date", "load_date").alias("lag_days"),
        )
    )


def rewritten_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored in more than one version, with the versions' sizes and times."""
    v = L.distinct_versions(_objects(spark, tables_dir))
    return (
        v.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            F.max(F.when(F.col("is_latest"), F.col("size"))).alias("last_size"),
            (F.min("size") != F.max("size")).alias("size_changed"),
        )
        .filter(F.col("n_versions") > 1)
    )


def _valid_entity_files(spark, tables_dir):
    return M.entity_parts(_format_manifest(spark, tables_dir))


def daily_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per entity, load type and key date, split by upload day."""
    f = _valid_entity_files(spark, tables_dir).withColumn("_up", F.to_date("modified_at"))
    return f.groupBy("entity", "load_type", "load_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("_up") == F.col("load_date"), 1)).alias("on_time"),
        F.count(F.when(F.col("_up") > F.col("load_date"), 1)).alias("late"),
        F.count(F.when(F.col("_up") < F.col("load_date"), 1)).alias("early"),
    )


def missing_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a full-load file, between an entity's first and last
    full load, with the latest earlier full-load day."""
    full = (
        _valid_entity_files(spark, tables_dir)
        .filter((F.col("size") > 0) & (F.col("load_type") == "Full_load"))
        .select("entity", "load_date")
        .distinct()
    )
    span = full.groupBy("entity").agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
    days = span.select("entity", F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = days.join(full.withColumnRenamed("load_date", "day").withColumn("_has", F.lit(True)),
                       ["entity", "day"], "left")
    w = Window.partitionBy("entity").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        marked.withColumn("previous_load_date", F.max(F.when(F.col("_has"), F.col("day"))).over(w))
        .filter(F.col("_has").isNull())
        .select("entity", F.col("day").alias("missing_date"), "previous_load_date")
    )


def approx_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of file sizes per entity
    and format, from mergeable quantile summaries (no group is gathered)."""
    cur = L.current_objects(_objects(spark, tables_dir))
    p = K.parts("key")
    fname = F.element_at(p, -1)
    q = (
        cur.filter(F.size(p) >= 2)
        .withColumn("entity", F.get(p, 0))
        .withColumn("format", F.lower(K.extension(fname)))
        .groupBy("entity", "format")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select(
        "entity", "format", "n_files",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def file_size_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Files below a tenth or above ten times the median size of their entity
    and extension (median: the ceil(n/2)-th smallest size, computed exactly)."""
    f = _valid_entity_files(spark, tables_dir).withColumn("extension", K.extension("file_name"))
    med = kth_smallest(
        f.select("entity", "extension", "size"),
        ["entity", "extension"],
        "size",
        {"median_size": F.ceil(F.col("n") / 2)},
    ).drop("n")
    j = f.join(med, ["entity", "extension"])
    return j.filter(
        (F.col("size") < F.col("median_size") / factor) | (F.col("size") > F.col("median_size") * factor)
    ).select(
        "key", "entity", "extension", "size", "median_size",
        F.when(F.col("median_size") != 0, F.col("size") / F.col("median_size")).alias("ratio"),
    )


def latest_object_versions(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge the whole inventory into a persisted current-state table keyed
    by object key and return the table."""
    from sluice.plans.state import merge_latest_versions
    from sluice.session import run_folder

    root = state_root or run_folder(spark, "object_state")
    return merge_latest_versions(spark, root, _objects(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the jobs above return; tests compare the jobs with it.
CURRENT_FILES_SQL = """
SELECT key, size, modified_at
FROM (SELECT DISTINCT object_id, key, size, modified_at FROM landing_objects WHERE is_latest)
WHERE NOT ends_with(key, '/')
"""

CURRENT_CSV_FILES_SQL = """
SELECT key, size, modified_at
FROM (SELECT DISTINCT object_id, key, size, modified_at FROM landing_objects WHERE is_latest)
WHERE NOT ends_with(key, '/') AND ends_with(key, '.csv')
"""

REWRITTEN_KEYS_SQL = """
WITH v AS (SELECT DISTINCT object_id, key, size, modified_at, is_latest FROM landing_objects)
SELECT key, count(*) AS n_versions, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       max(CASE WHEN is_latest THEN size END) AS last_size, min(size) <> max(size) AS size_changed
FROM v GROUP BY key HAVING count(*) > 1
"""
