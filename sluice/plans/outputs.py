"""Reports over the output bucket's inventory (``bronze_objects``: key, size,
modified_at, n_rows from the file footer)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.operators import manifest as M
from sluice.sources import landing as L


def bronze_files(bronze: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Entity-layout output files: ``bronze/<6 folders>/<file><suffix>``."""
    p = K.parts("key")
    return (
        bronze.filter((F.size(p) == 8) & F.col("key").startswith("bronze/") & F.col("key").endswith(suffix))
        .withColumn("entity", F.get(p, 1))
        .withColumn("load_type", F.get(p, 2))
        .withColumn("load_date", K.key_date(F.get(p, 4), F.get(p, 5), F.get(p, 6)))
    )


def bronze_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and bytes of bronze output per entity, load type and date."""
    b = bronze_files(L.read_table(spark, tables_dir, L.BRONZE))
    return b.groupBy("entity", "load_type", "load_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("size").alias("total_bytes"),
    )


def bronze_staging_leftovers(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-04-07T00:00:00Z"
) -> DataFrame:
    """Staging files under ``temp/`` with their age and whether a published
    file of the same base name exists under ``bronze/``."""
    b = L.read_table(spark, tables_dir, L.BRONZE)
    finals = (
        b.filter(F.col("key").startswith("bronze/"))
        .select(F.element_at(K.parts("key"), -1).alias("_fname"))
        .filter(F.col("_fname").endswith(".parquet"))
        .select(F.expr("substring(_fname, 1, length(_fname) - 8)").alias("base"))
        .distinct()
        .withColumn("has_final", F.lit(True))
    )
    t = F.to_timestamp(F.lit(as_of))
    tmp = b.filter(F.col("key").startswith("temp/")).withColumn("base", K.part("key", 1))
    return (
        tmp.join(finals, "base", "left")
        .select(
            "key", "base", "size", "modified_at",
            ((F.unix_micros(t) - F.unix_micros("modified_at")).cast("double") / 3.6e9).alias("age_hours"),
            F.coalesce("has_final", F.lit(False)).alias("has_final"),
        )
    )


def stale_bronze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze files written before the latest upload of their source."""
    land = M.entity_parts(M.select_formats(L.current_objects(L.read_table(spark, tables_dir, L.OBJECTS))))
    b = L.read_table(spark, tables_dir, L.BRONZE).select(
        F.col("key").alias("bronze_key"), F.col("modified_at").alias("bronze_modified")
    )
    return (
        land.select(F.col("key").alias("landing_key"), F.col("target").alias("bronze_key"),
                    F.col("modified_at").alias("landing_modified"))
        .join(b, "bronze_key")
        .filter(F.col("bronze_modified") < F.col("landing_modified"))
        .select(
            "landing_key", "bronze_key", "landing_modified", "bronze_modified",
            ((F.unix_micros("landing_modified") - F.unix_micros("bronze_modified")).cast("double") / 3.6e9)
            .alias("behind_hours"),
        )
    )
