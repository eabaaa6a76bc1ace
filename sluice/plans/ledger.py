"""The ingestion ledger: one row per file attempt, appended by every run.

Ledger rows: run_id, key, size, modified_at, attempt, status (loaded, empty,
rejected, failed), n_rows, target, error, finished_at.  Exact repeated rows
count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources import landing as L

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

DEFAULT_ATTEMPT_LIMIT = 3


def conform(ledger: DataFrame) -> DataFrame:
    return ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def read_ledger(spark: SparkSession, tables_dir: str, extra_path: str | None = None) -> DataFrame:
    """The ledger export, plus rows appended under ``extra_path`` when given."""
    led = conform(L.read_table(spark, tables_dir, L.LEDGER))
    if extra_path:
        from sluice.sources import fs

        if fs.exists(spark, extra_path):
            led = led.unionByName(conform(spark.read.schema(LEDGER_SCHEMA).parquet(extra_path)))
    return led


def append(ledger_path: str, rows: DataFrame, entry: str) -> None:
    """Add one run's attempt rows to a ledger dataset.  Each ``entry`` has its
    own partition, so a run that is repeated after a failure replaces its rows."""
    conform(rows).write.mode("overwrite").parquet(f"{ledger_path}/entry={entry}")


def not_recorded(spark: SparkSession, ledger_path: str, rows: DataFrame, entry: str) -> DataFrame:
    """``rows`` whose file (key, size, upload time) no other entry records."""
    from sluice.sources import fs

    if not fs.exists(spark, ledger_path):
        return rows
    schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("entry", T.StringType())])
    done = spark.read.schema(schema).parquet(ledger_path).filter(F.col("entry") != entry)
    return rows.join(done.select("key", "size", "modified_at").distinct(), ["key", "size", "modified_at"], "left_anti")


def latest_state(ledger: DataFrame, order=("finished_at", "attempt", "modified_at")) -> DataFrame:
    """Per key: the latest distinct row by ``order`` (greatest first), the
    number of distinct rows and the first finish time."""
    d = ledger.dropDuplicates()
    best = F.max_by(F.struct(*LEDGER_COLUMNS), F.struct(*order))
    return d.groupBy("key").agg(
        best.alias("_l"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("finished_at").alias("first_seen"),
        F.min(F.when(F.col("status") == "failed", F.col("finished_at"))).alias("first_failed"),
    )


def ledger_status_of(ledger: DataFrame) -> DataFrame:
    s = latest_state(ledger)
    return s.select(
        "key",
        F.col("_l.status").alias("status"),
        F.col("_l.attempt").alias("attempt"),
        F.col("_l.n_rows").alias("n_rows"),
        F.col("_l.target").alias("target"),
        F.col("_l.error").alias("error"),
        F.col("_l.finished_at").alias("finished_at"),
        "attempts",
        "first_seen",
    )


def ledger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of every file in the ledger."""
    return ledger_status_of(read_ledger(spark, tables_dir))


def status_totals(status: DataFrame) -> DataFrame:
    """Keys per latest status."""
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("n_keys"))


def ledger_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of files in each latest ingestion state."""
    return status_totals(ledger_status(spark, tables_dir))


def ledger_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: attempts, distinct keys, outcomes, rows loaded, time span."""
    d = read_ledger(spark, tables_dir).dropDuplicates()
    st = F.col("status")
    return d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.countDistinct("key").alias("n_keys"),
        F.count(F.when(st == "loaded", 1)).alias("loaded"),
        F.count(F.when(st == "empty", 1)).alias("empty"),
        F.count(F.when(st == "rejected", 1)).alias("rejected"),
        F.count(F.when(st == "failed", 1)).alias("failed"),
        F.sum(F.when(st == "loaded", F.col("n_rows"))).alias("rows_loaded"),
        F.min("finished_at").alias("first_finished"),
        F.max("finished_at").alias("last_finished"),
    )


def retry_exhausted(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_ATTEMPT_LIMIT) -> DataFrame:
    """Files whose latest attempt failed at or beyond the attempt limit."""
    s = latest_state(read_ledger(spark, tables_dir))
    return s.filter((F.col("_l.status") == "failed") & (F.col("_l.attempt") >= limit)).select(
        "key",
        F.col("_l.attempt").alias("attempt"),
        F.col("_l.error").alias("last_error"),
        "first_failed",
    )


def retry_candidates(ledger: DataFrame, limit: int = DEFAULT_ATTEMPT_LIMIT) -> DataFrame:
    """Keys whose latest attempt (by finish time, then attempt) failed below
    the limit, with the next attempt number."""
    s = latest_state(ledger, order=("finished_at", "attempt"))
    return s.filter((F.col("_l.status") == "failed") & (F.col("_l.attempt") < limit)).select(
        "key", (F.col("_l.attempt") + 1).alias("attempt")
    )


# Reference SQL (DuckDB) for the per-run report; tests compare with it.
RUN_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ingest_ledger)
SELECT run_id, count(*) AS n_attempts, count(DISTINCT key) AS n_keys,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       sum(n_rows) FILTER (WHERE status = 'loaded') AS rows_loaded,
       min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM d GROUP BY run_id
"""
