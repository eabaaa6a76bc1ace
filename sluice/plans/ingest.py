"""Ingestion jobs: landing files to bronze Parquet, with a ledger.

Each job builds a conversion plan (which files, which targets, which are
rejected up front), hands it to :func:`sluice.plans.convert.convert`, appends
one ledger row per file and returns the per-file report.

Output locations are parameters.  When they are not given, a fresh folder of
this run under the session's shared folder (``spark.checkpoint.dir``) is
used, so repeated runs never overwrite each other by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.operators import manifest as M
from sluice.plans import convert as CV
from sluice.plans import ledger as LG
from sluice.session import new_run_id, run_folder
from sluice.sources import folder as FO
from sluice.sources import fs
from sluice.sources import landing as L
from sluice.sources import publish as PB

DAILY_DEFAULT_DAY = "2026-03-05"


class Run:
    """Where one run writes: bronze root, ledger and its own work folder."""

    def __init__(self, spark: SparkSession, job: str, bronze_root=None, ledger_path=None, run_id=None):
        self.run_id = run_id or new_run_id()
        base = run_folder(spark, job, self.run_id)
        self.work = f"{base}/work"
        self.bronze_root = bronze_root or f"{base}/out"
        self.ledger_path = ledger_path or f"{base}/ledger"

    def stopped(self, spark: SparkSession) -> bool:
        """True when an earlier attempt staged all files but did not publish them all."""
        return PB.is_prepared(spark, f"{self.work}/journal")


def _current(spark, tables_dir) -> DataFrame:
    return L.current_objects(L.read_table(spark, tables_dir, L.OBJECTS))


def _finish(spark, tables_dir, plan, run: Run, attempt=None, header_only: bool = False, publish: bool = True) -> DataFrame:
    out = CV.convert(spark, tables_dir, plan, run.bronze_root, run.work, header_only, publish)
    if not publish:
        return out
    LG.append(run.ledger_path, CV.ledger_rows(out, run.run_id, attempt), run.run_id)
    return out


# ---------------------------------------------------------------- daily layout


def daily_plan(current: DataFrame, formats, first, last) -> DataFrame:
    """Files of the ``<fmt>_files/Full_load/`` drops from ``first`` to ``last``
    with their targets.  Files of one format and day that share a target are all
    rejected.  XML shares its target folder with the day's CSV drop, so an XML
    file is also rejected for a CSV file of the same name."""
    p = K.parts("key")
    drops = (
        current.withColumn("fmt", M.key_format())
        .filter((F.get(p, 0) == F.concat("fmt", F.lit("_files"))) & (F.get(p, 1) == "Full_load") & (F.size(p) > 5))
        .withColumn("load_date", K.key_date(F.get(p, 2), F.get(p, 3), F.get(p, 4)))
        .filter(F.col("load_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .withColumn("target", K.daily_target("key", "fmt"))
    )
    several = lambda *by: F.min("key").over(Window.partitionBy(*by)) != F.max("key").over(Window.partitionBy(*by))
    clash = F.when(F.col("fmt") == "xml", several("target")).otherwise(several("target", "fmt"))
    return (
        drops.withColumn("_clash", clash)
        .filter(F.col("fmt").isin(*formats))
        .withColumn("status", F.when(F.col("_clash"), F.lit("rejected")))
        .withColumn("reason", F.when(F.col("_clash"), F.lit("target_collision")))
        .drop("_clash")
    )


def ingest_daily(
    spark: SparkSession, tables_dir: str, fmt: str, day: str = DAILY_DEFAULT_DAY,
    bronze_root=None, ledger_path=None, run_id=None,
) -> DataFrame:
    """Convert one day's full-load drop of one format; report each file."""
    run = Run(spark, f"ingest_daily_{fmt}", bronze_root, ledger_path, run_id)
    plan = daily_plan(_current(spark, tables_dir), [fmt], day, day)
    return _finish(spark, tables_dir, plan, run)


def _base(col="key"):
    return K.base_name(F.element_at(K.parts(col), -1))


def ingest_daily_csv(spark: SparkSession, tables_dir: str, day: str = DAILY_DEFAULT_DAY, **kw) -> DataFrame:
    """One day's CSV drop to same-named Parquet files (all columns string)."""
    out = ingest_daily(spark, tables_dir, "csv", day, **kw)
    return out.select("key", _base().alias("base"), "target", "status", "n_rows")


def ingest_daily_json(spark: SparkSession, tables_dir: str, day: str = DAILY_DEFAULT_DAY, **kw) -> DataFrame:
    """One day's whole-file JSON drop to same-named Parquet files, nesting kept."""
    return ingest_daily(spark, tables_dir, "json", day, **kw).select("key", "target", "status", "n_rows")


def ingest_daily_xml(spark: SparkSession, tables_dir: str, day: str = DAILY_DEFAULT_DAY, **kw) -> DataFrame:
    """One day's XML drop to same-named Parquet files, one record per row."""
    return ingest_daily(spark, tables_dir, "xml", day, **kw).select("key", "target", "status", "n_rows")


def ingest_daily_sql(spark: SparkSession, tables_dir: str, day: str = DAILY_DEFAULT_DAY, **kw) -> DataFrame:
    """One day's SQL INSERT dumps to same-named Parquet files."""
    return ingest_daily(spark, tables_dir, "sql", day, **kw).select("key", "target", "status", "n_rows", "n_bad")


def ingest_daily_backfill(
    spark: SparkSession, tables_dir: str, first: str = "2026-03-01", last: str = "2026-03-31",
    bronze_root=None, ledger_path=None, run_id=None,
) -> DataFrame:
    """The daily conversion of all four formats for every day in a range, in
    one pass per format.  The ledger keeps one row for a file however often
    ranges that hold it are run."""
    run = Run(spark, "ingest_daily_backfill", bronze_root, ledger_path, run_id)
    plan = daily_plan(_current(spark, tables_dir), K.FORMATS, first, last)
    out = CV.convert(spark, tables_dir, plan, run.bronze_root, run.work)
    rows = LG.not_recorded(spark, run.ledger_path, CV.ledger_rows(out, run.run_id), run.run_id)
    LG.append(run.ledger_path, rows, run.run_id)
    return out.select(_drop_date().alias("load_date"), F.col("fmt").alias("format"), "key", "target", "status", "n_rows")


def _drop_date() -> Column:
    p = K.parts("key")
    return K.key_date(F.get(p, 2), F.get(p, 3), F.get(p, 4))


def daily_backfill_ledger(
    spark: SparkSession, tables_dir: str,
    ranges=(("2026-03-01", "2026-03-20"), ("2026-03-10", "2026-03-31")),
) -> DataFrame:
    """The ledger that backfills of overlapping ranges leave: one row per file."""
    run = Run(spark, "daily_backfill_ledger")
    for first, last in ranges:
        ingest_daily_backfill(spark, tables_dir, first, last, run.bronze_root, run.ledger_path)
    led = LG.conform(spark.read.schema(LG.LEDGER_SCHEMA).parquet(run.ledger_path))
    return led.select(_drop_date().alias("load_date"), "key", "size", "modified_at", "attempt", "status", "target", "n_rows")


# --------------------------------------------------------------- entity layout


def entity_plan(files: DataFrame, formats=("csv",)) -> DataFrame:
    """Entity-layout plan: invalid keys rejected with their reason, valid
    keys targeted at ``bronze/<six folders>/<base>.parquet``."""
    fmt = M.key_format()
    reason = F.coalesce(
        K.entity_key_reason("key"),
        F.when(~fmt.isin(*formats) | fmt.isNull(), F.lit("unsupported_format")),
    )
    return (
        files.withColumn("fmt", fmt)
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNotNull(), F.lit("rejected")))
        .withColumn("target", F.when(F.col("reason").isNull(), K.entity_target("key")))
    )


def sweep_plan(current: DataFrame) -> DataFrame:
    return entity_plan(current.filter(F.col("key").endswith(".csv")))


def ingest_sweep(
    spark: SparkSession, tables_dir: str, bronze_root=None, ledger_path=None, run_id=None, header_only: bool = False
) -> DataFrame:
    """Convert every CSV of the bucket in the entity layout; keys of the
    wrong shape are rejected with a reason and do not stop the sweep.  With
    ``header_only`` a file without records gives a Parquet file without rows."""
    run = Run(spark, "ingest_sweep", bronze_root, ledger_path, run_id)
    out = _finish(spark, tables_dir, sweep_plan(_current(spark, tables_dir)), run, header_only=header_only)
    return out.select("key", "status", "reason", "target", "n_rows")


def default_keys(current: DataFrame, date_part: str = "2026/Mar/10") -> DataFrame:
    """Every current key of seven parts whose date folders equal ``date_part``."""
    p = K.parts("key")
    return current.filter((F.size(p) == 7) & (F.array_join(F.slice(p, 4, 3), "/") == date_part)).select("key")


def keys_plan(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve named keys to current objects; unknown keys are ``missing``, and
    a key whose target any other current key would write too is rejected, named
    or not: else a later run could replace this one's output."""
    named = keys.select("key").distinct()
    planned = entity_plan(named.join(current, "key", "left"), formats=tuple(K.FORMATS))
    reached = entity_plan(current.select("key").distinct(), formats=tuple(K.FORMATS))
    clash = (
        M.mark_collisions(reached.filter(F.col("target").isNotNull()).select("key", "target"))
        .filter("collides").select("key", F.lit("target_collision").alias("_clash"))
    )
    planned = (
        planned.join(clash, "key", "left")
        .withColumn("reason", F.coalesce("reason", "_clash"))
        .withColumn("status", F.when(F.col("_clash").isNotNull(), F.lit("rejected")).otherwise(F.col("status")))
        .drop("_clash")
    )
    return planned.withColumn(
        "status", F.when(F.col("object_id").isNull(), F.lit("missing")).otherwise(F.col("status"))
    ).withColumn("reason", F.when(F.col("object_id").isNull(), F.lit(None).cast("string")).otherwise(F.col("reason"))).withColumn(
        "target", F.when(F.col("object_id").isNull(), F.lit(None).cast("string")).otherwise(F.col("target"))
    )


def ingest_key_set(
    spark: SparkSession, tables_dir: str, keys: DataFrame, fail: bool = False, job: str = "ingest_keys",
    bronze_root=None, ledger_path=None, run_id=None, attempt=None,
) -> DataFrame:
    """Convert the named keys, choosing the reader by extension."""
    run = Run(spark, job, bronze_root, ledger_path, run_id)
    plan = keys_plan(_current(spark, tables_dir), keys)
    if fail:
        M.require_valid(
            plan.filter(F.col("status") != "missing").withColumn("valid", F.col("reason").isNull())
        )
    return _finish(spark, tables_dir, plan, run, attempt)


def ingest_keys(spark: SparkSession, tables_dir: str, keys=None, fail: bool = False, **kw) -> DataFrame:
    """Convert only the named landing keys (default: every seven-part key
    dated 2026/Mar/10); in fail mode an invalid key stops the job before
    anything is written."""
    cur = _current(spark, tables_dir)
    if keys is None:
        kdf = default_keys(cur)
    elif isinstance(keys, DataFrame):
        kdf = keys
    else:
        kdf = spark.createDataFrame([(k,) for k in keys], "key string")
    out = ingest_key_set(spark, tables_dir, kdf, fail, **kw)
    return out.select("key", "status", "reason", "target", "n_rows")


def ingest_routed(spark: SparkSession, tables_dir: str, routed: DataFrame, run: Run) -> DataFrame:
    """Convert files routed to bronze, of either layout; files that share a
    target are rejected."""
    plan = (
        routed.withColumn("fmt", M.key_format())
        .withColumn("status", F.when(F.col("collides"), F.lit("rejected")))
        .withColumn("reason", F.when(F.col("collides"), F.lit("target_collision")))
    )
    return _finish(spark, tables_dir, plan, run)


def ingest_folder(
    spark: SparkSession, folder: str, bronze_root=None, ledger_path=None, run_id=None, publish: bool = True
) -> DataFrame:
    """Convert the files of all four formats below a real landing folder.  Files
    in a daily drop follow its rules, all others those of named keys.

    Without ``publish`` the files are converted and left staged.  A later call
    with the same ``run_id`` publishes them, as it does for a run that was
    stopped while publishing; the folder is not read again then."""
    run = Run(spark, "ingest_folder", bronze_root, ledger_path, run_id)
    report = ["key", "size", "status", "target", "n_rows"]
    if run.stopped(spark):
        return _finish(spark, None, None, run, publish=publish).select(report)
    tables = f"{run.work}/tables-{new_run_id()}"
    files = FO.import_folder(spark, folder, tables)
    daily = daily_plan(files, K.FORMATS, "0001-01-01", "9999-12-31")
    others = keys_plan(files, files.join(daily.select("key"), "key", "left_anti"))
    columns = ["object_id", "key", "size", "modified_at", "fmt", "target", "status", "reason"]
    out = _finish(spark, tables, daily.select(columns).unionByName(others.select(columns)), run, publish=publish)
    fs.delete_own(spark, tables)
    return out.select(report)


def ingest_incremental(spark: SparkSession, tables_dir: str, bronze_root=None, ledger_path=None, run_id=None) -> DataFrame:
    """Delta load: ingest only files the ledger has not recorded as loaded or
    empty with the same size and upload time (rewritten keys are new)."""
    run = Run(spark, "ingest_incremental", bronze_root, ledger_path, run_id)
    cur = _current(spark, tables_dir)
    cand = M.select_formats(cur)
    done = (
        LG.read_ledger(spark, tables_dir, run.ledger_path)
        .filter(F.col("status").isin("loaded", "empty"))
        .select("key", "size", "modified_at")
        .distinct()
    )
    new = cand.join(done, ["key", "size", "modified_at"], "left_anti")
    out = ingest_key_set(spark, tables_dir, new.select("key"), job="ingest_incremental",
                         bronze_root=run.bronze_root, ledger_path=run.ledger_path, run_id=run.run_id)
    return out.select("key", "size", "modified_at", "status", "reason", "target", "n_rows")


# ----------------------------------------------------------------- retries


def reprocess_failed(
    spark: SparkSession, tables_dir: str, limit: int = LG.DEFAULT_ATTEMPT_LIMIT,
    bronze_root=None, ledger_path=None, run_id=None,
) -> DataFrame:
    """Retry files whose latest attempt failed below the attempt limit."""
    run = Run(spark, "reprocess_failed", bronze_root, ledger_path, run_id)
    return _retry_round(spark, tables_dir, run, limit)


def _retry_round(spark, tables_dir, run: Run, limit: int, round_no: int | None = None) -> DataFrame:
    led = LG.read_ledger(spark, tables_dir, run.ledger_path)
    cand = LG.retry_candidates(led, limit)
    path = f"{run.work}/retry-{round_no or 0}/candidates"
    cand.write.mode("overwrite").parquet(path)
    cand = spark.read.parquet(path)
    sub = Run(spark, "retry", run.bronze_root, run.ledger_path, f"{run.run_id}-r{round_no or 0}")
    plan = keys_plan(_current(spark, tables_dir), cand.select("key")).join(cand, "key")
    out = CV.convert(spark, tables_dir, plan, sub.bronze_root, sub.work)
    out = out.join(cand, "key")
    LG.append(run.ledger_path, CV.ledger_rows(out, run.run_id, F.col("attempt")), sub.run_id)
    return out.select("key", F.col("attempt").cast("int").alias("attempt"), "status", "reason", "target", "n_rows")


def reprocess_until_settled(
    spark: SparkSession, tables_dir: str, limit: int = LG.DEFAULT_ATTEMPT_LIMIT,
    bronze_root=None, ledger_path=None, run_id=None,
) -> DataFrame:
    """Repeat retry rounds until a round retries nothing; per retried key the
    number of rounds, final attempt and final status."""
    run = Run(spark, "reprocess_until_settled", bronze_root, ledger_path, run_id)
    rounds = []
    for i in range(1, limit + 1):
        r = _retry_round(spark, tables_dir, run, limit, i)
        if r.limit(1).count() == 0:
            break
        rounds.append(r.withColumn("_round", F.lit(i)))
    if not rounds:
        return spark.createDataFrame([], "key string, rounds int, final_attempt int, final_status string")
    allr = rounds[0]
    for r in rounds[1:]:
        allr = allr.unionByName(r)
    last = F.max_by(F.struct("attempt", "status"), "_round")
    return allr.groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("rounds"), last.alias("_l")).select(
        "key", "rounds", F.col("_l.attempt").alias("final_attempt"), F.col("_l.status").alias("final_status")
    )
