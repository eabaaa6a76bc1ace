"""Converting landing files into bronze Parquet files, one file per source.

A conversion plan has one row per landing file: ``object_id, key, size,
modified_at, fmt, target`` and a pre-decided ``status``/``reason`` (null for
files to read; ``rejected`` or ``missing`` otherwise).  :func:`convert`

1. reads the files of each format in one distributed pass and works out each
   file's outcome (loaded, empty, failed) and record count;
2. writes each loaded file's records as exactly one Parquet file at its target
   (staged under the run's own folder, then moved into place by tasks, replacing
   only that target; see :mod:`sluice.sources.publish`);
3. returns the outcomes, persisted in the run folder so the report does not
   re-read the landing content.

Records are written once to the run folder.  Those of CSV and SQL files are then
staged by one job, whatever their column lists; those of JSON and XML files in one
part for each schema, which every Parquet write reads on its own.  Jobs that only
count write no records.  Nothing but the outcomes stays in the run folder, and beside
them ``bad_statements``: the SQL statements that gave no records, with file, line,
text and cause.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import csvtext as C
from sluice.functions.csvtext import unique_names
from sluice.operators import csv as CSV
from sluice.operators import documents as D
from sluice.operators import sqldump as S
from sluice.plans import doc_reports as DR
from sluice.plans import ledger as LG
from sluice.session import new_run_id
from sluice.sources import fs
from sluice.sources import landing as L
from sluice.sources import publish as PB

PIECE_ROWS = 50_000
TASK_ROWS = 20_000
OUTCOME_COLUMNS = ["object_id", "key", "size", "modified_at", "fmt", "target", "status", "reason", "n_rows", "n_bad"]


def _outcome(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("object_id").cast("bigint"), "key", F.col("size").cast("bigint"), "modified_at", "fmt",
        "target",
        "status", F.col("reason").cast("string"),
        F.col("n_rows").cast("bigint"), F.col("n_bad").cast("bigint"),
    )


class Writer:
    """Stages per-target Parquet output, one file for each target."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.staging = f"{work_dir}/staging-{new_run_id()}"  # a repeated run starts afresh
        self.bad_statements = f"{work_dir}/bad_statements"
        self.bare: DataFrame | None = None  # (target, header) of files with columns and no rows

    def stage(self, rows: DataFrame, record: Column) -> None:
        """Stage the fields of the struct ``record``.  ``rows`` carries ``target``, and
        one task writes all rows of a target, so each gets a single file."""
        together = _with_tid(rows).repartition("_tid").sortWithinPartitions("_tid")
        self._write(together.select("_tid", F.lit(0).cast("long").alias("piece"), record.alias("record")), PB.record_fields)

    def _write(self, rows: DataFrame, columns) -> None:
        fs.mkdirs(self.spark, self.staging)
        rows.mapInArrow(PB.piece_writer(self.staging, columns), "n long").agg(F.sum("n")).collect()

    def stage_texts(self, rows: DataFrame, n_rows: int, values: Column) -> None:
        """Stage text records of any column lists.  ``rows`` carries ``target``,
        ``piece``, ``header`` and what ``values`` (one for each name) needs.  Each
        piece of a file is written by one task, so a huge file has many writers."""
        by = ["_tid", "piece"]
        spread = _with_tid(rows).repartition(max(1, math.ceil(n_rows / TASK_ROWS)), *by).sortWithinPartitions(*by)
        self._write(spread.select("_tid", F.col("piece").cast("long"), "header", values.alias("values")), PB.named_texts)

    def prepare(self, loaded: DataFrame, journal: str) -> None:
        """Write down which staged file belongs at which target."""
        moves = _with_tid(loaded).select("_tid", "target", F.lit(None).cast("array<string>").alias("header"))
        if self.bare is not None:
            moves = moves.unionByName(_with_tid(self.bare).select("_tid", "target", "header"))
        moves = moves.select(F.lit(self.staging).alias("staging"), F.col("_tid").alias("tid"), "target", "header")
        c = moves.agg(F.countDistinct("target").alias("t"), F.countDistinct("tid").alias("h")).first()
        if c["t"] != c["h"]:
            raise RuntimeError("target ids collide; cannot stage this batch")
        moves.write.mode("overwrite").parquet(journal)


def _with_tid(df: DataFrame) -> DataFrame:
    return df.withColumn("_tid", F.xxhash64("target"))


def with_file(rows: DataFrame, files: DataFrame, order: str) -> DataFrame:
    """``rows`` with their ``piece`` of the file, by the number ``order``, and the
    columns of ``files`` (one row per object_id).  They meet piece by piece, so the
    rows of a huge file stay spread over many tasks."""
    rows = rows.withColumn("piece", F.floor(F.col(order) / PIECE_ROWS))
    pieces = rows.select("object_id", "piece").distinct().join(files, "object_id")
    return rows.join(pieces, ["object_id", "piece"])


def by_columns(spark, rows: DataFrame, columns: str, path: str):
    """Write ``rows`` in one part for each value of ``columns`` and yield that
    value with the part read back.  Column lists are far fewer than files."""
    marked = rows.withColumn("_part", F.xxhash64(columns))
    marked.write.mode("overwrite").partitionBy("_part").parquet(path)
    schema = marked.drop("_part").schema
    found = spark.read.schema(marked.schema).parquet(path).select("_part", columns).distinct().collect()
    if len({r["_part"] for r in found}) < len(found):
        raise RuntimeError("column lists collide; cannot stage this batch")
    for r in found:
        yield r[columns], spark.read.schema(schema).parquet(f"{path}/_part={r['_part']}")


def _csv(spark, lines, files, work_dir, writer: Writer | None, bad_path: str | None, header_only: bool = False):
    recs = CSV.records(L.content_of(lines, files))
    if writer or bad_path:
        path = f"{work_dir}/records"
        recs.select("object_id", "record_no", "raw").write.mode("overwrite").parquet(path)
        recs = spark.read.parquet(path)
    if bad_path:
        data = recs.filter(F.col("record_no") > 0).join(CSV.headers(recs), "object_id")
        data.filter(F.size(C.raw_fields("raw")) != F.size("header")).select("object_id", "raw").write.mode("overwrite").parquet(f"{bad_path}/fmt=csv")
    if writer is None:
        counts = CSV.record_counts(recs).withColumnRenamed("n_records", "n_rows")
    else:
        headers = CSV.headers(recs).join(files.select("object_id", "target"), "object_id")
        rows = with_file(recs.filter(F.col("record_no") > 0), headers, "record_no")
        writer.stage_texts(rows, recs.count(), C.padded(C.values("raw"), F.size("header")))
        counts = CSV.record_counts(recs).withColumnRenamed("n_records", "n_rows")
        if header_only:
            writer.bare = headers.join(counts.filter(F.col("n_rows") == 0), "object_id").select("target", "header")
    return (
        files.join(counts, "object_id", "left")
        .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
        .withColumn("status", F.when(F.col("n_rows") > 0, F.lit("loaded")).otherwise(F.lit("empty")))
        .withColumn("reason", F.lit(None).cast("string"))
        .withColumn("n_bad", F.lit(None).cast("bigint"))
    )


def record_schema(record: str) -> Column:
    """Aggregate: the schema that all of a file's JSON records fit.  A field
    with values of different kinds, or with nulls only, is text."""
    found = F.schema_of_variant_agg(F.parse_json(record))
    found = F.regexp_replace(found, "OBJECT<", "STRUCT<")
    return F.regexp_replace(found, r"(?<=[:<] ?)(?:VARIANT|VOID)(?=[,>]|$)", "STRING")


def _json(spark, lines, files, work_dir, writer: Writer | None, bad_path: str | None):
    parts = D.json_parts(L.content_of(lines, files), f"{work_dir}/json")
    facts = files.join(D.json_values(parts), "object_id", "left").withColumn("one_value", F.coalesce("one_value", F.lit(False)))
    n = F.col("n_records")
    status = (
        F.when((F.col("size") == 0) | (F.col("one_value") & (F.col("shape") == "array") & (n == 0)), F.lit("empty"))
        .when(~F.col("one_value") | (F.col("shape") == "scalar"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    reason = F.when(status == "failed", F.when(F.col("one_value"), F.lit("not_records")).otherwise(F.lit("json_malformed")))
    out = facts.select(
        *files.columns,
        status.alias("status"),
        reason.alias("reason"),
        F.when(status == "loaded", n).when(status == "empty", F.lit(0)).alias("n_rows"),
        F.lit(None).cast("bigint").alias("n_bad"),
    )
    if writer is not None:
        loaded = out.filter(F.col("status") == "loaded").select("object_id", "target")
        el = parts.join(loaded, "object_id").select("target", F.explode("records").alias("record"))
        schemas = el.groupBy("target").agg(record_schema("record").alias("schema"))
        for schema, part in by_columns(spark, el.join(schemas, "target"), "schema", f"{work_dir}/records"):
            if schema.startswith("STRUCT<") and schema != "STRUCT<>":
                writer.stage(part, F.from_json("record", schema))
            else:  # elements that are not objects
                writer.stage(part, F.struct(F.col("record").alias("value")))
    return out


def _xml(spark, lines, files, work_dir, writer: Writer | None, bad_path: str | None, tag: str = D.ROW_TAG):
    rows = DR.xml_file_rows(files, lines, tag)
    # Written with the outcomes, so that no later step has to parse the elements for this again.
    rows = rows.withColumn("elements", F.filter("elements", lambda e: D.row_well_formed(e, tag)))
    good = F.size("elements")
    bad = F.greatest(F.col("opened") - good, F.lit(0))
    status = (
        F.when(F.col("size") == 0, F.lit("empty"))
        .when(bad > 0, F.lit("failed"))
        .when(good == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    out = rows.select(
        "object_id", "elements",
        status.alias("status"),
        F.when(status == "failed", F.lit("xml_malformed")).alias("reason"),
        F.when(status == "loaded", good).when(status == "empty", F.lit(0)).alias("n_rows"),
        F.lit(None).cast("bigint").alias("n_bad"),
    )
    path = f"{work_dir}/xml_outcomes"
    out.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    if writer is not None:
        loaded = out.filter(F.col("status") == "loaded").join(files.select("object_id", "target"), "object_id")
        el = loaded.select("target", F.explode("elements").alias("record"))
        # Files whose records have the same fields and types are read together.
        found = F.schema_of_variant_agg(F.from_xml("record", "variant", {"rowTag": tag}))
        kinds = el.groupBy("target").agg(F.regexp_replace(found, r"DECIMAL\(.*?\)", "DOUBLE").alias("kind"))
        for i, (_, part) in enumerate(by_columns(spark, el.join(kinds, "target"), "kind", f"{work_dir}/records")):
            scratch = f"{work_dir}/xml_records-{i}"
            part.select("record").write.mode("overwrite").text(scratch)
            schema = spark.read.format("xml").option("rowTag", tag).load(scratch).schema
            fields = [f for f in schema.fields if f.name != "_corrupt_record"] or [T.StructField("_VALUE", T.StringType())]
            writer.stage(part, F.from_xml("record", T.StructType(fields), {"rowTag": tag}))
    return files.join(out.drop("elements"), "object_id")


def _sql(spark, lines, files, work_dir, writer: Writer | None, bad_path: str | None):
    # Written, as each later step would cut the statements from all lines again.
    found = S.statements(L.content_of(lines, files).withColumn("raw", F.col("text")))
    found.withColumn("statement", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{work_dir}/statements")
    st = spark.read.parquet(f"{work_dir}/statements")
    first = st.groupBy("object_id").agg(F.min_by(F.struct("table_name", "columns"), "line_no").alias("_f"))
    mine = st.join(first, "object_id").filter(F.lower("table_name") == F.lower(F.col("_f.table_name")))
    # Tuples are parsed once.  What is wrong with a statement is what is wrong with its tuples.
    parsed = S.tuples(mine).withColumn("problem", S.tuple_problem())
    parsed.select("statement", "object_id", "line_no", "columns", "vals", "problem").write.mode("overwrite").parquet(f"{work_dir}/records")
    parsed = spark.read.parquet(f"{work_dir}/records")
    causes = parsed.filter(F.col("problem").isNotNull()).groupBy("statement").agg(S.first_problem("problem").alias("cause"))
    bad = mine.join(causes, "statement")
    if writer is not None:
        bad = bad.join(files.select("object_id", "key"), "object_id").select("object_id", "key", "line_no", "raw", "cause")
        bad.write.mode("overwrite").parquet(writer.bad_statements)
        bad = spark.read.schema(bad.schema).parquet(writer.bad_statements)
    if bad_path:
        bad.select("object_id", "raw").write.mode("overwrite").parquet(f"{bad_path}/fmt=sql")
        bad = spark.read.parquet(f"{bad_path}/fmt=sql")
    bad_st = bad.groupBy("object_id").agg(F.count(F.lit(1)).alias("n_bad"))
    tup = parsed.filter(F.col("problem").isNull()).select("object_id", "line_no", "columns", "vals")
    # A file's columns: every name of its good statements, in order of appearance.
    lists = tup.groupBy("object_id", "columns").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
    good = lists.groupBy("object_id").agg(
        F.sum("n").alias("n_rows"), F.sort_array(F.collect_list(F.struct("line_no", "columns"))).alias("_l")
    ).select("object_id", "n_rows", F.array_distinct(F.flatten("_l.columns")).alias("_cols"))
    out = (
        files.join(good, "object_id", "left")
        .join(bad_st, "object_id", "left")
        .join(first, "object_id", "left")
        .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
        .withColumn("n_bad", F.coalesce("n_bad", F.lit(0)))
        .withColumn("status", F.when(F.col("n_rows") > 0, F.lit("loaded")).otherwise(F.lit("empty")))
        .withColumn("reason", F.lit(None).cast("string"))
    )
    path = f"{work_dir}/sql_outcomes"
    out.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    if writer is not None:
        loaded = out.filter(F.col("status") == "loaded").select("object_id", "target", F.col("_cols").alias("header"))
        writer.stage_texts(with_file(tup, loaded, "line_no"), tup.count(), F.transform("header", S.value_of))
    return out.drop("_f", "_cols")


def convert(
    spark: SparkSession,
    tables_dir: str,
    plan: DataFrame,
    bronze_root: str | None,
    work_dir: str,
    header_only: bool = False,
    publish: bool = True,
    bad_path: str | None = None,
) -> DataFrame:
    """Work out outcomes for ``plan`` and, when ``bronze_root`` is given,
    write every loaded file to ``<bronze_root>/<target>``.  With ``header_only``
    a CSV file without records gives a file without rows.  Returns outcomes
    (``OUTCOME_COLUMNS``) read back from the run folder.

    A run that was stopped while it published is finished by a call with the
    same ``work_dir``, which converts nothing again and does not look at
    ``plan``.  Without ``publish`` the files are left staged for such a call.

    The CSV records and SQL statements that do not fit their columns are written to
    ``bad_path``, if given (see :func:`bad_records`)."""
    out_path, journal = f"{work_dir}/outcomes", f"{work_dir}/journal"
    if bronze_root and PB.is_prepared(spark, journal):
        if publish:
            PB.finish(spark, journal, bronze_root)
        return spark.read.parquet(out_path)
    lines = L.read_table(spark, tables_dir, L.LINES)
    plan_path = f"{work_dir}/plan"
    plan.select("object_id", "key", "size", "modified_at", "fmt", "target", "status", "reason").write.mode(
        "overwrite"
    ).parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    todo = plan.filter(F.col("status").isNull()).drop("status", "reason")
    writer = Writer(spark, work_dir) if bronze_root else None
    parts = [
        _outcome(plan.filter(F.col("status").isNotNull()).withColumn("n_rows", F.lit(None)).withColumn("n_bad", F.lit(None)))
    ]
    for fmt, fn in (("csv", _csv), ("json", _json), ("xml", _xml), ("sql", _sql)):
        files = todo.filter(F.col("fmt") == fmt)
        if files.limit(1).count() == 0:
            continue
        extra = {"header_only": header_only} if fmt == "csv" else {}
        parts.append(_outcome(fn(spark, lines, files, f"{work_dir}/{fmt}", writer, bad_path, **extra)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("overwrite").parquet(out_path)
    out = spark.read.parquet(out_path)
    if writer is not None:
        writer.prepare(out.filter(F.col("status") == "loaded"), journal)
        if publish:
            PB.finish(spark, journal, bronze_root)
    for name in ("plan", "csv", "json", "xml", "sql"):
        fs.delete_own(spark, f"{work_dir}/{name}")
    return out


def bad_records(spark: SparkSession, bad_path: str) -> DataFrame:
    """``object_id, raw, fmt`` of the malformed records that a conversion has met."""
    fs.mkdirs(spark, bad_path)  # there may be none
    return spark.read.schema("object_id long, raw string, fmt string").parquet(bad_path)


def ledger_rows(outcomes: DataFrame, run_id: str, attempt=None) -> DataFrame:
    """Ledger rows (one per file attempt) for a run's outcomes."""
    att = attempt if attempt is not None else F.lit(1)
    st = F.col("status")
    return LG.conform(
        outcomes.select(
            F.lit(run_id).alias("run_id"),
            "key", "size", "modified_at",
            att.cast("int").alias("attempt"),
            st.alias("status"),
            F.when(st.isin("loaded", "empty"), F.col("n_rows")).alias("n_rows"),
            F.when(st == "loaded", F.col("target")).alias("target"),
            F.when(st.isin("rejected", "failed", "missing"), F.coalesce(F.col("reason"), st)).alias("error"),
            F.current_timestamp().alias("finished_at"),
        )
    )
