"""Merging the many small bronze files of a day into few larger ones.

Merged files are never changed.  A merge writes new ones and then a snapshot: a
table that names, for each merged file, the bronze files in it.  Readers follow
the latest snapshot that is complete, so one small write (Spark's success marker)
switches them.  Files of a merge that stopped, or of a task that ran twice, are in no
snapshot and are never read.  The bronze files themselves stay where they are.

Rows keep their source key in ``source_key``; a column of that name in a source
gets one more underscore at its end.  Columns are matched by their exact names.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.plans import bronze as BR
from sluice.plans import ingest as IG
from sluice.session import run_folder
from sluice.sources import fs
from sluice.sources import publish as PB
from sluice.sources.folder import open_folder

FILE_BYTES = 256 << 20  # of sources in one merged file, about
FILES_PER_TASK = 4
GROUP = ["entity", "load_type", "load_date"]
SOURCE = "source_key"
SNAPSHOT = (
    "entity string, load_type string, load_date date, path string, "
    "sources array<struct<target: string, source_key: string, size: bigint, modified_at: timestamp>>"
)
_ROWS = 8192


def _column(name: str) -> str:
    return f"{name}_" if name.rstrip("_").lower() == SOURCE else name


def _merger(bronze_root: str, merged_root: str):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(bronze_root)
        out_system, out_base = open_folder(merged_root)
        for batch in batches:
            paths = []
            for row in batch.select([*GROUP, "sources"]).to_pylist():
                files = [f"{base}/{s['target']}" for s in row["sources"]]
                # Files of one day mostly share their columns: keep each kind once.
                schemas = {pq.read_schema(f, filesystem=system).remove_metadata(): None for f in files}
                schemas = [pa.schema([f.with_name(_column(f.name)) for f in s]) for s in schemas]
                schema = pa.unify_schemas([pa.schema([(SOURCE, pa.string())]), *schemas], promote_options="permissive")
                folder = f"{row['entity']}/{row['load_type']}/{row['load_date']}"
                if out_system.type_name in ("local", "hdfs"):  # object stores have no folders
                    out_system.create_dir(f"{out_base}/{folder}", recursive=True)
                path = f"{folder}/{uuid.uuid4().hex}.parquet"
                with pq.ParquetWriter(f"{out_base}/{path}", schema, filesystem=out_system) as out:
                    for file, source in zip(files, row["sources"]):
                        with system.open_input_file(file) as f:
                            for part in pq.ParquetFile(f).iter_batches(_ROWS):
                                found = {_column(n): c for n, c in zip(part.schema.names, part.columns)}
                                found[SOURCE] = pa.repeat(source["source_key"], len(part))
                                out.write_batch(pa.RecordBatch.from_arrays([
                                    found[c.name].cast(c.type) if c.name in found else pa.nulls(len(part), c.type) for c in schema
                                ], schema=schema))
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in GROUP), pa.array(paths, pa.string()), batch.column("sources")],
                                             [*GROUP, "path", "sources"])

    return merge


def _snapshots(spark: SparkSession, merged_root: str) -> list[int]:
    return sorted(int(n) for n in fs.list_names(spark, f"{merged_root}/_snapshots", dirs_only=True))


def read_snapshot(spark: SparkSession, merged_root: str) -> DataFrame:
    """The merged files that readers see, with the bronze files in each."""
    for n in reversed(_snapshots(spark, merged_root)):
        if PB.is_prepared(spark, f"{merged_root}/_snapshots/{n}"):
            return spark.read.schema(SNAPSHOT).parquet(f"{merged_root}/_snapshots/{n}")
    return spark.createDataFrame([], SNAPSHOT)


def merge_files(spark: SparkSession, bronze_root: str, sources: DataFrame, merged_root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the bronze files of ``sources`` (source_key, target; the whole
    layer) for each entity, load type and day; return the snapshot.

    Days whose files are those of the last snapshot are left alone, and if all
    are, no new snapshot is written."""
    facts = BR.parquet_facts(bronze_root.rstrip("/"), sources).select("target", "size", "modified_at")
    p = K.parts("target")
    group = [F.get(p, 1).alias("entity"), F.get(p, 2).alias("load_type"),
             K.key_date(F.get(p, 4), F.get(p, 5), F.get(p, 6)).alias("load_date")]
    work = run_folder(spark, "merge_files")
    facts.join(sources.select("target", SOURCE), "target").select(*group, "target", SOURCE, "size", "modified_at").write.parquet(work)
    files = spark.read.parquet(work)
    last = read_snapshot(spark, merged_root)
    identity = ["target", SOURCE, "size", "modified_at"]
    # Every file is once among the present ones and once in the snapshot, unless its day has changed.
    both = files.select(*GROUP, *identity, F.lit(1).alias("_n")).unionByName(
        last.select(*GROUP, F.inline("sources")).withColumn("_n", F.lit(-1)))
    changed = both.groupBy(*GROUP, *identity).agg(F.sum("_n").alias("_n")).filter("_n != 0").select(*GROUP).distinct()
    files = files.join(changed, GROUP, "left_semi")
    parts = files.groupBy(*GROUP).agg(F.ceil(F.sum("size") / file_bytes).alias("_parts"))
    part = F.pmod(F.xxhash64("target"), F.greatest("_parts", F.lit(1)))
    todo = files.join(parts, GROUP).groupBy(*GROUP, part.alias("_part")).agg(
        F.sort_array(F.collect_list(F.struct(*identity))).alias("sources")).drop("_part")
    n = todo.count()
    if n or changed.limit(1).count():
        # A number of tasks that is asked for is kept, however small the table.
        new = todo.repartition(math.ceil(n / FILES_PER_TASK) or 1).mapInArrow(_merger(bronze_root, merged_root), SNAPSHOT)
        number = max(_snapshots(spark, merged_root), default=0) + 1
        new.unionByName(last.join(changed, GROUP, "left_anti").select(new.columns)).write.parquet(f"{merged_root}/_snapshots/{number}")
    fs.delete_own(spark, work)
    return read_snapshot(spark, merged_root)


def read_merged(spark: SparkSession, merged_root: str, entity: str) -> DataFrame:
    """An entity's merged rows with their source keys.  If names of its columns
    differ by case only, ``spark.sql.caseSensitive`` has to be set."""
    paths = [r.path for r in read_snapshot(spark, merged_root).filter(F.col("entity") == entity).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], f"{SOURCE} string")
    return spark.read.option("mergeSchema", True).parquet(*[fs.literal(f"{merged_root}/{p}") for p in paths])


def merged_counts(merged_root: str, snapshot: DataFrame) -> DataFrame:
    """``path, n_rows, n_values`` read from the merged files themselves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(merged_root)
        for batch in batches:
            rows, values = [], []
            for path in batch.column(0).to_pylist():
                n = v = 0
                with system.open_input_file(f"{base}/{path}") as f:
                    for part in pq.ParquetFile(f).iter_batches(_ROWS):
                        n += len(part)
                        v += sum(pc.count(c).as_py() for name, c in zip(part.schema.names, part.columns) if name != SOURCE)
                rows.append(n)
                values.append(v)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.int64()), pa.array(values, pa.int64())],
                                             ["path", "n_rows", "n_values"])

    return snapshot.select("path").mapInArrow(count, "path string, n_rows long, n_values long")


def compact_bronze(spark: SparkSession, tables_dir: str, bronze_root=None, ledger_path=None, merged_root: str | None = None) -> DataFrame:
    """Sweep the landing CSVs into bronze, merge the files of each entity, load
    type and day, and count what the merged files hold."""
    run = IG.Run(spark, "compact_bronze", bronze_root, ledger_path)
    merged_root = merged_root or f"{run.work}/merged"
    swept = IG.ingest_sweep(spark, tables_dir, bronze_root=run.bronze_root, ledger_path=run.ledger_path, run_id=run.run_id)
    loaded = swept.filter("status = 'loaded'").select(F.col("key").alias(SOURCE), "target")
    merged = merge_files(spark, run.bronze_root, loaded, merged_root)
    return merged.join(merged_counts(merged_root, merged), "path").groupBy(*GROUP).agg(
        F.sum(F.size("sources")).alias("n_sources"), F.count(F.lit(1)).alias("n_files"),
        F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"),
    )
