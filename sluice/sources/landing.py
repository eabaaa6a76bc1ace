"""The landing bucket as tables.

``landing_objects`` is the bucket inventory: one row per stored object version
(``object_id``, ``bucket``, ``key``, ``size``, ``modified_at``, ``etag``,
``storage_class``, ``is_latest``); an inventory row can be repeated.
``landing_lines`` is the objects' content: one row per line (``object_id``,
``line_no``, ``text``); a file's bytes are each text followed by a newline, in
``line_no`` order.

The helpers below only declare plans; filters and column choices reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import ensure_utc

OBJECTS = "landing_objects"
LINES = "landing_lines"
EVENTS = "upload_events"
LEDGER = "ingest_ledger"
BRONZE = "bronze_objects"
SCHEMAS = "entity_schemas"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of an export folder (``<tables_dir>/<name>.parquet``)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def current_objects(objects: DataFrame) -> DataFrame:
    """Current versions: ``is_latest`` rows, one per ``object_id`` (repeated
    inventory rows are copies and collapse)."""
    return objects.filter(F.col("is_latest")).dropDuplicates(["object_id"])


def distinct_versions(objects: DataFrame) -> DataFrame:
    """Every stored version once (repeated inventory rows collapse)."""
    return objects.dropDuplicates(["object_id"])


def without_folders(objects: DataFrame) -> DataFrame:
    """Drop folder markers (keys ending in ``/``)."""
    return objects.filter(~F.col("key").endswith("/"))


def manifest(objects: DataFrame) -> DataFrame:
    """The current files of the bucket: key, size and upload time per object."""
    return without_folders(current_objects(objects))


def content_of(lines: DataFrame, files: DataFrame, *cols: str) -> DataFrame:
    """Lines of the given files, with the files' ``cols`` attached.

    ``files`` holds one row per ``object_id``; it is far smaller than the lines,
    so the planner can broadcast it when its measured size allows, and falls
    back to a shuffle join (with adaptive skew splitting) when it does not.
    """
    keep = ["object_id", *[c for c in cols if c != "object_id"]]
    return lines.join(files.select(*keep), "object_id")


def current_content(spark: SparkSession, tables_dir: str, files_filter=None, *cols: str):
    """(files, lines) for current objects passing ``files_filter``."""
    files = current_objects(read_table(spark, tables_dir, OBJECTS))
    if files_filter is not None:
        files = files.filter(files_filter)
    lines = content_of(read_table(spark, tables_dir, LINES), files, "key", *cols)
    return files, lines
