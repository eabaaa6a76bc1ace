"""A folder of real landing files as the two landing tables.

Tasks list the folder and read the files in byte ranges, so a file of any size
is read in parallel.  Spark's own file readers pass over names that begin with
``_`` or ``.``; here every file counts.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.operators import manifest as M
from sluice.sources import fs
from sluice.sources import landing as L

RANGE_BYTES = 64 << 20
FILES_PER_TASK = 200
_ROWS = 10_000


def open_folder(root: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder, given as a path or a URI.  Spark's
    names for S3 (``s3a``, ``s3n``) mean the same store."""
    plain = re.sub("^s3[an]://", "s3://", root) if "://" in root else root.removeprefix("file:")
    return pafs.FileSystem.from_uri(plain.rstrip("/"))


def spread(files: DataFrame, n_bytes: int = 0) -> DataFrame:
    """``files`` (one row each) over as many tasks as reading them asks for.  By
    the size of this small table alone, one task would get all of them."""
    return files.repartition(max(1, math.ceil(files.count() / FILES_PER_TASK), math.ceil(n_bytes / RANGE_BYTES)))


def _list_files(root: str):
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                top = system.get_file_info(f"{base}/{name}")
                found = [top] if top.is_file else system.get_file_info(pafs.FileSelector(top.path, allow_not_found=True, recursive=True))
                found = [f for f in found if f.is_file]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path[len(base) + 1:] for f in found], pa.string()),
                    pa.array([f.size for f in found], pa.int64()),
                    pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")),
                ], ["key", "size", "modified_at"])

    return files


def _read_lines(root: str):
    """Lines that begin in a byte range.  A line's number is the range's start
    plus its place there, which ascends through the whole file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)

        def rows(object_id: int, first: int, lines: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([object_id] * len(lines), pa.int64()),
                pa.array(range(first, first + len(lines)), pa.int64()),
                pa.array([s.removesuffix(b"\n").decode("utf-8", "replace") for s in lines], pa.string()),
            ], ["object_id", "line_no", "text"])

        for batch in batches:
            for object_id, key, start in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{base}/{key}") as raw:
                    file = io.BufferedReader(raw, 1 << 20)
                    at, number, lines = start, start, []
                    if start:
                        file.seek(start - 1)
                        at += len(file.readline()) - 1
                    while at < start + RANGE_BYTES and (line := file.readline()):
                        at += len(line)
                        lines.append(line)
                        if len(lines) == _ROWS:
                            yield rows(object_id, number, lines)
                            number, lines = number + _ROWS, []
                    yield rows(object_id, number, lines)

    return read


def list_files(spark: SparkSession, folder: str, tops: list[str] | None = None) -> DataFrame:
    """``key, size, modified_at`` of all files at any depth below ``folder``, or
    below those of its entries that are named.  Keys are paths below the folder."""
    names = spark.createDataFrame([(n,) for n in (fs.list_names(spark, folder) if tops is None else tops)], "name string")
    return names.repartition("name").mapInArrow(_list_files(folder), "key string, size long, modified_at timestamp")


def read_lines(folder: str, objects: DataFrame) -> DataFrame:
    """``object_id, line_no, text`` of the files ``<folder>/<key>`` of ``objects``
    (object_id, key, size).  Bytes that are not UTF-8 become U+FFFD."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(RANGE_BYTES).cast("long")))
    ranges = objects.filter(F.col("size") > 0).select("object_id", "key", starts.alias("start"))
    n_bytes = objects.agg(F.sum("size")).first()[0] or 0
    return spread(ranges, n_bytes).mapInArrow(_read_lines(folder), "object_id long, line_no long, text string")


def import_folder(spark: SparkSession, folder: str, tables_dir: str, formats=K.FORMATS) -> DataFrame:
    """Write ``landing_objects`` and ``landing_lines`` for the files of
    ``formats`` at any depth below ``folder``; return the objects."""
    objects = M.select_formats(list_files(spark, folder), formats).select(
        F.monotonically_increasing_id().alias("object_id"), F.lit(folder).alias("bucket"), "key", "size", "modified_at",
        F.lit(None).cast("string").alias("etag"), F.lit(None).cast("string").alias("storage_class"), F.lit(True).alias("is_latest"),
    )
    objects.write.parquet(f"{tables_dir}/{L.OBJECTS}.parquet")
    objects = L.read_table(spark, tables_dir, L.OBJECTS)
    read_lines(folder, objects).write.parquet(f"{tables_dir}/{L.LINES}.parquet")
    return objects
