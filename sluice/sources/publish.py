"""Publishing staged files under exact names, by tasks and with a journal.

A run first stages every file in a folder of its own, ``<staging>/_tid=<id>/``,
and writes its journal: which staged file belongs at which target.  From then on
the run can be finished at any time.  Tasks move the files, each in one step
that replaces an older file, so a target always holds its old or its new file.
A staged file that is gone has been published; whoever repeats the run moves
only what is left.

On HDFS a file cannot be replaced in one step from a task.  There the old file
is removed just before the move.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.csvtext import unique_names
from sluice.sources import fs
from sluice.sources.folder import open_folder

MOVES_PER_TASK = 500
JOURNAL = "staging string, tid long, target string, header array<string>"


def _replace(system: pafs.FileSystem, source: str, target: str) -> None:
    if system.type_name in ("local", "hdfs"):  # object stores have no folders
        system.create_dir(target.rsplit("/", 1)[0], recursive=True)
    if system.type_name == "hdfs" and system.get_file_info(target).is_file:
        system.delete_file(target)
    system.move(source, target)


def named_texts(rows: pa.RecordBatch) -> pa.Table:
    """Text columns from the third column (the names, the same in all rows) and the
    fourth (a value for each)."""
    names = unique_names(rows.column(2)[0].as_py())
    values = rows.column(3).flatten()
    columns = [values.take(pa.array(np.arange(i, len(values), len(names)))) for i in range(len(names))]
    return pa.Table.from_arrays(columns, schema=pa.schema([(name, pa.string()) for name in names]))


def record_fields(rows: pa.RecordBatch) -> pa.Table:
    """The fields of the struct in the third column."""
    return pa.Table.from_arrays(rows.column(2).flatten(), schema=pa.schema(list(rows.column(2).type)))


def piece_writer(staging: str, columns: Callable[[pa.RecordBatch], pa.Table]):
    """Write records, sorted by target id and piece (the first two columns), as one
    Parquet file for each piece: ``<staging>/_tid=<id>/piece-<n>.parquet``.  The
    file's ``columns`` are made of the rows of one piece."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(staging)
        here, out, path, n = None, None, None, 0

        def close():
            # A task that is repeated replaces its file as a whole.
            out.close()
            folder = f"{base}/_tid={here[0]}"
            system.create_dir(folder, recursive=True)
            system.move(path, f"{folder}/piece-{here[1]:09d}.parquet")

        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            first = np.flatnonzero(np.concatenate(([True], (ids[:, 1:] != ids[:, :-1]).any(axis=0))))
            for a, b in zip(first, np.append(first[1:], batch.num_rows)):
                table = columns(batch.slice(a, b - a))
                if tuple(ids[:, a]) != here:
                    if out:
                        close()
                    here, path, n = tuple(ids[:, a]), f"{base}/{uuid.uuid4().hex}", n + 1
                    out = pq.ParquetWriter(path, table.schema, filesystem=system)
                out.write_table(table)
        if out:
            close()
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    return write


def _join_pieces(system: pafs.FileSystem, folder: str, staged: list[str]) -> list[str]:
    """Make one file of a target's pieces.  They go only when the whole file is
    there, so a task that is repeated finds either all of them or that file."""
    whole = f"{folder}/whole.parquet"
    pieces = sorted(p for p in staged if p.rsplit("/", 1)[1].startswith("piece-"))
    if whole not in staged:
        if len(pieces) < 2 or len(pieces) < len(staged):
            return staged
        part = f"{folder}/{uuid.uuid4().hex}"
        with pq.ParquetWriter(part, pq.read_schema(pieces[0], filesystem=system), filesystem=system) as out:
            for path in pieces:
                out.write_table(pq.read_table(path, filesystem=system, partitioning=None))
        system.move(part, whole)
    for path in pieces:
        system.delete_file(path)
    return [whole]


def _mover(root: str):
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)
        for batch in batches:
            moved = []
            for staging, tid, target, header in zip(*(c.to_pylist() for c in batch.columns)):
                folder = f"{open_folder(staging)[1]}/_tid={tid}"
                if header is not None:  # a file with columns and no rows
                    system.create_dir(folder, recursive=True)
                    empty = pa.schema([(n, pa.string()) for n in unique_names(header)]).empty_table()
                    pq.write_table(empty, f"{folder}/empty.parquet", filesystem=system)
                staged = system.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
                staged = _join_pieces(system, folder, [f.path for f in staged if f.path.endswith(".parquet")])
                if len(staged) > 1 or not staged and not system.get_file_info(f"{base}/{target}").is_file:
                    raise RuntimeError(f"expected one staged file for {target}, found {len(staged)}")
                for path in staged:
                    _replace(system, path, f"{base}/{target}")
                moved.append(len(staged))
            yield pa.RecordBatch.from_pydict({"moved": pa.array(moved, pa.int64())})

    return move


def move_files(moves: DataFrame, root: str) -> int:
    """Move the files of a journal (or of a part of one) to ``<root>/<target>``;
    returns how many had not been moved before."""
    tasks = max(1, math.ceil(moves.count() / MOVES_PER_TASK))
    # A number of tasks that is asked for is kept, however small the table.
    done = moves.select("staging", "tid", "target", "header").repartition(tasks, "tid").mapInArrow(_mover(root), "moved long")
    return done.agg(F.coalesce(F.sum("moved"), F.lit(0))).first()[0]


def move_unchanged(files: DataFrame, source: str, target: str) -> int:
    """Move the files ``<source>/<key>`` of ``files`` (key, size, modified_at) to
    ``<target>/<key>``, by tasks; returns how many were moved.  A file that was
    replaced or moved since it was listed is passed over."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, base), to = open_folder(source), open_folder(target)[1]
        for batch in batches:
            n = 0
            for key, size, modified in zip(*(c.to_pylist() for c in batch.columns)):
                info = system.get_file_info(f"{base}/{key}")
                listed = pa.scalar(info.mtime, pa.timestamp("us", "UTC")).as_py() if info.is_file else None
                if (info.size, listed) == (size, modified):
                    _replace(system, info.path, f"{to}/{key}")
                    n += 1
            yield pa.RecordBatch.from_pydict({"moved": pa.array([n], pa.int64())})

    tasks = max(1, math.ceil(files.count() / MOVES_PER_TASK))
    moved = files.select("key", "size", "modified_at").repartition(tasks).mapInArrow(move, "moved long")
    return moved.agg(F.coalesce(F.sum("moved"), F.lit(0))).first()[0]


def is_prepared(spark: SparkSession, journal: str) -> bool:
    return fs.exists(spark, f"{journal}/_SUCCESS")


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    return spark.read.schema(JOURNAL).parquet(journal)


def finish(spark: SparkSession, journal: str, root: str) -> int:
    """Publish what a prepared run has not yet published, and clear its staging."""
    moves = read_journal(spark, journal)
    n = move_files(moves, root)
    for r in moves.select("staging").distinct().collect():  # one folder for each run
        fs.delete_own(spark, r["staging"])
    fs.delete_own(spark, journal)
    return n
