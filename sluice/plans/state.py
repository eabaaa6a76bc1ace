"""A persisted current-state table of landing objects, kept by merging.

The table lives in versioned folders ``<root>/version-<n>``.  A merge reads
the newest committed version, unions a batch of inventory rows, keeps per key
the version with the greatest (modified_at, object_id) and writes the next
version.  "Greatest" is associative and commutative, so merging batches in any
order, or the same batch twice, gives the same table.  Writing a new folder
instead of overwriting keeps the previous version readable if a run dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources import fs

STATE_COLUMNS = ["key", "object_id", "size", "modified_at", "etag"]
_PREFIX = "version-"


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root, dirs_only=True):
        if name.startswith(_PREFIX) and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    v = _versions(spark, root)
    if not v:
        return None
    return spark.read.parquet(f"{root}/{_PREFIX}{v[-1]:06d}")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the version with the greatest (modified_at, object_id).
    ``max_by`` aggregates partially before the shuffle, so a hot key costs
    one row per task."""
    order = F.struct("modified_at", "object_id")
    best = F.max_by(F.struct(*STATE_COLUMNS[1:]), order)
    return rows.groupBy("key").agg(best.alias("_b")).select("key", "_b.*")


def merge_latest_versions(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` (inventory rows) into the state table at ``root``."""
    rows = batch.select(*STATE_COLUMNS)
    cur = read_state(spark, root)
    if cur is not None:
        rows = cur.select(*STATE_COLUMNS).unionByName(rows)
    v = _versions(spark, root)
    nxt = (v[-1] + 1) if v else 1
    out = f"{root}/{_PREFIX}{nxt:06d}"
    latest_per_key(rows).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
