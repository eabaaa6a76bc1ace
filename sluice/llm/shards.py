"""Distribution of documents over shards by best-fit-decreasing bin packing.

Equal texts form a group that is never split.  Groups enter the shards in
order of size, each into the shard with the least room that still fits it.

Packing needs only the number of groups of each size.  Groups of one size are
interchangeable, so they are numbered where they lie and take the places that
packing found for their size.  Groups and documents stay distributed.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.store import Workspace

COMMON = 10_000
ROWS_PER_CELL = 4096


class RoomTree:
    """Bins ordered by remaining room, in a complete binary tree over the
    possible amounts; finding the tightest fit takes one walk up and down."""

    def __init__(self, capacity: int):
        self.leaves = 1 << max(1, capacity.bit_length())
        self.below: dict[int, int] = defaultdict(int)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        node = self.leaves + size
        if size >= self.leaves:
            return None
        while not self.below.get(node):
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1  # the sibling to the right holds the next larger rooms
        while node < self.leaves:
            node = 2 * node if self.below.get(2 * node) else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()


def pack(sizes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[list[tuple[int, int]]] | None:
    """Best fit for (size, number of items) pairs, largest size first: the bins
    that each pair's items enter, in turn, as (bin, number of items).  None if
    that takes over ``most`` bins of ``capacity``.  An item larger than a bin gets
    a bin of its own.

    The bin with the least room stays so while it takes items of one size, so
    it takes as many as fit at once."""
    tree, n_bins, out = RoomTree(capacity), 0, []
    for size, left in sizes:
        runs = []
        while left:
            found = tree.take_tightest(size)
            if found is None:
                found, n_bins = (capacity, n_bins), n_bins + 1
                if most is not None and n_bins > most:
                    return None
            room, number = found
            n = min(left, max(1, room // size))
            runs.append((number, n))
            left -= n
            if room > n * size:
                tree.add(room - n * size, number)
        out.append(runs)
    return out


def pack_into(sizes: list[tuple[int, int]], n_bins: int) -> list[list[tuple[int, int]]]:
    """The same for at most ``n_bins`` bins of near-equal content.  An item above
    an even share of what is left gets a bin of its own; the others go into the
    remaining bins, of the least capacity found to do."""
    left, alone = sum(size * n for size, n in sizes), 0
    own: list[list[tuple[int, int]]] = [[] for _ in sizes]
    rest = [n for _, n in sizes]
    for i, (size, n) in enumerate(sizes):
        while rest[i] and alone < n_bins - 1 and size * (n_bins - alone) > left:
            own[i].append((alone, 1))
            left, alone, rest[i] = left - size, alone + 1, rest[i] - 1
        if rest[i]:
            break
    least, slack = max(1, math.ceil(left / (n_bins - alone))), 0
    others = [(size, n) for (size, _), n in zip(sizes, rest)]
    while (bins := pack(others, least + slack, n_bins - alone)) is None:
        slack = max(1, least // 8192, 2 * slack)
    return [runs + [(alone + number, n) for number, n in more] for runs, more in zip(own, bins)]


def _counted(rows: DataFrame, by: str, order: list[str], n_rows: int) -> DataFrame:
    """``rows`` with their ``place`` (from 0, without gaps) among those of equal
    ``by``.  Places count through cells of rows, so no task numbers a whole group."""
    cells = max(1, math.ceil(n_rows / ROWS_PER_CELL))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(order[0]), F.lit(cells)))
    starts = rows.groupBy(by, "cell").agg(F.count("*").alias("n"))
    starts = starts.select(by, "cell", (F.sum("n").over(Window.partitionBy(by).orderBy("cell")) - F.col("n")).alias("start"))
    inside = F.row_number().over(Window.partitionBy(by, "cell").orderBy(*order))
    return rows.withColumn("inside", inside).join(starts, [by, "cell"]).withColumn("place", F.col("start") + F.col("inside") - 1).drop("cell", "inside", "start")


def assign_shards(documents: DataFrame, n_shards: int = 16) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, size (UTF-8
    bytes plus 1), text_crc32, law (``bytes``), shard, slot (from 0, without
    gaps in each shard) and grown_shard (null: the shard count is fixed).

    A null text counts as an empty one.  Rows that repeat a doc_id are placed
    one by one; equal texts always share a shard.  A group larger than an even
    share fills a shard of its own.
    """
    spark, space = documents.sparkSession, Workspace(documents, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = space.keep(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
        ),
        "rows",
    )
    same = ["content", "text_crc32", "size"]
    groups = space.keep(rows.groupBy(*same).agg(F.count("*").alias("copies")).withColumn("bytes", F.col("copies") * F.col("size")), "groups")
    n_rows, n_groups = groups.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count("*")).first()
    # As different sizes add up to no more than all bytes, there are at most
    # the square root of twice the bytes: 250,000 for 30 GB.
    sizes = [(r.bytes, r.n) for r in groups.groupBy("bytes").agg(F.count("*").alias("n")).orderBy(F.desc("bytes")).collect()]
    runs = []
    for (size, _), bins in zip(sizes, pack_into(sizes, n_shards)):
        first = 0
        for number, n in bins:
            runs.append((size, first, first + n, number))
            first += n
    runs = spark.createDataFrame(runs, "bytes long, first long, after long, shard int")
    placed = space.keep(
        _counted(groups, "bytes", same, n_groups).join(runs, "bytes").where("place >= first and place < after").select(*same, "copies", "shard"), "placed")
    # At most COMMON groups have this share of all rows; they meet their rows where those lie.
    common = F.col("copies") > n_rows // COMMON
    dealt = (
        rows.join(F.broadcast(placed.where(common).select(*same, F.col("shard").alias("common_shard"))), same, "left")
    )
    columns = ["doc_id", "size", "text_crc32"]
    dealt = dealt.where("common_shard is not null").select(*columns, F.col("common_shard").alias("shard")).union(
        dealt.where("common_shard is null").join(placed.where(~common), same).select(*columns, "shard"))
    return _counted(dealt, "shard", columns, n_rows // n_shards).select(
        *columns, F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes over all documents."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
