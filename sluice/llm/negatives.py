"""Hard negatives: rows that score close to an anchor's positives although
their label differs.

All scores are exact inner products of whole-number vectors, found by the
method of Four Russians.  For every eight dimensions of an anchor a table holds
the sum of each subset of its components.  A candidate is taken apart into bit
planes, and eight bits of a plane are one byte, which picks a table entry; the
planes' sums are added up with shifts.  No component is ever multiplied.

Anchors go to the tasks in blocks of bounded size, and every block meets all
rows where they lie, so the rows are never shuffled.  Each task keeps only the
best few of its rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.store import Workspace
from sluice.llm.vectors import to_matrix, whole_numbers

ANCHORS_PER_PASS = 16_384
_TABLE_ANCHORS = 256  # anchors whose tables are in use at once
_ROWS = 256  # candidates scored at once
_NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight columns of ``anchors``, the 256 sums of their subsets:
    (groups, subsets, anchors)."""
    n, dims = anchors.shape
    groups = anchors.T.reshape(dims // 8, 8, n)
    sums = np.zeros((dims // 8, 256, n), anchors.dtype)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + groups[:, j, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement bits of ``rows``, eight columns to a byte: (planes,
    groups, rows), the sign plane first."""
    width = 1 + int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length()
    n, dims = rows.shape
    bits = (rows[None] >> np.arange(width, dtype=rows.dtype)[::-1, None, None]) & 1
    packed = np.packbits(bits.astype(np.uint8).reshape(width, n, dims // 8, 8), axis=3, bitorder="little")
    return np.ascontiguousarray(packed[..., 0].transpose(0, 2, 1))


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products, (rows, anchors), by table look-ups, shifts and additions."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for i, plane in enumerate(planes):
        total <<= 1
        for table, index in zip(sums, plane):
            np.take(table, index, axis=0, out=found, mode="clip")
            total += found
        if i == 0:
            np.negative(total, out=total)
    return total


class Best:
    """The first ``k`` (score, id) pairs of each slot: the highest scores, and
    of equal ones the least ids.  Equal pairs count once."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.least = np.full(slots, _NONE)  # a lower score cannot enter
        self.found = [np.zeros(0, np.int64)] * 3
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.n_waiting = 0

    def add(self, slot: np.ndarray, score: np.ndarray, number: np.ndarray) -> None:
        self.waiting.append((slot, score.astype(np.int64), number))
        self.n_waiting += len(slot)
        if self.n_waiting > 5_000 + len(self.found[0]):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        slot, score, number = map(np.concatenate, zip(self.found, *self.waiting))
        order = np.lexsort((number, -score, slot))
        slot, score, number = slot[order], score[order], number[order]
        new = np.ones(len(slot), bool)
        new[1:] = (np.diff(slot) != 0) | (np.diff(score) != 0) | (np.diff(number) != 0)
        slot, score, number = slot[new], score[new], number[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = place == self.k - 1
        self.least[slot[last]] = score[last]
        self.found = [x[place < self.k] for x in (slot, score, number)]
        self.waiting, self.n_waiting = [], 0
        return self.found


class Anchors:
    """One block of anchors, in order of label, as every task gets it."""

    def __init__(self, table: pa.Table, width: int):
        self.width = -(-width // 8) * 8
        order = np.argsort(table["label"].to_numpy(), kind="stable")
        self.ids, self.labels = table["id"].to_numpy()[order], table["label"].to_numpy()[order]
        self.vectors = to_matrix(table["vector"], self.width)[order]

    def tables(self, largest: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Subset sums of a few anchors at a time, wide enough for rows with
        components up to ``largest``."""
        for a in range(0, len(self.ids), _TABLE_ANCHORS):
            part = slice(a, a + _TABLE_ANCHORS)
            vectors = self.vectors[part].astype(np.int64)
            reach = int(np.abs(vectors).sum(axis=1).max(initial=0)) * 4 * (largest + 1)
            yield part, subset_sums(vectors.astype(np.int32) if reach < 1 << 31 else vectors)


def _scan(anchors: Anchors, best: list[Best], look: Callable) -> Callable:
    """A task that scores its rows against all anchors, a few at a time.
    ``look(part, planes, sums, ids, labels, best)`` enters what it finds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = to_matrix(batch.column(2), anchors.width)
            if not len(rows):
                continue
            planes = bit_planes(rows)
            for i, (part, sums) in enumerate(anchors.tables(int(np.abs(rows).max(initial=0)))):
                look(part, planes, sums, ids, labels, best[i])
        for i, found in enumerate(best):
            slot, score, number = found.settle()
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot + i * len(found.least)), pa.array(score), pa.array(number)], ["slot", "score", "number"])

    return scan


def _positives(anchors: Anchors, k: int) -> Callable:
    """Rows of an anchor's own label with the highest scores."""

    def look(part: slice, planes, sums, ids, labels, best: Best) -> None:
        own_ids, own = anchors.ids[part], anchors.labels[part]
        for label in np.unique(own):
            a, b = np.searchsorted(own, [label, label + 1])
            same = np.flatnonzero(labels == label)
            for i in range(0, len(same), _ROWS):
                rows = same[i : i + _ROWS]
                s = scores(planes[:, :, rows], sums[:, :, a:b])
                r, c = np.nonzero((s >= best.least[a:b]) & (ids[rows, None] != own_ids[a:b]))
                best.add(c + a, s[r, c], ids[rows[r]])

    return lambda: _scan(anchors, [Best(_TABLE_ANCHORS, k) for _ in range(0, len(anchors.ids), _TABLE_ANCHORS)], look)


def _negatives(anchors: Anchors, low: np.ndarray, high: np.ndarray, k: int) -> Callable:
    """Rows of other labels with the highest scores from ``low`` to ``high``,
    for each anchor (rows) and positive (columns)."""
    n_positives = low.shape[1]

    def look(part: slice, planes, sums, ids, labels, best: Best) -> None:
        own, low_, high_ = anchors.labels[part], low[part], high[part]
        for i in range(0, len(ids), _ROWS):
            rows = slice(i, i + _ROWS)
            s = scores(planes[:, :, rows], sums)
            other = labels[rows, None] != own
            for p in range(n_positives):
                slots = np.arange(len(own)) * n_positives + p
                r, c = np.nonzero((s >= np.maximum(low_[:, p], best.least[slots])) & (s <= high_[:, p]) & other)
                best.add(slots[c], s[r, c], ids[rows][r])

    size = _TABLE_ANCHORS * n_positives
    return lambda: _scan(anchors, [Best(size, k) for _ in range(0, len(anchors.ids), _TABLE_ANCHORS)], look)


def _first(rows: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each slot over all tasks, numbered from 1."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "number")
    return rows.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor_every: int = 100, n_positives: int = 5, n_negatives: int = 10, share: tuple[int, int] = (30, 90)
) -> DataFrame:
    """One row per anchor, positive and negative of ``vectors`` (vec_id long,
    embedding, label): anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Anchors are the rows whose id is divisible by ``anchor_every``.  An anchor's
    positives are the ``n_positives`` other rows of its label with the highest
    scores.  Its negatives for a positive are the ``n_negatives`` best rows of
    other labels with a score of ``share`` percent of the positive's.  Of equal
    scores the smaller id comes first.

    Rows without an id, a label or a whole vector take no part.  Copies of a row
    count once, and an anchor id with several vectors stands for the least.  A
    shorter vector continues with zeros.
    """
    spark, space = vectors.sparkSession, Workspace(vectors, "negatives")
    rows = space.keep(
        vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
        .where("id is not null and label is not null and vector is not null"),
        "rows",
    )
    anchors = rows.where(F.col("id") % anchor_every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    n_anchors = anchors.count()
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    n_passes = math.ceil(n_anchors / ANCHORS_PER_PASS)
    schema = "slot long, score long, number long"
    parts = []
    for p in range(n_passes):
        block = Anchors(anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_passes)) == p).toArrow(), width)
        scan = _positives(block, n_positives)
        best = _first(rows.mapInArrow(lambda batches: scan()(batches), schema), n_positives).toArrow()
        slot, place = best["slot"].to_numpy(), best["rank"].to_numpy() - 1
        score = best["score"].to_numpy()
        low, high = np.ones((len(block.ids), n_positives), np.int64), np.zeros((len(block.ids), n_positives), np.int64)
        low[slot, place], high[slot, place] = -(-share[0] * score // 100), share[1] * score // 100
        find = _negatives(block, low, high, n_negatives)
        found = _first(rows.mapInArrow(lambda batches: find()(batches), schema), n_negatives)
        positives = spark.createDataFrame(pa.table({
            "slot": slot * n_positives + place, "anchor_id": block.ids[slot], "positive_id": best["number"], "positive_score": score}))
        parts.append(space.keep(
            found.join(F.broadcast(positives), "slot").select(
                "anchor_id", "positive_id", "rank", F.col("number").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
            f"pass-{p}",
        ))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.schema(parts[0].schema).parquet(*(f"{space.folder}/pass-{p}" for p in range(n_passes)))
