"""Exact near-duplicate join on the Jaccard similarity of word shingles.

Documents with the same shingle set are one class, and only classes are
compared.  The join has three steps, and none of them can lose a link:

1. Sets of a size band are cut by hash into k parts.  Linked sets of the band
   differ in fewer than k shingles, so they agree on some whole parts; classes that
   share the content of a rare part, and whose small bitmaps leave a link possible, fall
   into one candidate group.  Short texts with one line in common thus stay apart.
2. Candidate groups are laid out as tiles of bounded size: small groups share
   a tile, large ones are split into size bands and blocks.
3. In a tile, bitmap signatures bound the overlap of two sets from above by bit
   counts.  Pairs that could still link are intersected exactly.  Pairs that
   are connected already are passed over, so a tile returns a spanning forest
   of its links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.expr import numbered
from sluice.llm.store import Workspace
from sluice.llm.words import mix, row_chunks, shingle_hashes, text_bytes, word_hashes

BAND = 1.5  # ratio of a size band's ends
TILE_CLASSES = 2048
TILE_SHINGLES = 4_000_000
SPARE = 8  # of so many shingles that may differ, one more part has to agree
KEY_ROWS = 4096  # sets with one key that are compared at once, about
_TEXT = 1 << 23
_BITS = 256


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets, _TEXT):
        words, at = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        for i in range(b - a):
            yield np.unique(shingle_hashes(words[at[i] : at[i + 1]], n))


def class_of(hashes: np.ndarray) -> int:
    """A 64-bit name for the set."""
    return int(mix(np.add.reduce(mix(hashes), keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked, different sets share at least
    :func:`keys_shared` at one level.

    Level i serves pairs whose smaller set is in band i, so a set joins the
    level of its own band and, near the band's start, the one below.  Sets that
    link there differ in at most ``d`` shingles, and this one differs from any
    that it links with in at most ``own``; so they agree on all but so many of
    k parts.  Parts of few shingles are easily shared by chance: the smallest
    are left out as far as this keeps enough of the agreeing ones.
    """
    n, out = len(hashes), []
    own = (100 - percent) * n // percent
    if not own:
        return np.zeros(0, np.int64)  # sets this small link only if they are equal
    band = int(math.log(n) / math.log(BAND) + 1e-9)
    for level in (band, band - 1):
        end = math.ceil(BAND ** (level + 1)) + 1  # sizes of the band lie below
        if level < 0 or level < band and n * percent > 100 * end:
            continue
        d = (100 - percent) * end // percent
        if not d:
            continue
        spare = 1 + d // SPARE
        k = d + spare + d // 2
        part = ((hashes >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(k)))
        number, content = part[first], np.add.reduceat(mix(hashes), first)
        size = np.diff(np.append(first, n))
        wanted = min(d, own) + spare
        if len(first) < wanted:
            empty = np.setdiff1d(np.arange(k, dtype=np.uint64), number)
            number, content = np.concatenate((number, empty)), np.concatenate((content, np.zeros(len(empty), np.uint64)))
            size = np.concatenate((size, np.zeros(len(empty), np.int64)))
        keys = mix(content ^ mix(number + np.uint64(level << 40)))
        out.append(keys[np.lexsort((keys, size))[-wanted:]])
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def keys_shared(size: Column, percent: int) -> Column:
    """How many keys of a set of this size any set that it links with has too."""
    return 1 + F.floor(F.floor(size * (100 - percent) / 100) / SPARE)


def _describe(n: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            sizes, nodes, keys, bits = [], [], [], []
            for i, s in enumerate(shingle_sets(batch.column(1), n)):
                sizes.append(len(s))
                bits.append(np.packbits(np.bincount((s & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) > 0).tobytes())
                nodes.append(class_of(s) if len(s) else None)
                keys.append(part_keys(s, percent) if len(s) else np.zeros(0, np.int64))
                if i + 1 == len(batch) or sum(map(len, keys[-64:])) > 500_000 or len(keys) == 2000:
                    ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(at, len(sizes)), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))), pa.array(bits, pa.binary()),
                    ], ["doc_id", "n_shingles", "node", "keys", "bits"])
                    at += len(sizes)
                    sizes, nodes, keys, bits = [], [], [], []

    return describe


def _may_link(size: np.ndarray, bits: np.ndarray, i: np.ndarray | int, j: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether the bitmaps of sets i and j leave room for a link."""
    need = -(-percent * (size[i] + size[j]) // (100 + percent))
    only_i = np.bitwise_count(bits[i] & ~bits[j]).sum(axis=1, dtype=np.int64)
    only_j = np.bitwise_count(bits[j] & ~bits[i]).sum(axis=1, dtype=np.int64)
    return (size[i] - only_i >= need) & (size[j] - only_j >= need)


def _possible_links(percent: int):
    """Edges that connect all sets of a group that may link; rows (group, node,
    size, bits) come sorted by group."""

    def edges(rows: pa.Table) -> pa.RecordBatch:
        group, nodes, size = (rows[c].to_numpy() for c in ("group", "node", "size"))
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(nodes), -1)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        ends = np.append(first[1:], len(group))
        hub = np.repeat(first, ends - first)
        near = _may_link(size, bits, hub, np.arange(len(hub)), percent)
        whole = np.logical_and.reduceat(near, first)  # most groups: all sets may link with the first
        star = np.flatnonzero(np.repeat(whole, ends - first) & (nodes != nodes[hub]))
        a, b = [hub[star]], [star]
        for start, end in zip(first[~whole], ends[~whole]):
            if end - start > 2:
                order = start + np.argsort(size[start:end], kind="stable")
                found = np.array(_forest(size[order], bits[order], percent), np.int64).reshape(-1, 2)
                a.append(order[found[:, 0]])
                b.append(order[found[:, 1]])
        pairs = np.unique(np.stack((nodes[np.concatenate(a)], nodes[np.concatenate(b)])), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []  # rows whose last group may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            group = batch.column(0).to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last or rest and rest[-1].column(0)[-1].as_py() != group[0]:
                yield edges(pa.Table.from_batches([*rest, batch.slice(0, last)]))
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield edges(pa.Table.from_batches(rest))

    return link


def _forest(size: np.ndarray, bits: np.ndarray, percent: int, side: np.ndarray | None = None, linked=lambda i, j: True) -> list[tuple[int, int]]:
    """Links that connect all linked sets, in ascending order of ``size``.  ``linked``
    decides on pairs whose bitmaps leave room for a link."""
    group, out = np.arange(len(size)), []
    for i in range(1, len(size)):
        # Smaller sets that are large enough for a link with this one.
        low = int(np.searchsorted(size[:i], -(-percent * size[i] // 100)))
        near = low + np.flatnonzero(group[low:i] != group[i])
        if side is not None:
            near = near[side[near] != side[i]]
        for a in range(0, len(near), 4096):
            part = near[a : a + 4096]
            part = part[group[part] != group[i]]
            part = part[_may_link(size, bits, part, i, percent)]
            while len(part):
                j, part = part[0], part[1:]
                if linked(i, j):
                    out.append((i, int(j)))
                    group[group == group[j]] = group[i]
                    part = part[group[part] != group[i]]
    return out


def link_forest(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked sets, as pairs of positions.  ``sides``
    (0 or 1 each) limits the comparison to sets of different sides."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    size = sizes[order]
    width = 1 << max(6, int(2 * size[-1] - 1).bit_length())
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, i in enumerate(order):
        at = (sets[i] & np.uint64(width - 1)).astype(np.int64)
        np.bitwise_or.at(bits[row], at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))

    def linked(i: int, j: int) -> bool:
        large, small = sets[order[i]], sets[order[j]]
        found = np.searchsorted(large, small)
        found[found == len(large)] = 0
        shared = int((large[found] == small).sum())
        return 100 * shared >= percent * (size[i] + size[j] - shared)

    found = _forest(size, bits, percent, None if sides is None else sides[order], linked)
    return [(int(order[i]), int(order[j])) for i, j in found]


def _link_tile(n: int, percent: int):
    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("candidates").combine_chunks()
        groups, nodes, sides = (tile[c].to_numpy() for c in ("candidates", "node", "side"))
        sets, rows, links = [], [], []
        for i, s in enumerate(shingle_sets(tile["text"].chunk(0), n)):
            if class_of(s) == nodes[i]:  # else another row with this doc_id
                sets.append(s)
                rows.append(i)
            if i + 1 == len(groups) or groups[i + 1] != groups[i]:
                if len(sets) > 1:
                    side = sides[rows]
                    links += [(nodes[rows[a]], nodes[rows[b]]) for a, b in link_forest(sets, percent, side if side.any() else None)]
                sets, rows = [], []
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def rare_keys(described: DataFrame, percent: int, *carried: str) -> DataFrame:
    """The rows (n, key, node) that are needed to bring linked sets together, with
    the set's ``size`` and ``carried`` columns; a key occurs ``n`` times.

    Linked sets share several keys, so one that shares fewer with all others
    has no link, and each set can do without as many of its most frequent keys
    less one: the rarest shared key stays on both sides.  Text that many
    documents have in common thus does not make them candidates."""
    of_key = Window.partitionBy("key")
    shared = (
        described.select(F.explode("keys").alias("key"), "node")
        .select("key", "node", F.count("*").over(of_key).alias("n"), (F.min("node").over(of_key) < F.max("node").over(of_key)).alias("shared"))
        .where("shared")
    )
    sizes = described.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), *[F.first(c).alias(c) for c in carried])
    ranked = shared.groupBy("node").agg(F.sort_array(F.collect_set(F.struct("n", "key"))).alias("ranked")).join(sizes, "node")
    left = F.size("ranked") - keys_shared(F.col("size"), percent).cast("int") + 1
    return ranked.where(left > 0).select(F.explode(F.slice("ranked", F.lit(1), left)).alias("k"), "node", "size", *carried).select("k.*", "node", "size", *carried)


def candidate_links(described: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all sets which share a rare key and may link.

    The sets of a frequent key are cut into blocks, and each two blocks meet in a
    group of their own, so no task has to hold or compare all of them."""
    blocks = F.ceil(F.col("n") / KEY_ROWS).cast("int")
    rows = rare_keys(described, percent, "bits").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    group = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.select(group.alias("group"), "node", "size", "bits").repartition("group").sortWithinPartitions("group")
    return rows.mapInArrow(_possible_links(percent), "a long, b long")


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Add (tile, side) to each member (node, candidates, size), once for every
    tile it belongs to."""
    total = members.groupBy("candidates").agg(F.count("*").alias("m"), F.sum("size").alias("w"))
    small = (F.col("m") <= TILE_CLASSES) & (F.col("w") <= TILE_SHINGLES)
    weight = total.where(small).agg(F.sum("w")).first()[0] or 0
    bins = max(1, math.ceil(weight / (TILE_SHINGLES // 8)))
    sized = members.join(total, "candidates")
    together = sized.where(small).select(
        "node", "candidates", F.concat(F.lit("s"), F.pmod(F.xxhash64("candidates"), F.lit(bins))).alias("tile"), F.lit(0).alias("side"))

    # Sets of a large group link only within a band or to the next one.
    banded = sized.where(~small).withColumn("band", F.floor(F.log(F.col("size")) / -math.log(percent / 100)))
    blocks = banded.groupBy("candidates", "band").agg(
        F.ceil(F.greatest(F.count("*") / (TILE_CLASSES // 2), F.sum("size") / (TILE_SHINGLES // 2))).cast("int").alias("blocks"))
    upper = blocks.select("candidates", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    lower = blocks.select("candidates", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    placed = (
        banded.join(blocks, ["candidates", "band"]).join(upper, ["candidates", "band"], "left").join(lower, ["candidates", "band"], "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    name = lambda band, low, over, high: F.concat_ws("/", F.lit("l"), "candidates", band, low, F.lit(over), high)
    to = lambda count: F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    band, block = F.col("band"), F.col("block")
    same = F.transform(to(F.col("blocks")), lambda j: F.struct(
        name(band, F.least(j, block), 0, F.greatest(j, block)).alias("tile"), (j < block).cast("int").alias("side")))
    above = F.transform(to(F.coalesce("above", F.lit(0))), lambda j: F.struct(name(band, block, 1, j).alias("tile"), F.lit(0).alias("side")))
    below = F.transform(to(F.coalesce("below", F.lit(0))), lambda j: F.struct(name(band - 1, j, 1, block).alias("tile"), F.lit(1).alias("side")))
    split = placed.select("node", "candidates", F.explode(F.concat(same, above, below)).alias("t")).select(
        "node", "candidates", "t.tile", "t.side")
    return together.union(split)


def link_documents(documents: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``documents`` (doc_id long, text): doc_id, n_shingles
    (size of its set of ``shingle``-word sequences) and component_id, the least
    doc_id that links lead to.  Two documents link when their sets' intersection
    is at least ``percent`` of the union.

    A text with fewer words is one sequence; one without words, or null, is
    linked with nothing.  Rows that repeat a doc_id are compared one by one.
    """
    space = Workspace(documents, "jaccard")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = space.keep(rows.mapInArrow(_describe(shingle, percent), "doc_id long, n_shingles long, node long, keys array<long>, bits binary"), "sets")
    candidates = components(candidate_links(described, percent), space, "candidates")

    classes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    members = space.keep(classes.join(candidates, "node").select("node", "doc_id", "size", F.col("component").alias("candidates")), "members")
    tiles = _tiles(members.select("node", "candidates", "size"), percent)
    # Tiles meet the narrow members first, so texts are shuffled once less.
    places = tiles.join(members.select("node", "doc_id"), "node")
    links = rows.join(places, "doc_id").drop("doc_id").groupBy("tile").applyInArrow(_link_tile(shingle, percent), "a long, b long")
    linked = components(links, space, "links")

    named = described.select("doc_id", "n_shingles", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group that five-word
    shingles link at 80 percent, the one with the least doc_id stays, and one
    without a doc_id only where no other has any.  Documents without words are
    in no group and stay.  Rows that repeat a doc_id are judged by their own text.
    """
    rows = numbered(documents)
    grouped = link_documents(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle=5, percent=80)
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    placed = grouped.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", place.alias("place")), "row")
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"))
    gone = placed.join(first, "component_id").where("row <> first.row").select("row")
    return rows.join(gone, "row", "left_anti").select("document.*")


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
