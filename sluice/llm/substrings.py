"""Removal of every byte string of a given length that occurs earlier.

Earlier means in a document with a smaller doc_id, or further to the front of
the same one.  Strings are judged on the input, so overlapping ones all count.

The corpus has too many suffixes to exchange them all, so they are sampled by
content first.  Each window of ``LENGTH`` bytes has a least 20-byte hash, and
neighbouring windows with the same one form a run.  Equal windows have equal
least hashes, so only runs whose hash occurs again can hold a repeat.

Those suffixes, from the start of a run to the end of its last window, go
through a distributed merge sort.  Every block sorts its own and sends them
front-coded (without the prefix shared with the one before).  A receiving task
merges the sorted runs with a loser tree that keeps the known common prefixes
and compares only what lies beyond.  Equal suffixes come out side by side and
are settled at once.  Distinct ones can still share windows at different
distances from their starts; those windows are found by hash, among the
suffixes of one least hash at a time.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.blocks import pack, to_blob, unpack
from sluice.llm.store import Workspace
from sluice.llm.words import mix, row_chunks, text_bytes

LENGTH = 100
_SEED = 20  # bytes hashed at each position
_STEP = 1 << 18  # bytes hashed at once; bounds the working memory
_PLACE_BITS = np.uint64(22)
_PLACE = np.uint64((1 << 22) - 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
SUFFIXES_PER_PART = 50_000


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, built from windows of
    doubling length."""
    power, size, whole, done = _BYTE[data], 1, None, 0
    factor = 0x9E3779B97F4A7C15
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if length & size:
            part = power[done : done + n]
            whole = part.copy() if whole is None else whole * np.uint64(factor) + part
            done += size
        if 2 * size > length:
            return mix(whole)
        power = power[:-size] * np.uint64(factor) + power[size:]
        size, factor = 2 * size, (factor * factor + 2) % (1 << 64)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def suffix_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one window start, least hash, and number of places
    of that hash, for each run of windows.  Windows stay within their row."""
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    # A row's windows end LENGTH - 1 bytes before it does, which parts the rows.
    out = []
    for a in range(0, len(data) - LENGTH + 1, _STEP):
        hashes = window_hashes(data[a : a + _STEP + LENGTH - 1], _SEED)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_least((hashes & ~_PLACE) | places, LENGTH - _SEED + 1)
        use = inside[a : a + len(least)]
        seed = np.where(use, (least >> _PLACE_BITS) + np.uint64(1), np.uint64(0))
        first = np.flatnonzero(np.diff(seed, prepend=np.uint64(0)))
        new_place = np.concatenate(([0], np.cumsum(np.diff(least) != 0)))
        end = np.append(first[1:], len(seed))
        used = seed[first] > 0
        first, end = first[used], end[used]
        out.append((first + a, end + a, seed[first], new_place[end - 1] - new_place[first] + 1))
    if not out:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return tuple(map(np.concatenate, zip(*out)))


def common_prefix(x: bytes, y: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are given."""
    end, step = min(len(x), len(y)), 8
    while known < end:
        if x[known : known + step] == y[known : known + step]:
            known += step
            step *= 2
        elif step == 1:
            return known
        else:
            step = max(1, step // 4)
    return end


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as common prefix lengths and remainders."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(strings, strings[1:])]
    return shared, [s[n:] for n, s in zip(shared, strings)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge sorted front-coded runs: (run, position, string, length of the
    prefix shared with the string before).

    ``known[r]`` is the prefix that run r's next string shares with the last
    winner it lost to or followed.  Where two differ, the longer one wins without
    a look at the strings; where they agree, comparison starts behind it.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at, known, head = [0] * size, [0] * size, [None] * size
    for r, (_, rest) in enumerate(runs):
        head[r] = rest[0] if rest else None
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (a, b) if y is None else (b, a)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = common_prefix(x, y, known[a])
        if x[n : n + 1] <= y[n : n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while head[winner] is not None:
        string, r = head[winner], winner
        yield r, at[r], string, known[r]
        at[r] += 1
        shared, rest = runs[r]
        if at[r] < len(rest):
            known[r] = shared[at[r]]
            head[r] = string[: known[r]] + rest[at[r]]
        else:
            head[r] = None
        node = (r + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many places each block has of each least hash."""
    for batch in batches:
        for block, blob in zip(batch.column(0), batch.column(1)):
            _, _, seeds, places = suffix_runs(*text_bytes(unpack(blob.as_py()).column(1)))
            keys, where = np.unique(seeds, return_inverse=True)
            n = np.bincount(where, places, len(keys)).astype(np.int64)
            for i in range(0, len(keys), 100_000):
                k = keys[i : i + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(k), block.as_py())), pa.array(k), pa.array(n[i : i + 100_000])], ["block", "seed", "n"])


def _sorted_runs(n_parts: int):
    """A block's suffixes with a repeated seed: one sorted run for each part."""

    def send(blocks: pa.Table, repeated: pa.Table) -> pa.Table:
        again = np.sort(repeated["seed"].to_numpy()).view(np.uint64)
        out = {"part": [], "run": []}
        for block, blob in zip(blocks["block"], blocks["texts"] if len(again) else []):
            texts = unpack(blob.as_py())
            data, offsets = text_bytes(texts.column(1))
            first, end, seeds, _ = suffix_runs(data, offsets)
            at = np.minimum(np.searchsorted(again, seeds), len(again) - 1)
            first, end, seeds = (x[again[at] == seeds] for x in (first, end, seeds))
            row = np.searchsorted(offsets, first, side="right") - 1
            doc = texts.column(0).fill_null(-(1 << 63)).to_numpy()[row]
            part = (mix(seeds) % np.uint64(n_parts)).astype(np.int64)
            raw, order = data.tobytes(), np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(n_parts + 1))
            for p in np.flatnonzero(np.diff(bounds)):
                mine = order[bounds[p] : bounds[p + 1]].tolist()
                strings = [(raw[first[i] : end[i] + LENGTH - 1], i) for i in mine]
                strings.sort()
                shared, rest = front_code([s for s, _ in strings])
                i = np.array([i for _, i in strings])
                out["part"].append(int(p))
                out["run"].append(to_blob(pa.record_batch({
                    "shared": pa.array(shared, pa.int32()), "rest": pa.array(rest, pa.large_binary()), "doc": doc[i],
                    "row": row[i].astype(np.int32), "start": first[i] - offsets[row[i]], "block": np.full(len(i), block.as_py()), "seed": seeds[i],
                })))
        return pa.table({"part": pa.array(out["part"], pa.int32()), "run": pa.array(out["run"], pa.binary())})

    return send


def repeated_windows(strings: list[bytes], seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges of ``strings`` covered by windows that an earlier string of the
    same seed has, or the same string further to the front: (string, low, high).
    Strings of one seed stand together.  Looks at about ``_STEP`` bytes at once."""
    ends = np.cumsum([len(s) for s in strings])
    seen = np.zeros(0, np.uint64)  # windows of the last seed before this step
    for a, b in row_chunks(np.concatenate(([0], ends)), _STEP):
        length = np.diff(ends[a:b], prepend=ends[a - 1] if a else 0)
        stop = np.cumsum(length)
        hashes = window_hashes(np.frombuffer(b"".join(strings[a:b]), np.uint8), LENGTH)
        owner = np.repeat(np.arange(b - a), length)[: len(hashes)]
        at = np.flatnonzero(np.arange(len(hashes)) + LENGTH <= stop[owner])
        windows, owner = hashes[at], owner[at]
        again = np.ones(len(at), bool)
        again[np.unique(windows, return_index=True)[1]] = False
        if a and seeds[a] == seeds[a - 1]:
            again |= np.isin(windows, seen)
        else:
            seen = seen[:0]
        last = windows[seeds[a:b][owner] == seeds[b - 1]]
        seen = np.union1d(seen, last) if seeds[a] == seeds[b - 1] else np.unique(last)
        at, owner = at[again], owner[again]
        if len(at):
            first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
            final = np.append(first[1:], len(at)) - 1
            own = owner[first]
            begin = (stop - length)[own]
            yield own + a, at[first] - begin, at[final] + LENGTH - begin


def _repeats(part: pa.Table) -> pa.Table:
    """Byte ranges that repeat an earlier string, in one row for each block."""
    runs = [unpack(r.as_py()) for r in part["run"]]
    where = {c: np.concatenate([r.column(c).to_numpy() for r in runs]) for c in ("doc", "block", "row", "start", "seed")}
    base = np.concatenate(([0], np.cumsum([len(r) for r in runs])))
    coded = [(r.column("shared").to_pylist(), r.column("rest").to_pylist()) for r in runs]
    del runs
    rank = np.empty(base[-1], np.int64)
    rank[np.lexsort((where["start"], where["row"], where["block"], where["doc"]))] = np.arange(base[-1])

    distinct: list[tuple[int, int, bytes]] = []  # rank and number of the earliest, string
    copies, sizes, previous = [], [], None
    for r, i, string, shared in merge_runs(coded):
        n = int(base[r]) + i
        now = (int(rank[n]), n, string)
        if previous is not None and shared == len(string) == len(previous[2]):
            late = max(now, previous)
            copies.append(late[1])
            sizes.append(len(string))
            previous = min(now, previous)
        else:
            if previous is not None:
                distinct.append(previous)
            previous = now
    distinct.append(previous)
    del coded

    numbers = np.array([n for _, n, _ in distinct])
    order = np.lexsort((rank[numbers], where["seed"][numbers]))
    numbers = numbers[order]
    found = [(np.array(copies, np.int64), np.zeros(len(copies), np.int64), np.array(sizes, np.int64))]
    for own, low, high in repeated_windows([distinct[i][2] for i in order], where["seed"][numbers]):
        found.append((numbers[own], low, high))
    number, low, high = map(np.concatenate, zip(*found))
    block, row, start = (where[c][number] for c in ("block", "row", "start"))
    order = np.argsort(block, kind="stable")
    blocks, first = np.unique(block[order], return_index=True)
    cut = [
        to_blob(pa.record_batch({"row": row[i], "low": (start + low)[i], "high": (start + high)[i]}))
        for i in np.split(order, first[1:])
    ] if len(order) else []
    return pa.table({"block": pa.array(blocks, pa.int64()), "ranges": pa.array(cut, pa.binary())})


def _cut(with_text: bool):
    def cut(blocks: pa.Table, repeats: pa.Table) -> pa.Table:
        ranges = [unpack(r.as_py()) for r in repeats["ranges"]]
        row, low, high = (np.concatenate([r.column(c).to_numpy() for r in ranges] or [np.zeros(0, np.int64)]) for c in ("row", "low", "high"))
        order = np.argsort(row, kind="stable")
        row, low, high = row[order], low[order], high[order]
        out = []
        for blob in blocks["texts"]:
            texts = unpack(blob.as_py())
            data, offsets = text_bytes(texts.column(1))
            at = np.searchsorted(row, np.arange(len(offsets)))
            rows = []
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                own = slice(at[i], at[i + 1])
                change = np.zeros(b - a + 1, np.int32)
                np.add.at(change, low[own], 1)
                np.add.at(change, high[own], -1)
                mask = np.cumsum(change[:-1], dtype=np.int32) > 0
                kept = data[a:b][~mask].tobytes()
                rows.append((b - a, int(mask.sum()), int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            size, removed, spans, digest, kept = zip(*rows)
            columns = {"doc_id": texts.column(0), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digest)}
            out.append(pa.table(columns | ({"kept": pa.array(kept, pa.binary())} if with_text else {})))
        return pa.concat_tables(out)

    return cut


def remove_repeated_strings(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per row of ``documents`` (doc_id long, text): doc_id, n_bytes,
    n_removed, n_spans (maximal removed ranges), kept_sha256 and, with
    ``with_text``, kept: the remaining UTF-8 bytes, which a cut can part within
    a character.

    A null text is an empty one.  Rows that repeat a doc_id stand one after the
    other, in any order.
    """
    space = Workspace(documents, "substrings")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = space.keep(rows.mapInArrow(pack, "block long, texts binary"), "blocks")
    seeds = blocks.mapInArrow(_seeds, "block long, seed long, n long")
    repeated = space.keep(
        seeds.withColumn("n", F.sum("n").over(Window.partitionBy("seed"))).where("n > 1").select("block", "seed"), "seeds")
    n_parts = max(1, math.ceil(repeated.count() / SUFFIXES_PER_PART))
    runs = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_sorted_runs(n_parts), "part int, run binary")
    repeats = space.keep(runs.groupBy("part").applyInArrow(_repeats, "block long, ranges binary"), "repeats")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    # Blocks without repeats meet an empty table.
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(_cut(with_text), schema)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What remains of every document."""
    return remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=False)
