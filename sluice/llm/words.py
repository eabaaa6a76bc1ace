"""Vectorised word hashing for code that runs on Arrow batches.

Words are maximal runs of bytes other than space and 0x09-0x0D; ASCII
capitals count as small letters.  A word's hash is the sum of one random
64-bit value for each (position, byte), so it depends on content only and is
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PIECE = 1 << 20  # bytes hashed at once; bounds the working memory
_POSITIONS = 64  # positions whose values come from a table

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection with good avalanche)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, _POSITIONS * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and the n+1 offsets of its rows.
    A null row is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def _hash_piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in ``data``."""
    inside = ~IS_SPACE[data]
    edges = np.diff(inside, prepend=False, append=False).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    index = np.flatnonzero(inside)
    first = np.concatenate(([0], np.cumsum(ends - starts)[:-1]))
    place = index - np.repeat(starts, ends - starts)
    small = LOWER[data[index]].astype(np.int64)
    value = _VALUES[(np.minimum(place, _POSITIONS - 1) << 8) | small]
    far = np.flatnonzero(place >= _POSITIONS - 1)
    if len(far):
        value[far] = mix(((place[far].astype(np.uint64) << np.uint64(8)) | small[far].astype(np.uint64)) + np.uint64(0x632BE59BD9B4E019))
    return starts, mix(np.add.reduceat(value, first))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in reading order, and the n+1 offsets of the rows'
    words.  Words never join across rows."""
    starts, hashes = [], []
    row_ends = offsets[1:]
    at = 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        if end < len(data):
            # Cut between rows where one ends in this piece, else at a space.
            k = np.searchsorted(row_ends, end, side="right") - 1
            if k >= 0 and row_ends[k] > at:
                end = int(row_ends[k])
            else:
                spaces = np.flatnonzero(IS_SPACE[data[at:end]])
                while not len(spaces) and end < len(data):
                    end = min(end + _PIECE, len(data))
                    spaces = np.flatnonzero(IS_SPACE[data[at:end]])
                limit = int(row_ends[np.searchsorted(row_ends, at, side="right")])
                end = min(at + int(spaces[-1]) + 1, limit) if len(spaces) else min(end, limit)
        piece = data[at:end]
        inner = row_ends[(row_ends > at) & (row_ends < end)] - at
        if len(inner):
            # A space between rows keeps their words apart.
            piece = np.insert(piece, inner, 32)
        s, h = _hash_piece(piece)
        if len(inner):
            s = s - np.searchsorted(inner + np.arange(len(inner)), s, side="left")
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets, side="left")


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word windows; fewer words make one window."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + words[i : i + len(out)] + np.uint64(i + 1))
    return out


def row_chunks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose data stay near ``size`` bytes; a larger row is
    alone in its range."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1)
        yield a, b
        a = b
