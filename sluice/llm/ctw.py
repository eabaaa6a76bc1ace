"""Scores of texts under a context-tree-weighted model of the corpus.

The model predicts a text byte by byte, each byte as eight binary decisions.
For every decision and every context of 0 to 4 preceding bytes it keeps a
Krichevsky-Trofimov estimate, and it mixes the depths by how well each has
coded the training texts.  A second, simpler score adds up word frequencies.

Counts cover all training texts and stay distributed.  Texts are packed into
blocks of bounded size; a block asks for the counts of its own distinct words
and byte strings, so no table of the whole corpus is ever sent to a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.blocks import pack, unpack
from sluice.llm.store import Workspace
from sluice.llm.words import LOWER, row_chunks, text_bytes, word_hashes

DEPTH = 4
_PIECE = 500_000  # bytes whose strings are ranked at once; bounds the working memory
_TABLE = 1 << 22
PART_STRINGS = 50_000  # strings whose contexts are mixed in one task, on average
WORD, STRING = 0, 1
END = np.uint64(0x5EED0E4DD0C5)  # the token that ends a text
_HALF = np.log(0.5)


def _rank(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes (below ``limit``) in order, and the place of each code."""
    if limit > _TABLE:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(limit, bool)
    seen[codes] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(limit, np.int32)
    place[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, place[codes]


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct strings of a byte and its ``DEPTH`` predecessors (as
    integers), the place of each byte's string among them, and the row offsets.
    Every row starts after zero bytes and ends with one more, its end mark."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    at = np.arange(len(data)) + np.repeat(np.arange(n) * (DEPTH + 1) + DEPTH, sizes)
    symbols = np.zeros(len(data) + n * (DEPTH + 1), np.uint8)
    symbols[at] = LOWER[data]
    alphabet, letters = _rank(symbols.astype(np.int64), 256)
    width, codes, ids = len(alphabet), alphabet, letters
    for k in range(1, DEPTH + 1):
        distinct, ids = _rank(ids[:-1].astype(np.int64) * width + letters[k:], len(codes) * width)
        codes = (codes[distinct // width] << 8) | alphabet[distinct % width]
    # ids[i] ends at symbol i + DEPTH; strings that end in the zeros before a row go.
    starts = offsets[:-1] + np.arange(n) * (DEPTH + 1)
    keep = np.zeros(len(ids) + 1, np.int8)
    np.add.at(keep, starts, 1)
    np.add.at(keep, starts + sizes + 1, -1)
    return codes, ids[np.cumsum(keep[:-1]) > 0], offsets + np.arange(n + 1)


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(place, v, len(distinct)).astype(np.int64) for v in values)


class Counts:
    """Keys in order with their counts in training texts and in all texts."""

    def __init__(self):
        self.keys = np.zeros(0, np.int64)
        self.trained = self.total = np.zeros(0, np.int32)

    def add(self, keys: np.ndarray, trained: np.ndarray, total: np.ndarray) -> None:
        """Add the counts of more distinct keys, in order too."""
        trained, total = trained.astype(np.int32), total.astype(np.int32)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        self.trained[at[known]] += trained[known]
        self.total[at[known]] += total[known]
        new = ~known
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.trained = np.insert(self.trained, at[new], trained[new])
        self.total = np.insert(self.total, at[new], total[new])


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and byte string occurs in a block: in training texts
    and in all texts."""
    for batch in batches:
        for block, blob in zip(batch.column(0), batch.column(1)):
            texts = unpack(blob.as_py())
            data, offsets = text_bytes(texts.column(1))
            train = ~texts.column(2).to_numpy(zero_copy_only=False)
            found = {WORD: Counts(), STRING: Counts()}
            for a, b in row_chunks(offsets, _PIECE):
                piece, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                words, word_at = word_hashes(piece, at)
                weight = np.concatenate((np.repeat(train[a:b], np.diff(word_at)), train[a:b]))
                words = np.concatenate((words, np.full(b - a, END))).view(np.int64)
                found[WORD].add(*_sum_by(words, weight, np.ones(len(weight))))
                codes, ids, rows = byte_strings(piece, at)
                total = np.bincount(ids, minlength=len(codes))
                used = total > 0
                trained = np.bincount(ids, np.repeat(train[a:b], np.diff(rows)), len(codes))
                found[STRING].add(codes[used], trained[used], total[used])
            for kind, counts in found.items():
                for i in range(0, len(counts.keys), 100_000):
                    part = slice(i, i + 100_000)
                    n = len(counts.keys[part])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, block.as_py())), pa.array(np.full(n, kind, np.int32)), pa.array(counts.keys[part]),
                        pa.array(counts.trained[part].astype(np.int64)), pa.array(counts.total[part].astype(np.int64)),
                    ], ["block", "kind", "key", "trained", "total"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift of 6, exact to about 1e-10."""
    shift = sum(np.log(x + i) for i in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence of so many zeros and ones under the
    Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


class Level:
    """The decisions met in contexts of one depth."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        """``keys`` names the node of each row that is counted here; ``below``
        is the log probability that the next depth gives."""
        self.keys, self.place = np.unique(keys, return_inverse=True)
        add = lambda v: np.bincount(self.place, v, len(self.keys))
        self.zeros, self.ones = add(zeros), add(ones)
        own = log_kt(self.zeros, self.ones)
        self.log_p = own if below is None else _HALF + np.logaddexp(own, add(below))
        self.weight = np.ones(len(own)) if below is None else np.exp(_HALF + own - self.log_p)
        self.one = (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def parents(self, depth: int) -> np.ndarray:
        return ((self.keys >> 8) & ((1 << 8 * depth) - 1)) << 8 | (self.keys & 255)


def _decisions(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node (context and the bits so far) and next bit, eight for each string."""
    last, context = strings & 255, strings >> 8 << 8
    nodes = np.stack([context | (1 << i) | (last >> (8 - i)) for i in range(8)])
    return nodes, np.stack([(last >> (7 - i)) & 1 for i in range(8)])


def _subtrees(strings: np.ndarray, trained: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """Levels DEPTH to 2; all strings with the same two last context bytes must
    be here.  Also the next bits."""
    nodes, bits = _decisions(strings)
    n = np.broadcast_to(trained, bits.shape).ravel()
    b = bits.ravel()
    levels = [Level(nodes.ravel(), n * (1 - b), n * b, None)]
    for depth in range(DEPTH - 1, 1, -1):
        low = levels[-1]
        levels.append(Level(low.parents(depth), low.zeros, low.ones, low.log_p))
    return levels, bits


def _predict(levels: list[Level], places: list[np.ndarray]) -> np.ndarray:
    """Probability of a one at each decision, from levels of growing depth and
    the decision's place in each.  A context without training texts passes its
    share to the estimate above it."""
    p, rest, estimate = 0.0, 1.0, 0.5
    for level, at in zip(levels, places):
        estimate = np.where((level.zeros + level.ones)[at] > 0, level.one[at], estimate)
        p = p + rest * level.weight[at] * estimate
        rest = rest * (1 - level.weight[at])
    return p


def _string_scores(strings: DataFrame, space: Workspace) -> DataFrame:
    """(key, value): log10 probability of a string's last byte after the others."""
    strings = space.keep(strings, "strings")
    parts = max(64, strings.count() // PART_STRINGS)
    strings = strings.withColumn("part", F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(parts)))

    def tops(table: pa.Table) -> pa.Table:
        levels, _ = _subtrees(table["key"].to_numpy(), table["trained"].to_numpy())
        low = levels[-1]
        return pa.table({"node": low.parents(1), "zeros": low.zeros, "ones": low.ones, "log_p": low.log_p})

    # Depth 1 has at most 256 contexts of 255 nodes each, whatever the corpus.
    rows = strings.groupBy("part").applyInArrow(tops, "node long, zeros double, ones double, log_p double")
    upper = rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log_p"))).orderBy("node").toPandas()
    if not len(upper):
        return strings.select("key", F.lit(0.0).alias("value"))
    one = Level(*(upper[c].to_numpy() for c in ("node", "zeros", "ones", "log_p")))
    zero = Level(one.parents(0), one.zeros, one.ones, one.log_p)

    def scores(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        levels, bits = _subtrees(keys, table["trained"].to_numpy())
        places = [levels[0].place]
        for level in levels[1:]:
            places.append(level.place[places[-1]])
        places.append(np.searchsorted(one.keys, levels[-1].parents(1))[places[-1]])
        places.append(zero.place[places[-1]])
        ones = _predict([zero, one, *reversed(levels)], places[::-1]).reshape(bits.shape)
        return pa.table({"key": keys, "value": np.log10(np.where(bits == 1, ones, 1 - ones)).sum(axis=0)})

    return strings.groupBy("part").applyInArrow(scores, "key long, value double")


def _score_block(trained_tokens: int, distinct_tokens: int):
    """Both scores of a block's texts, from the counts and scores it asked for."""
    unseen = trained_tokens + 0.5 * (distinct_tokens + 1)

    def score(blocks: pa.Table, values: pa.Table) -> pa.Table:
        kind, all_keys, all_values = (values[c].to_numpy() for c in ("kind", "key", "value"))
        known = {}
        for k in (WORD, STRING):
            keys, value = all_keys[kind == k], all_values[kind == k]
            order = np.argsort(keys)
            known[k] = (keys[order], value[order])
        del values, kind, all_keys, all_values, keys, value, order

        def look_up(k: int, wanted: np.ndarray, missing: np.ndarray) -> np.ndarray:
            keys, value = known[k]
            if not len(keys):
                return missing
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, value[at], missing)

        out = []
        for blob in blocks["texts"]:
            texts = unpack(blob.as_py())
            data, offsets = text_bytes(texts.column(1))
            held_out = texts.column(2).to_numpy(zero_copy_only=False)
            columns = []
            for a, b in row_chunks(offsets, _PIECE):
                n, piece, at = b - a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                words, word_at = word_hashes(piece, at)
                row = np.concatenate((np.repeat(np.arange(n), np.diff(word_at)), np.arange(n)))
                # A word that no other text has was not worth a reply.
                missing = (~held_out[a:b][row]).astype(float)
                count = look_up(WORD, np.concatenate((words, np.full(n, END))).view(np.int64), missing)
                codes, ids, rows = byte_strings(piece, at)
                columns.append((
                    np.diff(word_at) + 1, np.bincount(row, count > 0, n).astype(np.int64), np.bincount(row, np.log10((count + 0.5) / unseen), n),
                    np.add.reduceat(look_up(STRING, codes, np.zeros(len(codes)))[ids], rows[:-1]),
                ))
            n_tokens, n_known, base, total = map(np.concatenate, zip(*columns))
            out.append(pa.table({
                "doc_id": texts.column(0), "held_out": texts.column(2), "n_tokens": n_tokens, "n_known": n_known,
                "train_tokens": np.full(len(base), trained_tokens), "base_score": base, "score": total,
            }))
        return pa.concat_tables(out)

    return score


def score_texts(documents: DataFrame, folds: int = 5, held_out_fold: int = 1) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, held_out,
    n_tokens (words and one end), n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability by word counts) and score (log10
    probability of the text's bytes and its end under the model).

    Training texts are those whose crc32 of the doc_id, as text, is not
    ``held_out_fold`` modulo ``folds``.  ASCII capitals count as small letters.
    A null text is an empty one; both models then score the end alone.
    """
    space = Workspace(documents, "ctw")
    kind = documents.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold, F.lit(False))
    rows = documents.select("doc_id", F.col("text").cast("string"), held_out.alias("held_out"))
    blocks = space.keep(rows.mapInArrow(pack, "block long, texts binary"), "blocks")
    counts = space.keep(
        blocks.mapInArrow(_block_counts, "block long, kind int, key long, trained long, total long"), "counts")

    words, strings = counts.where(F.col("kind") == WORD), counts.where(F.col("kind") == STRING)
    by_word = words.groupBy("key").agg(F.sum("trained").alias("trained"))
    trained, distinct = by_word.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    same_key = Window.partitionBy("key")
    word_values = (
        words.select("block", "kind", "key", F.sum("trained").over(same_key).cast("double").alias("value"), F.sum("total").over(same_key).alias("n"))
        .where("n > 1").drop("n")
    )
    scored = _string_scores(strings.groupBy("key").agg(F.sum("trained").alias("trained")), space)
    string_values = strings.select("block", "kind", "key").join(scored, "key").select("block", "kind", "key", "value")
    return blocks.groupBy("block").cogroup(word_values.union(string_values).groupBy("block")).applyInArrow(
        _score_block(trained, distinct),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Both scores of every document."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
