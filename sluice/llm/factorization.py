"""Quality of texts, judged by a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by
its stored length.  The model has a weight for each feature and a short vector
for each, whose inner products weigh pairs of features.  All pairs together are
half the difference between the squared sum and the sum of squares of those
vectors, so a text is scored in time linear in its features.

The model is fitted on a bounded sample of labelled texts, and applied to all
texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import IS_SPACE, row_chunks, text_bytes, word_hashes

WORD_BUCKETS = 4096
BINS = 12  # ranges of each statistic; every range is a feature
FACTORS = 6
_PIECE = 1_000_000  # bytes described at once; bounds the working memory

_CLASSES = {
    "space": IS_SPACE,
    "line": np.arange(256) == 10,
    "digit": (np.arange(256) >= 48) & (np.arange(256) < 58),
    "capital": (np.arange(256) >= 65) & (np.arange(256) < 91),
    "symbol": np.isin(np.arange(256), list(b"#*$%&|<>")),
    "stop": np.isin(np.arange(256), list(b".,;:!?")),
    "wide": np.arange(256) >= 128,
}
STATISTICS = (*_CLASSES, "bytes", "words", "word_bytes", "distinct_words", "repeated_words", "repeated_pairs", "stored_length")


@dataclass
class Features:
    """Words and statistics of some texts: text ``i`` has the buckets
    ``words[at[i] : at[i + 1]]``, each once."""

    words: np.ndarray
    at: np.ndarray
    statistics: np.ndarray


def _share_of_repeats(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Share of each row's keys that the row has already had."""
    n, rows = np.diff(at), np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((keys, rows))
    again = (np.diff(keys[order]) == 0) & (np.diff(rows[order]) == 0)
    return np.bincount(rows[order][1:][again], minlength=len(n)) / np.maximum(n, 1)


def describe(texts: pa.Array, stored_length: np.ndarray) -> Features:
    data, offsets = text_bytes(texts)
    hashes, at = word_hashes(data, offsets)
    n_bytes, n_words = np.diff(offsets), np.diff(at)
    rows = np.repeat(np.arange(len(n_words)), n_words)
    shares = []
    for members in _CLASSES.values():
        total = np.concatenate(([0], np.cumsum(members[data], dtype=np.int64)))
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n_bytes, 1))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:] if len(hashes) else hashes
    inside = rows[1:] == rows[:-1]
    pair_at = np.concatenate(([0], np.cumsum(np.bincount(rows[1:][inside], minlength=len(n_words)))))
    statistics = np.column_stack([
        *shares, np.log1p(n_bytes), np.log1p(n_words), (1 - shares[0]) * n_bytes / np.maximum(n_words, 1),
        1 - _share_of_repeats(hashes, at), np.bincount(rows, same, len(n_words)) / np.maximum(n_words, 1),
        _share_of_repeats(pairs[inside], pair_at), np.log1p(np.maximum(stored_length, 0)),
    ])
    keys = np.unique(rows * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    return Features(keys % WORD_BUCKETS, np.searchsorted(keys, np.arange(len(n_words) + 1) * WORD_BUCKETS), statistics)


class FactorizationMachine:
    """Probability of the label 1, from words that share a weight of one and
    statistics that weigh one each."""

    def __init__(self, edges: np.ndarray, seed: int = 0):
        self.edges = edges  # (statistics, BINS - 1)
        n = WORD_BUCKETS + edges.shape[0] * BINS
        self.bias, self.weights = 0.0, np.zeros(n)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (n, FACTORS))

    def inputs(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features, their values and their text, of all texts."""
        n, n_words = len(f.statistics), np.diff(f.at)
        bins = np.column_stack([np.searchsorted(e, s, side="right") for e, s in zip(self.edges, f.statistics.T)])
        bins += WORD_BUCKETS + np.arange(len(self.edges)) * BINS
        rows = np.concatenate((np.repeat(np.arange(n), n_words), np.repeat(np.arange(n), bins.shape[1])))
        values = np.concatenate((np.repeat(1 / np.sqrt(np.maximum(n_words, 1)), n_words), np.ones(bins.size)))
        return np.concatenate((f.words, bins.ravel())), values, rows

    def sums(self, index: np.ndarray, values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and its summed factors."""
        scaled = self.factors[index] * values[:, None]
        total = np.column_stack([np.bincount(rows, c, n) for c in scaled.T])
        squares = np.bincount(rows, np.einsum("ij,ij->i", scaled, scaled), n)
        linear = np.bincount(rows, self.weights[index] * values, n)
        return self.bias + linear + 0.5 * ((total**2).sum(axis=1) - squares), total

    def score(self, f: Features) -> np.ndarray:
        odds, _ = self.sums(*self.inputs(f), len(f.statistics))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def fit(self, f: Features, labels: np.ndarray, passes: int = 8, batch: int = 256, rate: float = 0.02, decay: float = 2e-4) -> None:
        """Minimise the log loss by Adam steps over shuffled batches."""
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        index, values, rows = self.inputs(f)
        order = np.argsort(rows, kind="stable")
        index, values = index[order], values[order]
        at = np.searchsorted(rows[order], np.arange(len(labels) + 1))
        parameters = np.column_stack((self.weights, self.factors))
        first, second, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
        random = np.random.default_rng(1)
        for _ in range(passes):
            shuffled = random.permutation(len(labels))
            for a in range(0, len(labels), batch):
                texts = shuffled[a : a + batch]
                sizes = at[texts + 1] - at[texts]
                row = np.repeat(np.arange(len(texts)), sizes)
                place = np.arange(len(row)) + np.repeat(at[texts] - np.cumsum(sizes) + sizes, sizes)
                i, x = index[place], values[place]
                self.weights, self.factors = parameters[:, 0], parameters[:, 1:]
                odds, total = self.sums(i, x, row, len(texts))
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[texts]) / len(texts)
                slope = (error[row] * x)[:, None]
                change = np.column_stack((slope, slope * (total[row] - self.factors[i] * x[:, None])))
                gradient = np.column_stack([np.bincount(i, c, len(parameters)) for c in change.T]) + decay * parameters
                step += 1
                first = 0.9 * first + 0.1 * gradient
                second = 0.999 * second + 0.001 * gradient**2
                parameters = parameters - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.bias -= rate * error.sum()
        self.weights, self.factors = parameters[:, 0].copy(), parameters[:, 1:].copy()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Features]]:
    """A few texts at a time; the first column is the text, the second its
    stored length."""
    for batch in batches:
        offsets = text_bytes(batch.column(0))[1]
        for a, b in row_chunks(offsets, _PIECE):
            part = batch.slice(a, b - a)
            yield part, describe(part.column(0), part.column(1).fill_null(0).to_numpy())


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, f in _pieces(batches):
        words = pa.ListArray.from_arrays(pa.array(f.at, pa.int32()), pa.array(f.words.astype(np.int16)))
        statistics = pa.FixedSizeListArray.from_arrays(pa.array(f.statistics.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([part.column(2), words, statistics], ["label", "words", "statistics"])


def _fitted(sample: pa.Table) -> FactorizationMachine | None:
    """The model of a described sample; None if it shows fewer than two labels."""
    labels = sample["label"].to_numpy().astype(float)
    if len(np.unique(labels)) < 2:
        return None
    words, statistics = (sample[c].combine_chunks() for c in ("words", "statistics"))
    at = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy())))
    f = Features(words.flatten().to_numpy().astype(np.int64), at, statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)))
    model = FactorizationMachine(np.quantile(f.statistics, np.arange(1, BINS) / BINS, axis=0).T)
    model.fit(f, labels)
    return model


def score_quality(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 8_000, folds: int = 5, held_out_fold: int = 0, threshold: float = 0.3
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text and, if there, n_chars):
    doc_id, held_out, score (0 to 1, higher for good texts), and predicted (1
    from ``threshold`` on, else 0).

    ``labels`` (doc_id, quality) says which documents are good (1) or not (0).
    Held-out documents, whose crc32 of the doc_id, as text, is ``held_out_fold``
    modulo ``folds``, are never learnt from.  The model is fitted on at most
    ``max_training_rows`` of the others, chosen by hash.  Where they show fewer
    than two labels, every score is their share of good ones, or 0.5.

    A null text is an empty one, and a missing length counts as 0.  Rows that
    repeat a doc_id are scored one by one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    stored = F.col("n_chars").cast("double") if "n_chars" in documents.columns else F.lit(None).cast("double")
    held_out = lambda c: F.coalesce(F.crc32(c.cast("string")) % folds == held_out_fold, F.lit(False))
    texts = documents.select(F.col("text").cast("string").alias("text"), stored.alias("n"), "doc_id")

    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    )
    sample = (
        texts.join(F.broadcast(chosen), "doc_id").select("text", "n", "label")
        .mapInArrow(_described, "label int, words array<short>, statistics array<double>")
        .limit(max_training_rows)  # matters only where documents repeat a doc_id
        .toArrow()
    )
    model = _fitted(sample)
    constant = float(np.mean(sample["label"].to_numpy())) if len(sample) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, f in _pieces(batches):
            value = np.full(len(part), constant) if model is None else model.score(f)
            yield pa.RecordBatch.from_arrays([part.column(2), part.column(3), pa.array(value)], ["doc_id", "held_out", "score"])

    scored = texts.withColumn("held_out", held_out(F.col("doc_id"))).mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality_scores(spark, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
