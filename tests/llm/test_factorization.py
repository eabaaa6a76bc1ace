import random
import zlib

import numpy as np
import pyarrow as pa

from sluice.llm.factorization import STATISTICS, WORD_BUCKETS, FactorizationMachine, describe, score_quality

DOCUMENTS = "doc_id long, text string, n_chars long, label int, score string"


def made_up_texts(n, seed=1):
    """Invented prose, and texts spoilt by repetition or by symbols."""
    rng = random.Random(seed)
    for i in range(n):
        words = [rng.choice("aeiou") + rng.choice(["rind", "tel", "morg", "bask", "lun"]) + rng.choice("aeiou") for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        if not good:
            words = [words[0]] * len(words) if rng.random() < 0.5 else [w + "***" for w in words]
        yield i, " ".join(words), good


def test_score_is_the_sum_over_all_pairs():
    model = FactorizationMachine(np.linspace(0, 4, len(STATISTICS) * 11).reshape(-1, 11), seed=3)
    rng = np.random.default_rng(4)
    model.weights, model.bias = rng.normal(size=len(model.weights)), 0.3
    f = describe(pa.array(["one two two three", "", None, "x"]), np.array([17, 0, 0, 1]))
    index, values, rows = model.inputs(f)
    for text, score in enumerate(model.score(f)):
        own = np.flatnonzero(rows == text)
        odds = model.bias + sum(model.weights[index[i]] * values[i] for i in own)
        for a, i in enumerate(own):
            for j in own[a + 1 :]:
                odds += values[i] * values[j] * (model.factors[index[i]] @ model.factors[index[j]])
        assert abs(score - 1 / (1 + np.exp(-odds))) < 1e-9
    assert len(set(index[rows == 0])) == 3 + len(STATISTICS) and (index < WORD_BUCKETS + 12 * len(STATISTICS)).all()


def test_held_out_texts_are_judged_right(spark):
    texts = list(made_up_texts(1500))
    odd = [(2000, None, None), (2001, "", 0), (2002, "word " * 60_000, 300_000), (None, "no id", 5), (7, "same id again", None)]
    documents = spark.createDataFrame([(i, t, len(t), 9, "x") for i, t, _ in texts] + [(*r, 9, "x") for r in odd], DOCUMENTS).repartition(4)
    # Labels of held-out texts are turned round: learning from any would show.
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    labels = [(i, int(good != held_out(i)), 0) for i, _, good in texts] + [(None, 1, 0), (3, None, 0), (9999, 1, 1)]
    rows = score_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == len(texts) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    found = {r.doc_id: r for r in rows if r.doc_id is not None and r.doc_id != 7}
    assert all(r.held_out == held_out(i) for i, r in found.items())
    right = [found[i].predicted == good for i, _, good in texts if i != 7 and held_out(i)]
    assert len(right) > 200 and sum(right) > 0.97 * len(right)


def test_without_two_labels_every_score_is_the_same(spark):
    documents = spark.createDataFrame([(i, "some text", 9, 1, "x") for i in range(6)], DOCUMENTS)
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    assert {r.score for r in score_quality(documents, labels([])).collect()} == {0.5}
    assert {r.score for r in score_quality(documents.drop("n_chars"), labels([(i, 1) for i in range(6)])).collect()} == {1.0}
    assert score_quality(documents.limit(0), labels([(1, 1)])).count() == 0
