import hashlib
import math
import random

import numpy as np
import pytest

from sluice.llm.centroids import cluster_vectors, nearest
from sluice.llm.negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, cluster string"


def whole(vector):
    return [math.floor(256 * x) for x in vector]


def make_rows(n, dims, seed=1, spread=0.2):
    """Made-up vectors around a few centres, with copies, ties and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, spread, (6, dims))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + rng.normal(0, 0.1, dims)).astype(np.float32).tolist()
        rows.append((i, v, i % 3, None, "x"))
    for i in range(40):  # other ids with the same vector: ties
        rows.append((n + i, rows[i][1], (i + i % 2) % 3, None, "x"))
    bad = [None, [0.1] * (dims - 1) + [None], [0.1] * (dims - 1) + [math.nan], [math.inf] + [0.1] * (dims - 1)]
    return rows, [(100 * (n + i), v, 1, None, None) for i, v in enumerate(bad)]


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(3)
    for low, high in ((-300, 300), (0, 1), (-1, 0), (-(1 << 23), 1 << 23)):
        a, b = rng.integers(low, high, (7, 24)), rng.integers(low, high, (11, 24))
        assert (scores(bit_planes(b), subset_sums(a)) == b @ a.T).all()


def expected_negatives(rows, every):
    rows = [(i, whole(v), label) for i, v, label, *_ in rows if label is not None]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, v, label in rows:
        if i % every:
            continue
        ranked = sorted((-dot(v, w), j, m) for j, w, m in rows if j != i)
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -30 * p <= -100 * r[0] <= -90 * p][:10]
            out |= {(i, j, place, m, -p, -s) for place, (s, m, _) in enumerate(fits, 1)}
    return out


def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch):
    import sluice.llm.negatives as module

    monkeypatch.setattr(module, "ANCHORS_PER_PASS", 40)
    rows, bad = make_rows(700, 20)
    rows.append((5000, rows[0][1], None, None, None))
    table = spark.createDataFrame(rows + rows[:9] + bad + [(None, rows[0][1], 1, None, None)], SCHEMA).repartition(5)
    found = hard_negatives(table, anchor_every=10).collect()
    assert len(found) > 1000 and len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected_negatives(rows, 10)


def test_negatives_of_small_and_empty_tables(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    few = [(0, [1.0, 2.0], 1, None, None), (1, [1.0, 1.0], 1, None, None), (2, [0.5], 2, None, None), (3, [], 2, None, None)]
    # 256 * 256 * (1 * 1 + 2 * 1) for the positive, and half of 256 * 256 for the shorter vector
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(few, SCHEMA), share=(10, 90)).collect()] == [(0, 1, 1, 2, 196608, 32768)]


def test_nearest_equals_a_look_at_all_centroids():
    rng = np.random.default_rng(5)
    for k, dims, high in ((1, 3, 9), (2, 1, 4), (17, 5, 6), (40, 64, 300)):
        centroids, vectors = rng.integers(-high, high, (k, dims)), rng.integers(-high, high, (400, dims))
        centroids[-1] = centroids[0]
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, best = nearest(vectors, centroids)
        assert (cluster == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def expected_clusters(rows, k, rounds, seed):
    vectors = {i: whole(v) for i, v, *_ in rows}
    draw = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in draw[:k]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = {i: near(v)[1] for i, v in vectors.items()}
        for j in set(own.values()):
            members = [vectors[i] for i in own if own[i] == j]
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    out, inertia = {i: near(v) for i, v in vectors.items()}, {}
    for d, j in out.values():
        inertia[j] = inertia.get(j, 0) + d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, (d, j) in out.items()}


@pytest.mark.parametrize("n,k", [(500, 12), (3, 60)])
def test_clusters_equal_plain_rounds(spark, n, k):
    rows, bad = make_rows(n, 16) if n > 40 else (make_rows(50, 16)[0][:n], [])
    table = spark.createDataFrame(rows + bad + [(7, [0.1] * 15, 0, None, None)], SCHEMA).repartition(4)
    found = cluster_vectors(table, k=k, rounds=3, dims=16, seed=2).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected_clusters(rows, k, 3, 2)


def test_no_vectors_make_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    # An id is not needed to belong to a cluster.
    rows = cluster_vectors(spark.createDataFrame([(None, [1.0], 1, None, None)] * 2, SCHEMA), dims=1).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in rows] == [(None, 0, 0)] * 2
