import numpy as np
from pyspark.sql import functions as F

from sluice.operators.scan import kth_smallest, running


def test_running_sum_and_max_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        n = [5, 300, 40][g]
        order = np.sort(rng.choice(10_000, n, replace=False))
        for o in order:
            rows.append((g, int(o), int(rng.integers(-5, 9))))
    df = spark.createDataFrame(rows, "g int, o long, v long")
    out = running(df, ["g"], ["o"], F.floor(F.col("o") / 97), {
        "s_in": ("sum", "v", True), "s_ex": ("sum", "v", False), "m_ex": ("max", "v", False)}).collect()
    got = {(r.g, r.o): (r.s_in, r.s_ex, r.m_ex) for r in out}
    for g in range(3):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        s, m = 0, None
        for o, v in seq:
            assert got[(g, o)] == (s + v, s, m)
            s += v
            m = v if m is None else max(m, v)


def test_kth_smallest(spark):
    vals = [("a", x) for x in [5, 1, 1, 9, 3, 3, 3, 7]] + [("b", 4)]
    df = spark.createDataFrame(vals, "g string, x long")
    r = {row.g: row for row in kth_smallest(df, ["g"], "x", {"med": F.ceil(F.col("n") / 2)}, block_width=2).collect()}
    assert r["a"].n == 8 and r["a"].med == sorted(x for g, x in vals if g == "a")[3]
    assert r["b"].med == 4
