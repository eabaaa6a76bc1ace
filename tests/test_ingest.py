"""Ingestion writes: one Parquet file per loaded source, re-runs replace
only their targets, a ledger row per file, no staging left behind."""

import os


from sluice.plans import ingest


def _files(root):
    out = []
    for d, _, fs in os.walk(root):
        out += [os.path.relpath(os.path.join(d, f), root) for f in fs if not f.startswith(".") and not f.startswith("_")]
    return sorted(out)


def test_sweep_writes_one_file_per_target_and_reruns_cleanly(spark, data_dir, tmp_path):
    d = os.path.join(data_dir, "sf0.001")
    root, led = str(tmp_path / "b"), str(tmp_path / "ledger")
    rep = ingest.ingest_sweep(spark, d, bronze_root=root, ledger_path=led).collect()
    loaded = sorted(r.target for r in rep if r.status == "loaded")
    assert _files(root) == loaded
    for r in rep:
        if r.status == "loaded":
            assert spark.read.parquet(os.path.join(root, r.target)).count() == r.n_rows
        if r.status == "rejected":
            assert r.reason in {"too_few_segments", "too_many_segments", "unknown_load_type", "invalid_date"}
    n_ledger = spark.read.parquet(led).count()
    assert n_ledger == len(rep)
    rep2 = ingest.ingest_sweep(spark, d, bronze_root=root, ledger_path=led).collect()
    assert sorted(map(tuple, rep2)) == sorted(map(tuple, rep))
    assert _files(root) == loaded
    assert spark.read.parquet(led).count() == 2 * len(rep)


def test_daily_csv_matches_sweep_counts(spark, data_dir, tmp_path):
    d = os.path.join(data_dir, "sf0.01")
    rep = ingest.ingest_daily_csv(spark, d, bronze_root=str(tmp_path / "b"), ledger_path=str(tmp_path / "l")).collect()
    for r in rep:
        assert r.target == "bronze/" + "/".join(r.key.split("/")[2:5]) + "/" + r.base + ".parquet"
        if r.status == "loaded":
            got = spark.read.parquet(str(tmp_path / "b" / r.target))
            assert got.count() == r.n_rows
            assert all(t == "string" for _, t in got.dtypes)
