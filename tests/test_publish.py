"""Publishing survives a stop at any point."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluice.plans import convert, ingest
from sluice.sources import publish
from sluice.sources.folder import open_folder

KEY = "accounts/Full_load/csv_files/2026/Mar/10/{}.csv"


def _land(root, version, names="abcdef"):
    for n in names:
        path = root / KEY.format(n)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"h,k\n{version},{n}\n{version},{n}\n")


def _read(spark, root, names="abcdef"):
    target = "bronze/" + KEY.format("{}").replace(".csv", ".parquet")
    return {n: {r.h for r in spark.read.parquet(str(root / target.format(n))).collect()} for n in names}


def test_a_stopped_run_is_finished_and_targets_are_never_missing(spark, tmp_path):
    folder, out, ledger = tmp_path / "in", tmp_path / "out", str(tmp_path / "ledger")
    _land(folder, "old")
    ingest.ingest_folder(spark, str(folder), str(out), ledger)
    _land(folder, "new")
    call = lambda **kw: ingest.ingest_folder(spark, str(folder), str(out), ledger, "second", **kw)
    assert call(publish=False).count() == 6
    assert set(map(str, _read(spark, out).values())) == {"{'old'}"}  # nothing is published yet

    run = ingest.Run(spark, "ingest_folder", str(out), ledger, "second")
    moves = publish.read_journal(spark, f"{run.work}/journal")
    some = moves.filter("target like '%/a.parquet' or target like '%/d.parquet'")
    assert publish.move_files(some, str(out)) == 2
    assert _read(spark, out) == {n: {"new"} if n in "ad" else {"old"} for n in "abcdef"}
    assert publish.move_files(some, str(out)) == 0  # a task that is repeated finds nothing to do

    _land(folder, "later")  # the stopped run ends with what it had converted
    assert {r.status for r in call().collect()} == {"loaded"}
    assert set(map(str, _read(spark, out).values())) == {"{'new'}"}
    assert not run.stopped(spark) and not list((tmp_path / "out").rglob("*staging*"))
    led = spark.read.parquet(ledger)
    assert (led.count(), led.filter("run_id = 'second'").count()) == (12, 6)


def test_a_lost_staged_file_is_an_error(spark, tmp_path):
    moves = spark.createDataFrame([(str(tmp_path / "staging"), 5, "bronze/x.parquet", None)], publish.JOURNAL)
    with pytest.raises(Exception, match="expected one staged file for bronze/x.parquet"):
        publish.move_files(moves, str(tmp_path))


def test_names_of_object_stores(monkeypatch):
    from pyarrow import fs as pafs

    asked = []
    monkeypatch.setattr(pafs, "FileSystem", type("F", (), {"from_uri": staticmethod(asked.append)}))
    for root in ("s3a://bucket/x/", "s3n://bucket", "hdfs://host/x", "file:/tmp/x", "/tmp/s3a://x"):
        open_folder(root)
    assert asked == ["s3://bucket/x", "s3://bucket", "hdfs://host/x", "/tmp/x", "/tmp/s3a://x"]


def test_a_file_of_many_pieces_becomes_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(convert, "PIECE_ROWS", 2)
    folder, out = tmp_path / "in", tmp_path / "out"
    path = folder / KEY.format("a")
    path.parent.mkdir(parents=True)
    path.write_text("h,,h\n" + "".join(f"{i},x\n" for i in range(7)))
    call = lambda **kw: ingest.ingest_folder(spark, str(folder), str(out), str(tmp_path / "ledger"), "pieces", **kw)
    call(publish=False)
    run = ingest.Run(spark, "ingest_folder", str(out), None, "pieces")
    staged = [p for p in Path(open_folder(run.work)[1]).glob("staging-*/*/*") if not p.name.startswith(".")]
    assert sorted(p.name for p in staged) == [f"piece-{i:09d}.parquet" for i in range(4)]
    # A task that stopped after it had joined the pieces and removed some of them.
    publish._join_pieces(open_folder(str(out.parent))[0], str(staged[0].parent), [str(p) for p in staged])
    staged[0].write_bytes(b"")
    assert [r.n_rows for r in call().collect()] == [7]
    (file,) = out.rglob("*.parquet")
    rows = spark.read.parquet(str(file)).collect()
    assert sorted(tuple(r) for r in rows) == [(str(i), "x", None) for i in range(7)] and rows[0].__fields__ == ["h", "_c1", "h2"]
