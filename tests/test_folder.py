"""Real folders give the same tables and files as an inventory export."""

import pyarrow as pa

from sluice.plans import ingest
from sluice.sources import folder as FO


def _write(root, files):
    for key, text in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def test_lines_are_read_once_over_byte_ranges(spark, tmp_path, monkeypatch):
    text = "".join(f"{i},{'x' * (i % 7)}\r\n" for i in range(40)) + "\n\nlast without end"
    _write(tmp_path / "in", {"a/b c+%[1].csv": text, "_x/.y.sql": "one\n", "z.csv": "", "skip.txt": "no"})
    for size in (1, 5, 64, 10_000):
        monkeypatch.setattr(FO, "RANGE_BYTES", size)
        lines = []
        for start in range(0, len(text), size):
            ask = pa.RecordBatch.from_pydict({"object_id": [1], "key": ["a/b c+%[1].csv"], "start": [start]})
            for batch in FO._read_lines(str(tmp_path / "in"))(iter([ask])):
                lines += batch.to_pylist()
        assert [r["text"] for r in lines] == text.split("\n")
        numbers = [r["line_no"] for r in lines]
        assert numbers == sorted(set(numbers))
    tables = str(tmp_path / "tables")
    monkeypatch.undo()
    got = FO.import_folder(spark, str(tmp_path / "in"), tables)
    assert {(r.key, r["size"]) for r in got.collect()} == {("a/b c+%[1].csv", len(text)), ("_x/.y.sql", 4), ("z.csv", 0)}
    assert spark.read.parquet(f"{tables}/landing_lines.parquet").count() == len(text.split("\n")) + 1


def test_a_folder_is_ingested_by_layout(spark, tmp_path):
    entity, daily = "accounts/Full_load/{0}_files/2026/Mar/10/{1}.{0}", "{0}_files/Full_load/2026/Mar/05/{1}.{0}"
    a, b = entity.format("xml", "a"), entity.format("xml", "b")
    files = {
        entity.format("csv", "x y"): "h\n1\n2\n", daily.format("csv", "_d"): "h\n1\n", "stray.json": "{}", entity.format("sql", "none"): "",
        a: '<r><row id="1"><name>n</name></row></r>', b: '<r><row id="u1"><size>3</size></row></r>',
    }
    _write(tmp_path / "in", files)
    rows = {r.key: r for r in ingest.ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ledger")).collect()}
    assert {k: (r.status, r.n_rows) for k, r in rows.items()} == {
        entity.format("csv", "x y"): ("loaded", 2), daily.format("csv", "_d"): ("loaded", 1), "stray.json": ("rejected", None),
        entity.format("sql", "none"): ("empty", 0), a: ("loaded", 1), b: ("loaded", 1)}
    assert rows[daily.format("csv", "_d")].target == "bronze/2026/Mar/05/_d.parquet"
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == len(files)
    # Each XML file has its own columns and types.
    schema = lambda k: dict(spark.read.parquet(str(tmp_path / "out" / rows[k].target)).dtypes)
    assert schema(a) == {"_id": "bigint", "name": "string"} and schema(b) == {"_id": "string", "size": "bigint"}


def test_an_empty_folder_gives_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert ingest.ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ledger")).count() == 0
