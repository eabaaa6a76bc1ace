"""Conversion keeps every record and column of small files, or says why not."""

import datetime

import pytest

from sluice.plans import convert, doc_reports, ingest

DAY = "accounts/Full_load/{0}_files/2026/Mar/10/{1}.{0}"


@pytest.fixture
def export(spark, tmp_path):
    """Write landing tables that hold the given files, by key."""

    def write(files):
        now = datetime.datetime(2026, 3, 10, 12)
        objects = [(i, "landing", k, len(t.encode()) + 1, now, f"e{i}", "STANDARD", True) for i, (k, t) in enumerate(files.items())]
        lines = [(i, n, line) for i, t in enumerate(files.values()) for n, line in enumerate(t.split("\n"))]
        spark.createDataFrame(
            objects, "object_id long, bucket string, key string, size long, modified_at timestamp, etag string, storage_class string, is_latest boolean"
        ).write.parquet(str(tmp_path / "landing_objects.parquet"))
        spark.createDataFrame(lines, "object_id long, line_no long, text string").write.parquet(str(tmp_path / "landing_lines.parquet"))
        return str(tmp_path)

    return write


def _ingest(spark, tables, tmp_path):
    return {r.key: r for r in ingest.ingest_keys(spark, tables, bronze_root=str(tmp_path / "out"), ledger_path=str(tmp_path / "ledger")).collect()}


def test_json_files_keep_their_own_columns(spark, export, tmp_path):
    pretty, other = DAY.format("json", "pretty"), DAY.format("json", "other")
    tail = DAY.format("json", "tail")
    rows = _ingest(spark, export({
        pretty: '[\n {\n  "id": 1,\n  "name": {"first": "A"}\n },\n {"id": "x", "tags": [1, 2]}\n]',
        other: '{"n": 12345678901234567890, "none": null}',
        tail: '[{"id": 1}]]',
    }), tmp_path)
    assert (rows[pretty].n_rows, rows[other].n_rows, rows[tail].status) == (2, 1, "failed")
    got = spark.read.parquet(str(tmp_path / "out" / rows[pretty].target))
    assert sorted(got.columns) == ["id", "name", "tags"]
    assert sorted((r.id, r.name and r.name.first, r.tags) for r in got.collect()) == [("1", "A", None), ("x", None, [1, 2])]
    (row,) = spark.read.parquet(str(tmp_path / "out" / rows[other].target)).collect()
    assert row.asDict().keys() == {"n", "none"} and int(row.n) == 12345678901234567890


def test_sql_files_keep_the_columns_of_all_statements(spark, export, tmp_path):
    key = DAY.format("sql", "dump")
    rows = _ingest(spark, export({key: (
        "INSERT INTO t VALUES (9);\nINSERT INTO t (a, b) VALUES (1, 'x');\nINSERT INTO t (b, c) VALUES ('y', 3), ('z', NULL);"
    )}), tmp_path)
    assert (rows[key].status, rows[key].n_rows) == ("loaded", 3)
    got = spark.read.parquet(str(tmp_path / "out" / rows[key].target))
    assert sorted(map(tuple, got.select("a", "b", "c").collect()), key=str) == [("1", "x", None), (None, "y", "3"), (None, "z", None)]


def test_keys_with_one_target_are_rejected(spark, export, tmp_path):
    a = "accounts/Full_load/files/2026/Mar/10/x.csv"
    b = "accounts/Full_load/files/2026/Mar/10/x.json"
    rows = _ingest(spark, export({a: "h\n1", b: '{"h": 2}'}), tmp_path)
    assert {(r.status, r.reason) for r in rows.values()} == {("rejected", "target_collision")}
    # The other key need not be named: a later run could name it.
    (row,) = ingest.ingest_keys(spark, str(tmp_path), [a], bronze_root=str(tmp_path / "out")).collect()
    assert (row.status, row.reason) == ("rejected", "target_collision")


def test_bad_sql_statements_are_stored_with_file_and_line(spark, export, tmp_path):
    key = DAY.format("sql", "dump")
    tables = export({key: "INSERT INTO t (a) VALUES (1);\nINSERT INTO t (a) VALUES (1, 2);"})
    run = ingest.Run(spark, "ingest_keys", run_id="stored")
    ingest.ingest_keys(spark, tables, run_id="stored").collect()
    (row,) = spark.read.parquet(f"{run.work}/bad_statements").collect()
    assert (row.key, row.line_no, row.raw, row.cause) == (key, 1, "INSERT INTO t (a) VALUES (1, 2);", "count_mismatch")


def test_ledger_has_one_row_for_a_file_of_overlapping_or_repeated_runs(spark, export, tmp_path):
    drop = "{0}_files/Full_load/2026/Mar/{1}/{2}.{0}"
    tables = export({
        drop.format("csv", "05", "x"): "h\n1", drop.format("xml", "05", "x"): "<row/>", drop.format("csv", "12", "y"): "h",
        drop.format("json", "12", "y"): '{"a": 1}', drop.format("csv", "31", "z"): "h\n1",
    })
    led = ingest.daily_backfill_ledger(spark, tables, (("2026-03-01", "2026-03-12"), ("2026-03-12", "2026-03-30"))).collect()
    assert sorted((str(r.load_date), r.key[:4], r.status, r.n_rows) for r in led) == [
        ("2026-03-05", "csv_", "loaded", 1), ("2026-03-05", "xml_", "rejected", None),
        ("2026-03-12", "csv_", "empty", 0), ("2026-03-12", "json", "loaded", 1)]
    path = str(tmp_path / "ledger")
    for _ in range(2):  # a run that is repeated after a failure keeps its id
        ingest.ingest_daily_csv(spark, tables, "2026-03-31", ledger_path=path, run_id="again")
    assert spark.read.parquet(path).count() == 1


def test_xml_rows_are_found_by_markup(spark, export, tmp_path):
    key = DAY.format("xml", "rows")
    text = '<a><!-- <row> --><row id="1" n="x>y"/><b><row id="2"><sku><![CDATA[<row>]]></sku></row></b></a>'
    tables = export({key: text, DAY.format("xml", "broken"): '<a><row id="1"><b></row><row id="2"/></a>'})
    rows = _ingest(spark, tables, tmp_path)
    assert (rows[key].status, rows[key].n_rows) == ("loaded", 2)
    assert sorted((r.id, r.sku) for r in doc_reports.xml_scan(spark, tables).filter(f"source_key = '{key}'").collect()) == [(1, None), (2, "<row>")]
    (bad,) = doc_reports.xml_bad_files(spark, tables).collect()
    assert (bad.good_rows, bad.bad_rows) == (1, 1)


def test_a_statement_has_the_first_problem_of_its_tuples(spark, export, tmp_path):
    texts = ["INSERT INTO t (a, b) VALUES (1), (now(), 2);", "INSERT INTO t (a, b) VALUES (1, 2), (3);", "INSERT INTO t (a) VALUES 5;"]
    run = ingest.Run(spark, "ingest_keys")
    ingest.ingest_keys(spark, export({DAY.format("sql", "dump"): "\n".join(texts)}), run_id=run.run_id)
    found = spark.read.parquet(f"{run.work}/bad_statements").orderBy("line_no").collect()
    assert [r.cause for r in found] == ["non_literal", "count_mismatch", "not_tuples"]
