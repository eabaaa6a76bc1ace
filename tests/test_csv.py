import csv
import io

from sluice.functions import csvtext as C
from sluice.operators import csv as CSV


def _lines(spark, files):
    rows = []
    for oid, text_lines in files.items():
        for i, t in enumerate(text_lines):
            rows.append((oid, 10 + 3 * i, t))  # line numbers need not be contiguous
    return spark.createDataFrame(rows, "object_id bigint, line_no bigint, text string")


def _python(text_lines):
    ls = [t[:-1] if t.endswith("\r") else t for t in text_lines]
    if ls and ls[0].startswith("﻿"):
        ls[0] = ls[0][1:]
    recs = [r for r in csv.reader(io.StringIO("\n".join(ls), newline="")) if r != []]
    return [[None if v == "" else v for v in r] for r in recs]


def _ours(spark, files):
    recs = CSV.records(_lines(spark, files), block_lines=4)
    hdr = {r.object_id: list(r.header) for r in CSV.headers(recs).collect()}
    data = {}
    for r in CSV.data_records(recs).collect():
        data.setdefault(r.object_id, {})[r.record_no] = list(r.values)
    return hdr, data


def test_quoting_rules_match_python_csv(spark):
    files = {
        1: ["﻿id,name,zip\r", '1,"Lee, Kim",007\r', '2,,""\r', "3,Ravi\r", "\r", "4, Bo ,010,extra\r"],
        2: ["id,note", '1,"say ""hi"", ok"', '2,"two', 'lines"', "", '3,"a', "", 'b"'],
        3: ["a,b"],
        4: ["x", '"open quote', "never closed"],
    }
    hdr, data = _ours(spark, files)
    for oid, text_lines in files.items():
        exp = _python(text_lines)
        assert [h or None for h in hdr[oid]] == exp[0]
        got = [data.get(oid, {})[k] for k in sorted(data.get(oid, {}))]
        if oid == 4:
            assert len(got) == 1
            continue
        assert got == exp[1:], oid


def test_one_huge_file_is_cut_like_python(spark):
    # a file far larger than the scan block, with quoted newlines spread over it
    lines = ["k,v"]
    for i in range(500):
        if i % 7 == 0:
            lines += [f'{i},"multi', f'line {i}"']
        else:
            lines.append(f"{i},plain {i}")
    hdr, data = _ours(spark, {9: lines})
    exp = _python(lines)
    assert [data[9][k] for k in sorted(data[9])] == exp[1:]


def test_open_quote_flagged(spark):
    recs = CSV.records(_lines(spark, {5: ["a,b", "1,2", '3,"x']}))
    flags = {r.record_no: r.open_quote for r in recs.collect()}
    assert flags == {0: False, 1: False, 2: True}


def test_records_agree_with_the_csv_module(spark):
    """Quotes open a value only at the start of a field, also where a block of
    lines ends within one."""
    import csv
    import io

    files = {
        1: ['a,b', '1,5" pipe', '2,6', '3,7'],
        2: ['a,b', '"x', 'y, ""z""', '",1', 'p"q,"r', '', '"",s"', 't,u'],
        3: ['﻿"h,1",b', '"a"b"c,2', '",",""', '"', '"', ',"', 'end",3'],
    }
    lines = spark.createDataFrame([(k, i, t) for k, v in files.items() for i, t in enumerate(v)], "object_id long, line_no long, text string")
    for block_lines in (1, 2, 3, 100):
        found = CSV.records(lines, block_lines).withColumn("v", C.values("raw")).orderBy("object_id", "record_no").collect()
        for k, v in files.items():
            text = "\n".join(v).removeprefix("﻿")
            expected = [[x or None for x in r] for r in csv.reader(io.StringIO(text)) if r]
            assert [r.v for r in found if r.object_id == k] == expected
