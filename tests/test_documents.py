"""JSON files are read as Python's json module reads them, in many parts."""

import json
import random

import pytest

from sluice.operators import documents as D
from sluice.operators import sqldump as S

FIELDS = "object_id long, line_no long, text string"


def _python(text):
    """(records) of a JSON array or object; None for anything else."""
    try:
        value = json.loads(text.removeprefix("﻿"), parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return value if isinstance(value, list) else [value]


def _value(rng, depth=0):
    kind = rng.randrange(8 if depth < 3 else 5)
    if kind > 5:
        return {rng.choice(["a", "b,", "c]", 'd"{']): _value(rng, depth + 1) for _ in range(rng.randrange(4))}
    if kind == 5:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return [rng.randrange(99), rng.choice(["x", "[", '"}', "\\", "it's, ", "é\n"]), None, True, 1.5][kind]


def _documents():
    """Made-up values in several layouts, and the same texts damaged at random."""
    rng = random.Random(4)
    texts = ["", "[]", " [ ]\n\n", "[\n]", "[1,\n]", "[\n,1]", "[1,\n,2]", "[1\n,2]", "[1\n2]", "[1],\n[2]", "[1]\n[2]", "{}\n{}", "1", '"a\nb"', "[1]]",
             "[[1]", "[1}", "{'a': 1}", '["it\'s"]', "[{'a': 1},\n2]", "﻿[1,\n2]", "[1,\r\n2]\r", '[{"a": 1},\n{"a": 2}', '[\n"a,\n",\n1]', "[\n1,\n2\n]\n,\n3"]
    for _ in range(60):
        value = [_value(rng) for _ in range(rng.randrange(6))] if rng.random() < 0.8 else {"k": _value(rng)}
        text = json.dumps(value, indent=rng.choice([None, 0, 2]), ensure_ascii=rng.random() < 0.5)
        if isinstance(value, list) and rng.random() < 0.4:
            text = "[" + ",\n".join(map(json.dumps, value)) + "]"
        texts.append(text)
        at = rng.randrange(len(text))
        texts.append(text[:at] + rng.choice(["", ",", "]", "\n", '"', "{"]) + text[at + 1 :])
    return texts


@pytest.mark.parametrize("block", [1, 4096])
def test_json_parts_equal_pythons_reader(spark, monkeypatch, block):
    monkeypatch.setattr(D, "LINES_PER_BLOCK", block)
    texts = _documents()
    lines = spark.createDataFrame([(i, 3 * n, line) for i, t in enumerate(texts) for n, line in enumerate(t.split("\n"))], FIELDS)
    parts = D.json_parts(lines).cache()
    values = {r.object_id: r for r in D.json_values(parts).collect()}
    records = {}
    for r in parts.orderBy("object_id", "part").collect():
        records.setdefault(r.object_id, []).extend(r.records or [])
    for i, text in enumerate(texts):
        expected = _python(text)
        assert (i in values and values[i].one_value) == (expected is not None), text
        if expected is not None:
            # Text elements come without their quotes, and null as a null.
            found = [r if r is None or isinstance(e, str) else json.loads(r) for r, e in zip(records[i], expected)]
            assert found == expected and values[i].n_records == len(records[i]) == len(expected), text


def test_a_long_array_is_cut_into_its_elements(spark):
    text = json.dumps([{"id": i, "tags": [1, 2]} for i in range(500)], indent=1)
    parts = D.json_parts(spark.createDataFrame([(1, n, t) for n, t in enumerate(text.split("\n"))], FIELDS)).collect()
    assert len(parts) == 500 and all(len(p.records) == 1 for p in parts)


def test_values_follow_the_column_list(spark):
    texts = ["INSERT INTO t (id, values) VALUES (1, 'values (2)');", "insert into t values (1)", "INSERT INTO `values` (a) VALUES (3);"]
    rows = S.statements(spark.createDataFrame([(1, n, t) for n, t in enumerate(texts)], FIELDS)).orderBy("line_no").collect()
    assert [(r.columns, r.values_text) for r in rows] == [(["id", "values"], "(1, 'values (2)');"), (None, "(1)"), (["a"], "(3);")]


def test_parts_are_parsed_once(spark, tmp_path):
    """However often they are used: what is returned is read from written parts."""
    parts = D.json_parts(spark.createDataFrame([(1, 0, '[{"a": 1},'), (1, 1, '{"a": 2}]')], FIELDS), str(tmp_path))
    assert parts.count() == 2 and all(f"{tmp_path}/parts/" in f for f in parts.inputFiles())
