from sluice.operators import sqldump as S


def _tuples(spark, values_texts):
    rows = [(1, i + 1, f"INSERT INTO t (a, b, c) VALUES {v}") for i, v in enumerate(values_texts)]
    lines = spark.createDataFrame(rows, "object_id bigint, line_no bigint, text string")
    st = S.statements(lines)
    t = S.tuples(st).withColumn("problem", S.tuple_problem())
    return sorted(((r.line_no, r.tuple_no), (r.problem, list(r.vals) if r.vals is not None else None)) for r in t.collect())


def test_values_and_problems(spark):
    cases = [
        "(1, 2.50, 3);",
        "('Lee, Kim', 30, 2.5);",
        "(1, 'Ann', 30);",
        "('O''Neil', NULL, 3);",
        "('NULL', 2, 3);",
        "(1,2,3),(4,5,6);",
        "(1, 2, 3, 4);",
        "(1, 2, 3); -- note",
        "(1, ROUND(1.5, 0));",
        "(1, 'a (b) c', 'x')",
        "(1, 'unfinished",
    ]
    got = dict(_tuples(spark, cases))
    assert got[(1, 1)] == (None, ["1", "2.50", "3"])
    assert got[(2, 1)] == (None, ["Lee, Kim", "30", "2.5"])
    assert got[(3, 1)] == (None, ["1", "Ann", "30"])
    assert got[(4, 1)] == (None, ["O'Neil", None, "3"])
    assert got[(5, 1)] == (None, ["NULL", "2", "3"])
    assert got[(6, 1)] == (None, ["1", "2", "3"]) and got[(6, 2)] == (None, ["4", "5", "6"])
    assert got[(7, 1)][0] == "count_mismatch"
    assert got[(8, 1)] == (None, ["1", "2", "3"])
    assert got[(9, 1)][0] == "non_literal"
    assert got[(10, 1)] == (None, ["1", "a (b) c", "x"])
    assert got[(11, 1)][0] == "not_tuples"


def test_statement_parsing(spark):
    rows = [
        (1, 1, "  insert into `Carriers` (`id`, \"name\") VALUES (1, 'x');  -- c"),
        (1, 2, "INSERT INTO t VALUES (1, 2);"),
        (1, 3, "CREATE TABLE t (a INT);"),
        (1, 4, "﻿INSERT INTO t2 (a) VALUES ('--not a comment');"),
    ]
    st = {r.line_no: r for r in S.statements(spark.createDataFrame(rows, "object_id bigint, line_no bigint, text string")).collect()}
    assert set(st) == {1, 2, 4}
    assert st[1].table_name == "Carriers" and list(st[1].columns) == ["id", "name"] and st[1].values_text == "(1, 'x');"
    assert st[2].columns is None
    assert st[4].values_text == "('--not a comment');"


def test_parentheses_may_nest_to_any_depth(spark):
    deep = "(" * 40 + "1" + ")" * 40
    got = dict(_tuples(spark, [f"(1, 2, 3), (4, f{deep}, ')'), (7, 8, 9);", f"(1, {deep}, 3;"]))
    assert got[(1, 1)] == (None, ["1", "2", "3"]) and got[(1, 3)] == (None, ["7", "8", "9"])
    assert got[(1, 2)][0] == "non_literal"
    assert got[(2, 1)][0] == "not_tuples"
