from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.operators import manifest as M


def _df(spark, keys):
    return spark.createDataFrame([(k, 1, None) for k in keys], "key string, size bigint, modified_at timestamp")


def test_entity_key_reasons(spark):
    cases = {
        "customers/Delta_load/csv_files/2026/Mar/31/Customers.csv": None,
        "customers/Full_load/csv_files/Customers.csv": "too_few_segments",
        "customers/Full_load/csv_files/2026/Mar/31/eu/A.csv": "too_many_segments",
        "customers/Full_load/csv_files/2026/Feb/30/A.csv": "invalid_date",
        "customers/Other/csv_files/2026/Mar/31/A.csv": "unknown_load_type",
        "customers/Full_load/csv_files/2026/03/31/A.csv": "invalid_date",
        "customers/Full_load/csv_files/2026/mar/31/A.csv": "invalid_date",
    }
    got = {r.key: r.reason for r in M.validate_landing_keys(_df(spark, list(cases))).collect()}
    assert got == cases


def test_routing_both_layouts(spark):
    keys = [
        "customers/Delta_load/csv_files/2026/Mar/31/Customers.csv",
        "orders/Delta_load/json_files/2026/Apr/01/Orders.json",
        "csv_files/Full_load/2025/Apr/28/Orders_20250428.csv",
        "json_files/Full_load/2025/Apr/28/O.json",
        "customers/Full_load/csv_files/2026/Mar/31/a.csv.old.csv",
        "customers/Full_load/csv_files/2026/Mar/31/A.CSV",
        "csv_files/Full_load/2025/Apr/28/x.json",
    ]
    got = {r.key: r.target for r in M.route_to_bronze(_df(spark, keys)).collect()}
    assert got == {
        "customers/Delta_load/csv_files/2026/Mar/31/Customers.csv": "bronze/customers/Delta_load/csv_files/2026/Mar/31/Customers.parquet",
        "orders/Delta_load/json_files/2026/Apr/01/Orders.json": "bronze/orders/Delta_load/json_files/2026/Apr/01/Orders.parquet",
        "csv_files/Full_load/2025/Apr/28/Orders_20250428.csv": "bronze/2025/Apr/28/Orders_20250428.parquet",
        "json_files/Full_load/2025/Apr/28/O.json": "bronze/json/2025/Apr/28/O.parquet",
        "customers/Full_load/csv_files/2026/Mar/31/a.csv.old.csv": "bronze/customers/Full_load/csv_files/2026/Mar/31/a.csv.old.parquet",
    }


def test_collisions_marked(spark):
    keys = ["csv_files/Full_load/2025/Apr/28/A.csv", "xml_files/Full_load/2025/Apr/28/A.xml",
            "csv_files/Full_load/2025/Apr/28/B.csv"]
    routed = M.route_to_bronze(_df(spark, keys))
    got = {r.key: r.collides for r in routed.collect()}
    assert got == {keys[0]: True, keys[1]: True, keys[2]: False}
    tc = M.target_collisions(routed).collect()
    assert [(r.target, r.n_keys, r.keys) for r in tc] == [("bronze/2025/Apr/28/A.parquet", 2, sorted(keys[:2]))]


def test_parse_parts_and_extension(spark):
    df = M.parse_landing_keys(_df(spark, ["a/b", "x/Full_load/f/2026/Feb/28/name", "x/Full_load/f/2024/Feb/29/n.tar.gz"]))
    got = {r.key: (r.n_parts, r.file_name, r.base_name, r.extension, r.load_date) for r in df.collect()}
    import datetime as dt

    assert got["a/b"] == (2, None, None, None, None)
    assert got["x/Full_load/f/2026/Feb/28/name"][1:4] == ("name", "name", None)
    assert got["x/Full_load/f/2024/Feb/29/n.tar.gz"][2:] == ("n.tar", "gz", dt.date(2024, 2, 29))


def test_daily_selection(spark):
    keys = ["json_files/Full_load/2026/Mar/05/a.json", "json_files/Full_load/2026/Mar/05/sub/b.json",
            "json_files/Full_load/2026/Mar/05/c.JSON", "json_files/Full_load/2026/Mar/06/d.json"]
    got = sorted(r.key for r in M.select_daily_drop(_df(spark, keys), "json", "2026-03-05").collect())
    assert got == keys[:2]
    assert K.MONTHS[2] == "Mar"
