"""Reading and checking landing JSON and XML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import documents as D
from sluice.sources import landing as L

SHIPMENT_FIELDS = (
    "shipment_id bigint, account_id string, created_at string, status string, "
    "total string, parcels array<string>, meta struct<channel:string>"
)
CATALOG_ROW = (
    "_id bigint, sku string, title string, price struct<_VALUE:double,_cur:string>, "
    "spec struct<kind:string,size:bigint>, tag array<string>, _corrupt_record string"
)


def doc_content(spark: SparkSession, tables_dir: str, suffix: str, cond=None):
    """(files, lines) of current objects ending in ``suffix``."""
    files = L.current_objects(L.read_table(spark, tables_dir, L.OBJECTS)).filter(F.col("key").endswith(suffix))
    if cond is not None:
        files = files.filter(cond)
    return files, L.content_of(L.read_table(spark, tables_dir, L.LINES), files)


def json_file_facts(files: DataFrame, lines: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Per JSON file: one_value, shape, n_records and line-level counts.  Files
    without lines (zero bytes) are included."""
    by_line = (
        D.json_line_flags(lines).filter(~F.col("blank"))
        .groupBy("object_id")
        .agg(F.min_by("complete", "line_no").alias("first_complete"),
             F.count(F.when(F.col("complete"), 1)).alias("n_values"),
             F.count(F.lit(1)).alias("n_nonblank_lines"),
             F.bool_and("complete").alias("all_complete"),
             F.bool_or("is_object").alias("any_object"))
    )
    values = D.json_values(D.json_parts(lines) if parts is None else parts)
    f = files.select("object_id", "key", "size").join(values, "object_id", "left").join(by_line, "object_id", "left")
    return (
        f.withColumn("n_nonblank_lines", F.coalesce("n_nonblank_lines", F.lit(0)).cast("bigint"))
        .withColumn("n_values", F.coalesce("n_values", F.lit(0)).cast("bigint"))
        .withColumn("one_value", F.coalesce("one_value", F.lit(False)))
    )


def json_bad_kind() -> F.Column:
    """empty, json_lines or truncated for a file that is not one JSON value."""
    return (
        F.when(F.col("n_nonblank_lines") == 0, F.lit("empty"))
        .when((F.col("n_nonblank_lines") >= 2) & F.col("all_complete"), F.lit("json_lines"))
        .otherwise(F.lit("truncated"))
    )


def json_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON files that are not exactly one JSON value, by kind."""
    files, lines = doc_content(spark, tables_dir, ".json")
    f = json_file_facts(files, lines).filter(~F.col("one_value"))
    return f.select("key", json_bad_kind().alias("kind"), F.col("n_nonblank_lines").alias("n_lines"))


def json_lines_misread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON files a whole-file read would shrink to their first record."""
    files, lines = doc_content(spark, tables_dir, ".json")
    f = json_file_facts(files, lines).filter(
        ~F.col("one_value") & F.col("first_complete") & (F.col("n_nonblank_lines") >= 2)
    )
    return f.select(
        "key", "n_values", (F.col("n_values") - 1).alias("records_lost"),
        F.col("all_complete").alias("all_lines_valid"),
    )


def json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_key, line_no, text, valid`` of every non-blank line of the JSON
    Lines files: those that are not one JSON value but have a line that is an
    object.  ``valid`` lines are objects; the others are to be kept aside."""
    files, lines = doc_content(spark, tables_dir, ".json")
    f = json_file_facts(files, lines).filter(~F.col("one_value") & F.col("any_object"))
    flags = D.json_line_flags(lines).filter(~F.col("blank")).join(f.select("object_id", "key"), "object_id")
    return flags.select(F.col("key").alias("source_key"), "line_no", F.col("_t").alias("text"), F.col("is_object").alias("valid"))


def json_lines_scan(spark: SparkSession, tables_dir: str, aside: str | None = None) -> DataFrame:
    """Records of JSON Lines files, one per non-blank line.  The malformed
    lines are also written to ``aside``, if given, with file, number and text."""
    found = json_lines(spark, tables_dir)
    if aside is not None:
        found.filter(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(aside)
    rec = F.when(F.col("valid"), F.from_json("text", SHIPMENT_FIELDS))
    return found.select("source_key", "line_no", *[rec[c].alias(c) for c in ("shipment_id", "status", "total")], "valid")


def json_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``object_id, key, record`` (JSON text) for files holding one value."""
    parts = D.json_parts(lines)
    whole = D.json_values(parts).filter(F.col("one_value") & (F.col("shape") != "scalar")).select("object_id")
    return parts.join(whole, "object_id").join(files.select("object_id", "key"), "object_id").select(
        "object_id", "key", F.explode("records").alias("record"))


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of whole-file JSON documents with nested fields picked out."""
    files, lines = doc_content(spark, tables_dir, ".json")
    r = json_records(files, lines).withColumn("_r", F.from_json("record", SHIPMENT_FIELDS))
    return r.select(
        F.col("key").alias("source_key"),
        F.col("_r.shipment_id").alias("shipment_id"),
        F.col("_r.account_id").alias("account_id"),
        F.col("_r.created_at").alias("created_at"),
        F.col("_r.status").alias("status"),
        F.col("_r.total").alias("total"),
        F.size("_r.parcels").cast("int").alias("n_parcels"),
        F.col("_r.meta.channel").alias("channel"),
    )


def xml_file_rows(files: DataFrame, lines: DataFrame, tag: str = D.ROW_TAG) -> DataFrame:
    """Per XML file: ``opened`` row elements and the extracted elements with
    their well-formedness."""
    t = D.texts(lines)
    f = files.select("object_id", "key", "size").join(t, "object_id", "left").withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    return f.withColumn("opened", D.row_openings("text", tag)).withColumn("elements", D.row_elements("text", tag))


def xml_row_counts(files: DataFrame, lines: DataFrame, tag: str = D.ROW_TAG) -> DataFrame:
    """``object_id, key, size, good_rows, bad_rows`` per XML file."""
    f = xml_file_rows(files, lines, tag).withColumn("good", F.size(F.filter("elements", lambda e: D.row_well_formed(e, tag))))
    good = F.col("good")
    return f.select(
        "object_id", "key", "size",
        good.cast("bigint").alias("good_rows"),
        F.greatest(F.col("opened") - good, F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def xml_bad_files(spark: SparkSession, tables_dir: str, tag: str = D.ROW_TAG) -> DataFrame:
    """XML files with malformed row elements or none at all."""
    files, lines = doc_content(spark, tables_dir, ".xml")
    c = xml_row_counts(files, lines, tag)
    return c.filter((F.col("bad_rows") > 0) | (F.col("good_rows") == 0)).select(
        "key", "good_rows", "bad_rows",
        F.when(F.col("bad_rows") > 0, F.lit("malformed")).otherwise(F.lit("no_rows")).alias("problem"),
    )


def xml_scan(spark: SparkSession, tables_dir: str, tag: str = D.ROW_TAG) -> DataFrame:
    """One record per well-formed row element, attributes and nesting kept."""
    files, lines = doc_content(spark, tables_dir, ".xml")
    f = xml_file_rows(files, lines, tag)
    e = f.select("key", F.explode("elements").alias("_e")).filter(D.row_well_formed("_e", tag))
    r = e.withColumn("_r", F.from_xml("_e", CATALOG_ROW, {"mode": "PERMISSIVE", "rowTag": tag}))
    return r.select(
        F.col("key").alias("source_key"),
        F.col("_r._id").alias("id"),
        F.col("_r.sku").alias("sku"),
        F.col("_r.title").alias("title"),
        F.col("_r.price._VALUE").alias("price"),
        F.col("_r.price._cur").alias("currency"),
        F.col("_r.spec.kind").alias("kind"),
        F.col("_r.spec.size").alias("size"),
        F.coalesce(F.size("_r.tag"), F.lit(0)).cast("int").alias("n_tags"),
    )
