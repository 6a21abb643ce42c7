"""Jobs over typed tables: document typing and rendering, latest rows, change counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.json import with_json_fields
from docsync.functions.time import iso_gmt_text
from docsync.functions.types import document_body, normalize_types
from docsync.operators.upsert import latest_by_key
from docsync.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def normalized_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows coerced by the document type rules; repeats kept."""
    return normalize_types(_table(spark, data_dir, "order_details"))


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared events coerced by the document type rules; the zone-less time read as UTC."""
    return normalize_types(_table(spark, data_dir, "events"))


def order_detail_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalized order row as a JSON body with explicit nulls, beside its id."""
    norm = normalized_order_details(spark, data_dir)
    return norm.select("detail_id", document_body(norm).alias("body"))


def event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shared event as a JSON body by the document type rules, explicit nulls."""
    norm = normalized_events(spark, data_dir)
    return norm.select("event_id", document_body(norm).alias("body"))


def latest_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest whole row per order reference by (updated_at, detail_id)."""
    details = _table(spark, data_dir, "order_details")
    return latest_by_key(details, ["order_ref"], ["updated_at", "detail_id"], carry_order=True)


def detail_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order reference: changes, time range, and changes sharing an update time."""
    details = _table(spark, data_dir, "order_details").select("detail_id", "order_ref", "updated_at")
    changes = details.dropDuplicates(["detail_id"])
    per_time = changes.groupBy("order_ref", "updated_at").agg(F.count(F.lit(1)).alias("n"))
    return per_time.groupBy("order_ref").agg(
        F.sum("n").cast("long").alias("changes"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("long").alias("tied_changes"),
    )


def iso_gmt_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-row and event times in the document time format, one row per source row."""
    details = _table(spark, data_dir, "order_details")
    events = _table(spark, data_dir, "events")
    d_types = {f.name: f.dataType for f in details.schema.fields}
    e_types = {f.name: f.dataType for f in events.schema.fields}
    left = details.select(
        F.lit("order_details").alias("source"),
        F.col("detail_id").alias("id"),
        iso_gmt_text(F.col("updated_at"), d_types["updated_at"]).alias("ts_text"),
        iso_gmt_text(F.col("placed_at"), d_types["placed_at"]).alias("second_text"),
    )
    right = events.select(
        F.lit("events").alias("source"),
        F.col("event_id").alias("id"),
        iso_gmt_text(F.col("ts"), e_types["ts"]).alias("ts_text"),
        F.lit(None).cast("string").alias("second_text"),
    )
    return left.unionByName(right)


def event_props_fields(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("k",)
) -> DataFrame:
    """Named top-level keys of each event's JSON props, as text, beside the event id."""
    events = _table(spark, data_dir, "events").select("event_id", "props")
    return with_json_fields(events, "props", keys, [f"value_{k}" for k in keys]).drop("props")


def body_layout(body: str) -> Column:
    """Layout of an indexed body: 'current', 'legacy' or 'unreadable'."""
    keys = F.json_object_keys(body)
    return (
        F.when(F.array_contains(keys, "customerId"), F.lit("current"))
        .when(F.array_contains(keys, "customer_id"), F.lit("legacy"))
        .otherwise(F.lit("unreadable"))
    )


def snapshot_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of each indexed body, and whether its customer id matches the document id."""
    snap = _table(spark, data_dir, "index_snapshot")
    with_layout = with_json_fields(
        snap.select("doc_id", "body", body_layout("body").alias("layout")), "body", ["customerId", "customer_id"], ["current_id", "legacy_id"]
    )
    cid = (
        F.when(F.col("layout") == "current", F.col("current_id"))
        .when(F.col("layout") == "legacy", F.col("legacy_id"))
    )
    return with_layout.select(
        "doc_id",
        "layout",
        cid.alias("body_customer_id"),
        F.when(F.col("layout") != "unreadable", F.coalesce(cid == F.col("doc_id"), F.lit(False))).alias(
            "id_matches"
        ),
    )


# SQL for DuckDB stating the same result, over the table registered as a view.
DETAIL_CHANGE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT detail_id, order_ref, updated_at FROM order_details),
t AS (SELECT order_ref, updated_at, count(*) AS n FROM d GROUP BY order_ref, updated_at)
SELECT order_ref,
       sum(n)::BIGINT AS changes,
       min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS tied_changes
FROM t GROUP BY order_ref
"""
