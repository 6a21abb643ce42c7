"""Order records, current documents, index actions and bulk requests.

The output record of the order job has five fields. Its JSON body lists them by name
(client, createdAt, customerId, orderId, packetProcessingTime) and writes nulls as null,
because an index write replaces the whole document and a missing key would not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.time import processing_time
from docsync.operators.sequence import sequence_within
from docsync.operators.upsert import latest_by_key
from docsync.operators.validate import accepted, distinct_positions

# Columns of the order record and of the current-document table.
RECORD_COLUMNS = ("customerId", "orderId", "createdAt", "client", "packetProcessingTime")
# Keys of the document body, in the order the body lists them.
BODY_FIELDS = ("client", "createdAt", "customerId", "orderId", "packetProcessingTime")
ARRIVAL_ORDER = ("offset", "partition")

DEFAULT_INDEX = "myindexname"
DEFAULT_TYPE = "esTypeName"


def to_document(cols: Sequence[str | Column]) -> Column:
    """A JSON object of the given columns, in order, with nulls written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def record_fields(classified: DataFrame) -> DataFrame:
    """Accepted messages renamed to the record's field names, positions kept."""
    return accepted(classified).select(
        F.col("client"),
        F.col("created_at").alias("createdAt"),
        F.col("customerId"),
        F.col("order_id").alias("orderId"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def order_records(
    classified: DataFrame, clock: dt.datetime | str | None = None, distinct: bool = False
) -> DataFrame:
    """Typed order records, one per accepted message, stamped with the run clock."""
    rec = record_fields(classified)
    if distinct:
        rec = distinct_positions(rec)
    return rec.select(
        "client",
        "createdAt",
        "customerId",
        "orderId",
        processing_time(clock).alias("packetProcessingTime"),
        "partition",
        "offset",
    )


def current_documents(
    classified: DataFrame,
    clock: dt.datetime | str | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """The current document per customer: the accepted message greatest in ``order``.

    The clock is stamped after the upsert, so the shuffle carries only the four fields
    and the ordering columns.
    """
    rec = record_fields(classified).select("customerId", "orderId", "createdAt", "client", *order)
    latest = latest_by_key(rec, ["customerId"], list(order))
    return latest.select(
        "customerId",
        "orderId",
        "createdAt",
        "client",
        processing_time(clock).alias("packetProcessingTime"),
    )


def document_id(customer_id: Column) -> Column:
    """Document id and routing value: the customer id as canonical decimal text."""
    return customer_id.cast("string")


def index_actions(
    docs: DataFrame,
    index: str = DEFAULT_INDEX,
    with_type: bool = False,
    type_name: str = DEFAULT_TYPE,
    version: str | None = None,
    id_from: str = "customerId",
) -> DataFrame:
    """Address each document: index, optional mapping type, id (the column ``id_from`` as text),
    the customer id as routing, body and the bulk action line. With ``version``, a column of whole numbers, the index keeps a
    document that it holds in a higher version. Extra columns of ``docs`` (positions) are carried along."""
    if "customerId" not in docs.columns:
        raise ValueError("documents need a customerId column to be addressed")
    addr = [F.lit(index).alias("_index")]
    if with_type:
        addr.append(F.lit(type_name).alias("_type"))
    addr += [F.col("id").alias("_id"), F.col("routing").alias("routing")]
    if version:
        addr += [F.col(version).alias("version"), F.lit("external_gte").alias("version_type")]
    extra = [c for c in docs.columns if c not in RECORD_COLUMNS]
    with_id = docs.select(
        F.lit(index).alias("index"),
        (F.lit(type_name) if with_type else F.lit(None).cast("string")).alias("type"),
        document_id(F.col(id_from)).alias("id"),
        document_id(F.col("customerId")).alias("routing"),
        to_document([F.col(c) for c in BODY_FIELDS]).alias("body"),
        *extra,
    )
    return with_id.select(
        "index",
        "type",
        "id",
        "routing",
        "body",
        F.to_json(F.struct(F.struct(*addr).alias("index"))).alias("action"),
        *extra,
    )


def bulk_line(action: Column, body: Column) -> Column:
    """One document of an NDJSON bulk request: the action line, then the body line."""
    return F.concat(action, F.lit("\n"), body, F.lit("\n"))


def bulk_batches(actions: DataFrame, batch_size: int = 1, group: str = "partition") -> DataFrame:
    """Cut each log partition's documents, in offset order, into requests of at most
    ``batch_size``; the last may be shorter and an empty partition makes none.

    Positions within a partition come from the skew-safe sequencing operator, so a busy
    partition is numbered by many tasks; each request then gathers at most
    ``batch_size`` lines. ``group`` names another grouping column to cut by instead
    (e.g. a writer group of the routing value); it is reported as ``partition``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    lines = actions.select(
        F.col(group).alias("partition"),
        "offset",
        bulk_line(F.col("action"), F.col("body")).alias("line"),
        *([F.col("partition").alias("__log_partition")] if group != "partition" else []),
    )
    order = ["offset", "__log_partition"] if group != "partition" else ["offset"]
    seq = sequence_within(lines, ["partition"], order, seq="__seq")
    numbered = seq.withColumn(
        "batch", F.call_function("div", F.col("__seq") - 1, F.lit(batch_size).cast("long"))
    )
    grouped = numbered.groupBy("partition", "batch").agg(
        F.count(F.lit(1)).alias("docs"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.array_sort(F.collect_list(F.struct("offset", "line"))).alias("__lines"),
    )
    return grouped.select(
        "partition",
        "batch",
        "docs",
        "first_offset",
        "last_offset",
        F.array_join(F.transform("__lines", lambda x: x["line"]), "").alias("body"),
    )


def routed_actions(actions: DataFrame, groups: int = 12) -> DataFrame:
    """Every write for one routing value goes to one writer group, numbered in arrival
    order, so that applying each routing's rows in ``seq`` order leaves its latest
    document. ``actions`` must hold one row per log position."""
    seq = sequence_within(actions, ["routing"], list(ARRIVAL_ORDER), seq="seq")
    return seq.select(
        "id",
        "routing",
        F.pmod(F.xxhash64("routing"), F.lit(groups)).cast("int").alias("group"),
        "seq",
        "body",
    )
