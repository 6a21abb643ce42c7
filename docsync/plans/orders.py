"""The order job: archived messages to the current order document per customer.

Batch form: ``run_order_documents_job`` reads the archive with the message schema,
decodes and validates every message, reads the clock once, writes the document table
and, beside it, a quarantine table of every rejected message with its reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.ids import BAD_ID
from docsync.functions.time import read_clock
from docsync.operators.documents import (
    DEFAULT_INDEX,
    current_documents,
    document_id,
    index_actions,
    order_records,
    routed_actions,
    to_document,
    bulk_batches,
    BODY_FIELDS,
)
from docsync.operators.validate import REASONS, classify_messages, distinct_positions
from docsync.session import fresh_dir, table_path
from docsync.sources.messages import read_messages

ORDERS_TOPIC = r"shop\.orders"
QUARANTINE_COLUMNS = ("partition", "offset", "reason", "value", "customer_id")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "order_messages"))


def quarantine_of(classified: DataFrame, with_topic: bool = False) -> DataFrame:
    """Every rejected message once per log position, with its reason, text and id text."""
    rejected = classified.where(F.col("reason").isNotNull())
    cols = ["topic", *QUARANTINE_COLUMNS] if with_topic else list(QUARANTINE_COLUMNS)
    pos = distinct_positions(rejected.select("topic", *QUARANTINE_COLUMNS))
    return pos.select(*cols)


def order_documents_of(
    messages: DataFrame,
    clock: dt.datetime | str | None = None,
    topic_pattern: str | None = ORDERS_TOPIC,
) -> DataFrame:
    """Current order document per customer from raw messages (winner: greatest
    (offset, partition)); the clock defaults to the time the run starts."""
    classified = classify_messages(messages, topic_pattern)
    return current_documents(classified, clock or read_clock())


def run_order_documents_job(
    spark: SparkSession,
    source: str,
    documents_out: str,
    quarantine_out: str,
    clock: dt.datetime | str | None = None,
    topic_pattern: str = ORDERS_TOPIC,
) -> dict[str, str]:
    """Batch order job: write the document table and the quarantine table.

    The classified messages feed both outputs; they are persisted once, with payload
    text kept only on rejected rows, so the JSON is parsed once per message.
    """
    clock = clock or read_clock()
    classified = classify_messages(read_messages(spark, source), topic_pattern)
    slim = classified.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "customerId",
        "order_id",
        "created_at",
        "client",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNotNull(), F.col("customer_id")).alias("customer_id"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current_documents(slim, clock).write.mode("overwrite").parquet(documents_out)
        quarantine_of(slim).write.mode("overwrite").parquet(quarantine_out)
    finally:
        slim.unpersist()
    return {"documents": documents_out, "quarantine": quarantine_out}


def customer_order_documents(
    spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None
) -> DataFrame:
    """Run the batch order job into a fresh folder of the shared work area and return
    the written document table."""
    out = fresh_dir(spark, "customer_order_documents")
    paths = run_order_documents_job(
        spark,
        table_path(data_dir, "order_messages"),
        f"{out}/documents",
        f"{out}/quarantine",
        clock,
    )
    return spark.read.parquet(paths["documents"])


def order_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order message the job does not accept, once per position, with its reason."""
    return quarantine_of(classify_messages(_messages(spark, data_dir), ORDERS_TOPIC))


def order_fail_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job in strict mode and report how it ended.

    Strict mode raises on the first message that has both ids but a customer id that is
    not a 32-bit integer. The report has one row: status ('completed' or 'stopped'),
    documents written, and for a stop the earliest offending position and the error.
    """
    classified = classify_messages(_messages(spark, data_dir), ORDERS_TOPIC, fail_on_bad_id=True)
    out = fresh_dir(spark, "order_fail_mode")
    schema = (
        "status string, documents bigint, partition int, offset bigint, customer_id string, error string"
    )
    try:
        current_documents(classified, read_clock()).write.mode("overwrite").parquet(out)
    except Exception as exc:  # the job's stop, surfaced as a report row
        if BAD_ID not in str(exc):
            raise
        lenient = classify_messages(_messages(spark, data_dir), ORDERS_TOPIC)
        first = lenient.where(F.col("reason") == "bad_integer").agg(
            F.min_by(F.struct("partition", "offset", "customer_id"), F.struct("offset", "partition")).alias("f")
        )
        message = str(exc).strip().splitlines()[0][:500] if str(exc).strip() else type(exc).__name__
        return first.select(
            F.lit("stopped").alias("status"),
            F.lit(0).cast("long").alias("documents"),
            F.col("f.partition").alias("partition"),
            F.col("f.offset").alias("offset"),
            F.col("f.customer_id").alias("customer_id"),
            F.lit(message).alias("error"),
        )
    written = spark.read.parquet(out)
    return written.agg(F.count(F.lit(1)).alias("documents")).select(
        F.lit("completed").alias("status"),
        "documents",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("error"),
    ).select(*[c.split()[0] for c in schema.split(", ")])


# --- addressing for the index ----------------------------------------------------------


def index_actions_report(
    spark: SparkSession,
    data_dir: str,
    index: str = DEFAULT_INDEX,
    with_type: bool = False,
    clock: dt.datetime | str | None = None,
) -> DataFrame:
    """Each current order document addressed for the index, with its bulk action line."""
    docs = order_documents_of(_messages(spark, data_dir), clock)
    return index_actions(docs, index=index, with_type=with_type)


def _record_actions(
    spark: SparkSession, data_dir: str, clock: dt.datetime | str | None, index: str
) -> DataFrame:
    classified = classify_messages(_messages(spark, data_dir), ORDERS_TOPIC)
    records = order_records(classified, clock or read_clock(), distinct=True)
    return index_actions(records, index=index)


def routed_actions_report(
    spark: SparkSession,
    data_dir: str,
    groups: int = 12,
    clock: dt.datetime | str | None = None,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Every accepted message's index action with its writer group and sequence."""
    return routed_actions(_record_actions(spark, data_dir, clock, index), groups)


def bulk_batches_report(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 1,
    clock: dt.datetime | str | None = None,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Bulk request bodies per log partition, in offset order, ``batch_size`` documents
    each (1, as the source job runs)."""
    return bulk_batches(_record_actions(spark, data_dir, clock, index), batch_size)


# --- index synchronisation -------------------------------------------------------------


def index_sync_of(snapshot: DataFrame, docs: DataFrame) -> DataFrame:
    """Final index content: the snapshot, with each id that has a current document
    replaced whole by it (routing = id); other ids keep their snapshot row unchanged."""
    new = docs.select(
        document_id(F.col("customerId")).alias("doc_id"),
        document_id(F.col("customerId")).alias("routing"),
        to_document([F.col(c) for c in BODY_FIELDS]).alias("body"),
    )
    kept = snapshot.select("doc_id", "routing", "body").join(new.select("doc_id"), "doc_id", "left_anti")
    return new.unionByName(kept)


def send_documents(
    docs: DataFrame,
    transport_factory,
    results_out: str,
    batch_size: int = 50,
    index: str = DEFAULT_INDEX,
    writers: int | None = None,
) -> None:
    """Send current documents, one per id, to the index in bulk requests with routing, and
    keep every reply in ``results_out``. A failed item fails the job; see ``deliver``."""
    from docsync.sinks.jobs import deliver

    deliver(index_actions(docs, index=index), transport_factory, results_out, batch_size, writers)


def order_index_sync(
    spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None
) -> DataFrame:
    """The search index after indexing every accepted order over the existing snapshot.

    The current documents are sent in bulk requests through an offline transport; the final
    content is the snapshot with each sent id replaced whole by its document.
    """
    from docsync.sinks.bulk import EchoTransport

    out = fresh_dir(spark, "order_index_sync")
    snapshot = spark.read.parquet(table_path(data_dir, "index_snapshot"))
    order_documents_of(_messages(spark, data_dir), clock or read_clock()).write.parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    send_documents(docs, EchoTransport, f"{out}/results")
    return index_sync_of(snapshot, docs)


def index_sync_requests(
    spark: SparkSession, data_dir: str, batch_size: int = 1, clock: dt.datetime | str | None = None
) -> DataFrame:
    """Every document of an index sync as the transport received it, to check delivery."""
    from docsync.sinks.bulk import EchoTransport
    from docsync.sinks.jobs import received_documents

    out = fresh_dir(spark, "index_sync_requests")
    docs = order_documents_of(_messages(spark, data_dir), clock or read_clock())
    send_documents(docs, EchoTransport, out, batch_size)
    return received_documents(spark.read.parquet(out))


_BODY_SCHEMA = (
    "client string, createdAt string, customerId bigint, orderId string, packetProcessingTime string"
)


def _same_json(a, b):
    """Equal as parsed JSON for document bodies: the same key set and equal values."""
    keys_a = F.array_sort(F.json_object_keys(a))
    keys_b = F.array_sort(F.json_object_keys(b))
    vals_a = F.to_json(F.from_json(a, _BODY_SCHEMA))
    vals_b = F.to_json(F.from_json(b, _BODY_SCHEMA))
    return F.coalesce(keys_a == keys_b, F.lit(False)) & F.coalesce(vals_a == vals_b, F.lit(False)) & (
        F.size(keys_a) == len(BODY_FIELDS)
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None
) -> DataFrame:
    """Change set of a sync per document id: created, replaced, same or kept."""
    snapshot = spark.read.parquet(table_path(data_dir, "index_snapshot")).select(
        "doc_id", F.col("body").alias("old_body")
    )
    docs = order_documents_of(_messages(spark, data_dir), clock)
    new = docs.select(
        document_id(F.col("customerId")).alias("doc_id"),
        to_document([F.col(c) for c in BODY_FIELDS]).alias("__new"),
    )
    both = snapshot.join(new, "doc_id", "full_outer")
    change = (
        F.when(F.col("__new").isNull(), F.lit("kept"))
        .when(F.col("old_body").isNull(), F.lit("created"))
        .when(_same_json(F.col("old_body"), F.col("__new")), F.lit("same"))
        .otherwise(F.lit("replaced"))
    )
    return both.select(
        "doc_id",
        change.alias("change"),
        "old_body",
        F.coalesce(F.col("__new"), F.col("old_body")).alias("new_body"),
    )


def outcome_counts_of(messages: DataFrame, topic_pattern: str | None = None) -> DataFrame:
    """Messages per outcome ('null_value', 'malformed_json', 'missing_required',
    'bad_integer', 'accepted'), once per log position; every outcome appears, with 0
    when no message has it. One aggregation, unpivoted, so no join is needed."""
    classified = classify_messages(messages, topic_pattern)
    pos = distinct_positions(classified.select("topic", "partition", "offset", "reason"))
    outcomes = [*REASONS, "accepted"]
    counts = pos.agg(
        *[
            F.count_if(
                F.col("reason").isNull() if o == "accepted" else (F.col("reason") == o)
            ).alias(o)
            for o in outcomes
        ]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in outcomes)
    return counts.selectExpr(f"stack({len(outcomes)}, {pairs}) as (outcome, messages)")
