"""Reports over the archived message log: volumes, positions, validation and customers.

"Distinct positions" means one row per (topic, partition, offset): a record delivered
twice into the archive is identical in every column, so it counts once. Deduplication
always runs after the payload has been parsed and the needed columns projected, so the
shuffle carries a few small columns, never payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.functions.json import with_json_fields
from docsync.functions.ids import strict_int
from docsync.functions.time import created_at_instant, processing_time, read_clock
from docsync.operators.documents import current_documents, order_records
from docsync.operators.sequence import sequence_within
from docsync.operators.validate import (
    accepted,
    classify_messages,
    distinct_positions,
)
from docsync.session import table_path
from docsync.sources.messages import (
    decode_envelope,
    drop_null_payloads,
    read_messages,
    topic_matches,
    topic_offset_scan,
    utf8_text,
)

ORDERS_TOPIC = r"shop\.orders"
ORDER_TOPICS = r"shop\.orders.*"
FETCH_BYTES = 1_000_000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "order_messages"))


def _micros_floor_div(delta_micros, unit: int):
    return F.call_function(
        "div", (delta_micros - F.pmod(delta_micros, F.lit(unit))).cast("long"), F.lit(unit).cast("long")
    )


def _utc_day(ts):
    return F.date_from_unix_date(_micros_floor_div(F.unix_micros(ts), 86_400_000_000).cast("int"))


# --- the stages of the order job, one report each -------------------------------------


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value bytes as UTF-8 text (invalid bytes as U+FFFD), partition, offset."""
    return decode_envelope(_messages(spark, data_dir))


def non_null_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages without tombstones; repeats kept."""
    return drop_null_payloads(decoded_messages(spark, data_dir))


def order_payload_fields_of(messages: DataFrame, pattern: str = ORDERS_TOPIC) -> DataFrame:
    payloads = drop_null_payloads(decode_envelope(messages.where(topic_matches(pattern))))
    fields = with_json_fields(payloads, "value")
    return fields.select("partition", "offset", "customer_id", "order_id", "created_at", "client")


def order_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four order fields of each non-null payload as text, one row per message."""
    return order_payload_fields_of(_messages(spark, data_dir))


def required_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted order rows that have both a customer id and an order id."""
    fields = order_payload_fields(spark, data_dir)
    return fields.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())


def strict_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each required row's customer id parsed strictly as a 32-bit integer."""
    req = required_order_fields(spark, data_dir)
    parsed = req.select("partition", "offset", "customer_id", strict_int(F.col("customer_id")).alias("customer_id_int"))
    return parsed.withColumn("valid", F.col("customer_id_int").isNotNull())


def order_records_report(
    spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None
) -> DataFrame:
    """Typed order records, one per accepted message (repeats kept), with the run clock."""
    classified = classify_messages(_messages(spark, data_dir), ORDERS_TOPIC)
    return order_records(classified, clock or read_clock())


def processing_time_stamp(
    spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None
) -> DataFrame:
    """Every message with one processing time for the whole batch, as GMT text."""
    return _messages(spark, data_dir).select(
        "partition", "offset", processing_time(clock).alias("processing_time")
    )


def topic_offset_scan_report(
    spark: SparkSession,
    data_dir: str,
    pattern: str = ORDERS_TOPIC,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Archived messages of the matching topics within offset bounds, columns unchanged."""
    return topic_offset_scan(_messages(spark, data_dir), pattern, start, end)


# --- log positions ---------------------------------------------------------------------


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions that occur in more than one archived row, with their copy count."""
    counts = _messages(spark, data_dir).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return counts.where(F.col("copies") > 1)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets between consecutive present offsets of each log partition."""
    offsets = _messages(spark, data_dir).select("topic", "partition", "offset").distinct()
    seq = sequence_within(offsets, ["topic", "partition"], ["offset"], previous=["offset"])
    gaps = seq.where(F.col("offset") - F.col("previous_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        F.col("previous_offset").alias("after_offset"),
        F.col("offset").alias("next_offset"),
        (F.col("offset") - F.col("previous_offset") - 1).alias("missing"),
    )


def tombstones_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-value records per topic and decoded key (null keys form one group)."""
    tomb = _messages(spark, data_dir).where(F.col("value").isNull())
    pos = distinct_positions(tomb.select("topic", "partition", "offset", utf8_text(F.col("key")).alias("key")))
    return pos.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("tombstones"), F.max("offset").alias("last_offset")
    )


def topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records, tombstones, payload bytes, partitions and oversized values."""
    pos = distinct_positions(
        _messages(spark, data_dir).select(
            "topic", "partition", "offset", F.length("value").alias("size")
        )
    )
    return pos.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("size").isNull()).alias("tombstones"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"),
        F.max("size").cast("long").alias("max_value_bytes"),
        F.countDistinct("partition").alias("partitions"),
        F.count_if(F.col("size") > FETCH_BYTES).alias("over_fetch"),
    )


def approx_payload_size_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per topic: exact count and approximate median, p90 and p99 of payload bytes.

    ``percentile_approx`` keeps a bounded sketch per topic and group, merged across
    tasks; with ``accuracy`` 10,000 the rank error is at most 0.01% of the count.
    """
    pos = distinct_positions(
        _messages(spark, data_dir)
        .where(F.col("value").isNotNull())
        .select("topic", "partition", "offset", F.length("value").alias("size"))
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = pos.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "topic",
        "n",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records created before a record at a smaller offset of the same partition.

    Only create-time records (timestampType 0) take part. The greatest earlier
    timestamp is a running maximum computed by the skew-safe sequencing operator.
    """
    msgs = _messages(spark, data_dir).where(topic_matches(ORDERS_TOPIC) & (F.col("timestampType") == 0))
    pos = distinct_positions(msgs.select("topic", "partition", "offset", "timestamp"))
    seq = sequence_within(pos, ["partition"], ["offset"], prior_max=["timestamp"])
    late = seq.where(F.col("prior_max_timestamp") > F.col("timestamp"))
    delta = F.unix_micros("prior_max_timestamp") - F.unix_micros("timestamp")
    return late.select(
        "partition", "offset", "timestamp", _micros_floor_div(delta, 1000).alias("lateness_ms")
    )


# --- validation --------------------------------------------------------------------------


def _outcomes(messages: DataFrame, pattern: str | None) -> DataFrame:
    classified = classify_messages(messages, pattern)
    return distinct_positions(
        classified.select(
            "topic",
            "partition",
            "offset",
            F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
        )
    )


def reject_reasons_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per partition and outcome: 'accepted' or the rejection reason."""
    out = _outcomes(_messages(spark, data_dir), ORDERS_TOPIC)
    return out.groupBy("partition", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def non_order_topic_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of topics outside the order pattern, by the outcome the order rules give."""
    msgs = _messages(spark, data_dir).where(~topic_matches(ORDER_TOPICS))
    out = _outcomes(msgs, None)
    return out.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys per topic: payloads having each, and how many hold JSON null
    as the key's last value."""
    decoded = _messages(spark, data_dir).select(
        "topic", "partition", "offset", utf8_text(F.col("value")).alias("value")
    )
    # Keys and values come from one generator row per payload, so the filter on
    # object-ness below cannot re-parse the payload.
    parsed = decoded.select(
        "topic",
        "partition",
        "offset",
        F.inline(
            F.array(
                F.struct(
                    F.json_object_keys("value").alias("__all_keys"),
                    F.from_json("value", "map<string,string>").alias("__map"),
                )
            )
        ),
    )
    keyed = parsed.where(F.col("__all_keys").isNotNull()).select(
        "topic", "partition", "offset", F.array_distinct("__all_keys").alias("__keys"), "__map"
    )
    flags = keyed.select(
        "topic",
        "partition",
        "offset",
        F.explode(
            F.transform(
                "__keys",
                lambda k: F.struct(
                    k.alias("key_name"),
                    # A repeated key stands in the map once for each time; the last counts.
                    F.element_at(F.filter(F.map_entries("__map"), lambda e: e["key"] == k), -1)["value"].isNull().alias("is_null"),
                ),
            )
        ).alias("__k"),
    ).select("topic", "partition", "offset", "__k.key_name", "__k.is_null")
    # Positions are counted as bits: one row stands for 64 neighbouring offsets, and copies of
    # a record set the same bit again. That takes far less memory than a row per position.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("offset", F.lit(64)).cast("int"))
    blocks = flags.groupBy("topic", "partition", F.shiftright("offset", 6).alias("__block"), "key_name").agg(
        F.bit_or(bit).alias("__present"), F.bit_or(F.when(F.col("is_null"), bit)).alias("__null")
    )
    return blocks.groupBy("topic", "key_name").agg(
        F.sum(F.bit_count("__present")).alias("messages"),
        F.coalesce(F.sum(F.bit_count("__null")), F.lit(0)).cast("long").alias("nulls"),
    )


# --- accepted orders per customer ---------------------------------------------------------


def accepted_positions(
    messages: DataFrame, pattern: str = ORDERS_TOPIC, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Accepted messages, one row per log position, with ``columns`` besides the position."""
    acc = accepted(classify_messages(messages, pattern))
    cols = ["topic", "partition", "offset", *[c for c in columns if c not in ("topic", "partition", "offset")]]
    return distinct_positions(acc.select(*cols))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: accepted messages, distinct orders, first and last record time."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("customerId", "order_id", "timestamp"))
    return acc.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("order_id").alias("orders"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def client_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages and customers per client text exactly as sent, null included."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("customerId", "client"))
    return acc.groupBy("client").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("customerId").alias("customers")
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: messages, accepted, customers, and the busiest customer's share.

    Counts per (partition, customer) are reduced map-side first; the busiest customer is
    then a ``max_by`` per partition (ties to the smallest id), with no window.
    """
    classified = classify_messages(_messages(spark, data_dir), ORDERS_TOPIC)
    pos = distinct_positions(classified.select("topic", "partition", "offset", "customerId"))
    per_cust = pos.groupBy("partition", "customerId").agg(F.count(F.lit(1)).alias("n"))
    has = F.col("customerId").isNotNull()
    rank = F.struct(F.col("n"), (-F.col("customerId").cast("long")).alias("neg"))
    agg = per_cust.groupBy("partition").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("accepted"),
        F.count_if(has).alias("customers"),
        F.max_by(F.when(has, F.col("customerId")), F.when(has, rank)).alias("top_customer"),
        F.max(F.when(has, F.col("n"))).alias("__top_n"),
    )
    return agg.select(
        "partition",
        F.col("messages").cast("long").alias("messages"),
        F.col("accepted").cast("long").alias("accepted"),
        "customers",
        "top_customer",
        F.when(F.col("accepted") > 0, F.col("__top_n") / F.col("accepted")).alias("top_share"),
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most accepted messages and their share of all of them."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("customerId",))
    per = acc.groupBy("customerId").agg(F.count(F.lit(1)).alias("messages"))
    total = per.select(F.sum("messages")).scalar()
    top = per.orderBy(F.col("messages").desc(), F.col("customerId").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("customerId").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "customerId",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def approx_daily_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with accepted orders per UTC day.

    HyperLogLog++ sketches are built per task and merged, so the cost does not depend
    on the number of customers; ``rsd`` 0.01 keeps estimates well within 5%.
    """
    acc = accepted(classify_messages(_messages(spark, data_dir), ORDERS_TOPIC))
    return acc.groupBy(_utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("customerId", rsd).alias("customers_approx")
    )


def canonical_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose id arrives in two or more textual forms of the same number."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("customerId", "customer_id"))
    forms = acc.groupBy("customerId", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    per = forms.groupBy("customerId").agg(
        F.array_sort(F.collect_list("customer_id")).alias("forms"),
        F.sum("n").alias("messages"),
    )
    return per.where(F.size("forms") >= 2).select(
        "customerId", "forms", F.col("messages").cast("long").alias("messages")
    )


def key_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages whose log key is not the customer id of their document."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("key", "customerId"))
    bad = acc.where(F.col("key").isNull() | (F.col("key") != F.col("customerId").cast("string")))
    return bad.select("partition", "offset", "key", "customerId")


def customer_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose accepted orders arrive on two or more (topic, partition)."""
    acc = accepted_positions(_messages(spark, data_dir), ORDER_TOPICS, columns=("customerId",))
    per = acc.groupBy("customerId").agg(
        F.countDistinct("topic", "partition").alias("partitions"),
        F.count(F.lit(1)).alias("messages"),
    )
    return per.where(F.col("partitions") >= 2)


def resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by two or more distinct log positions or topics.

    Most orders are sent once. An order id that stands on a single row cannot be one of
    those sought, so only ids on several rows, copies included, are compared by position.
    """
    sent = accepted(classify_messages(_messages(spark, data_dir), ORDER_TOPICS)).select(
        "topic", "partition", "offset", "order_id", "customerId", "timestamp"
    )
    repeated = sent.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    # Hashing the few repeated ids spares the join from sorting every order.
    acc = distinct_positions(sent.join(repeated.hint("shuffle_hash"), "order_id", "left_semi"))
    per = acc.groupBy(F.col("order_id").alias("orderId")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("topic").alias("topics"),
        F.countDistinct("customerId").alias("customers"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per.where(F.col("messages") >= 2)


def created_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's order time text read as an instant, and its lag behind the record."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("created_at", "timestamp"))
    inst = acc.withColumn("created_instant", created_at_instant(F.col("created_at")))
    delta = F.unix_micros("timestamp") - F.unix_micros("created_instant")
    return inst.select(
        "partition",
        "offset",
        "created_at",
        "created_instant",
        _micros_floor_div(delta, 1_000_000).alias("skew_s"),
    )


# --- the upsert and its audit ---------------------------------------------------------------


def overwrite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every accepted message, in arrival order per customer, the order it replaced."""
    acc = accepted_positions(_messages(spark, data_dir), columns=("customerId", "order_id"))
    seq = sequence_within(
        acc.select("customerId", "partition", "offset", F.col("order_id").alias("orderId")),
        ["customerId"],
        ["offset", "partition"],
        previous=["orderId"],
    )
    return seq.select("customerId", "seq", "partition", "offset", "orderId", "previous_orderId")


def stale_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose arrival-order winner is not their newest order by record time."""
    acc = accepted(classify_messages(_messages(spark, data_dir), ORDERS_TOPIC))
    row = F.struct("order_id", "timestamp", "offset", "partition")
    per = acc.groupBy("customerId").agg(
        F.max_by(row, F.struct("offset", "partition")).alias("w"),
        F.max_by(row, F.struct("timestamp", "offset", "partition")).alias("t"),
    )
    differ = (F.col("w.offset") != F.col("t.offset")) | (F.col("w.partition") != F.col("t.partition"))
    return per.where(differ).select(
        "customerId",
        F.col("w.order_id").alias("winner_orderId"),
        F.col("w.timestamp").alias("winner_timestamp"),
        F.col("t.order_id").alias("newest_orderId"),
        F.col("t.timestamp").alias("newest_timestamp"),
    )


def erased_client_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose current document lost its client: the winner had none, but an
    earlier accepted message did. One aggregation: the latest message overall and the
    latest with a client; if the winner has no client, the latter is necessarily earlier."""
    acc = accepted(classify_messages(_messages(spark, data_dir), ORDERS_TOPIC))
    pos = F.struct("offset", "partition")
    has = F.col("client").isNotNull()
    per = acc.groupBy("customerId").agg(
        F.max_by(F.struct("order_id", "client"), pos).alias("w"),
        F.max_by(F.when(has, F.struct("client", "offset")), F.when(has, pos)).alias("c"),
    )
    erased = per.where(F.col("w.client").isNull() & F.col("c").isNotNull())
    return erased.select(
        "customerId",
        F.col("w.order_id").alias("winner_orderId"),
        F.col("c.client").alias("lost_client"),
        F.col("c.offset").alias("lost_offset"),
    )


def multi_topic_order_documents(
    spark: SparkSession,
    data_dir: str,
    pattern: str = ORDER_TOPICS,
    clock: dt.datetime | str | None = None,
) -> DataFrame:
    """Order documents from every topic matching ``pattern``; messages of different
    partitions are ordered by record time, then topic, partition and offset."""
    classified = classify_messages(_messages(spark, data_dir), pattern)
    return current_documents(
        classified, clock or read_clock(), order=("timestamp", "topic", "partition", "offset")
    )


# --- SQL for DuckDB stating the same results, over tables registered as views -----------

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM order_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

TOPIC_VOLUME_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS size FROM order_messages
)
SELECT topic,
       count(*) AS messages,
       count(*) FILTER (WHERE size IS NULL) AS tombstones,
       coalesce(sum(size), 0)::BIGINT AS value_bytes,
       max(size)::BIGINT AS max_value_bytes,
       count(DISTINCT "partition") AS partitions,
       count(*) FILTER (WHERE size > 1000000) AS over_fetch
FROM pos GROUP BY topic
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM order_messages),
l AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM o
)
SELECT topic, "partition", prev AS after_offset, "offset" AS next_offset,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LATE_RECORDS_SQL = """
WITH p AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM order_messages
  WHERE topic = 'shop.orders' AND "timestampType" = 0
),
m AS (
  SELECT *, max("timestamp") OVER (
      PARTITION BY "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM p
)
SELECT "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM m WHERE prior_max > "timestamp"
"""


# --- further reports ------------------------------------------------------------------------


def quarantine_by_reason_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per UTC day of record time, topic and reason, once per position:
    the producers' data quality over time."""
    classified = classify_messages(_messages(spark, data_dir), ORDER_TOPICS)
    pos = distinct_positions(
        classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "reason")
    )
    return pos.groupBy(_utc_day(F.col("timestamp")).alias("day"), "topic", "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def document_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: record time of the current document (arrival winner) and of the
    newest accepted message, and how many whole seconds the document lags behind it."""
    acc = accepted(classify_messages(_messages(spark, data_dir), ORDERS_TOPIC))
    per = acc.groupBy("customerId").agg(
        F.max_by("timestamp", F.struct("offset", "partition")).alias("document_timestamp"),
        F.max("timestamp").alias("newest_timestamp"),
    )
    lag = F.unix_micros("newest_timestamp") - F.unix_micros("document_timestamp")
    return per.select(
        "customerId", "document_timestamp", "newest_timestamp", _micros_floor_div(lag, 1_000_000).alias("lag_s")
    )
