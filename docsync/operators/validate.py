"""Order-message validation with a rejection reason per message.

Rules, the first that applies giving the reason:

* ``null_value``       - the value is null (a tombstone; it never deletes a document);
* ``malformed_json``   - the decoded value is not one JSON object;
* ``missing_required`` - ``customer_id`` or ``order_id`` is null or absent (empty text passes);
* ``bad_integer``      - ``customer_id`` is not an optional sign plus ASCII digits within
                         the 32-bit signed range.

Accepted messages have a null reason and a non-null ``customerId``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.ids import strict_int, strict_int_or_fail
from docsync.functions.json import ORDER_FIELDS, is_json_object, with_json_fields
from docsync.sources.messages import topic_matches, utf8_text

REASONS = ("null_value", "malformed_json", "missing_required", "bad_integer")
POSITION = ("topic", "partition", "offset")


def parse_order_payload(decoded: DataFrame, text: str = "value") -> DataFrame:
    """Add the four order fields as text, and ``is_object``, parsing each payload once.

    A payload with a field is an object; only one without any is looked at again.
    """
    parsed = with_json_fields(decoded, text)
    has_field = F.coalesce(*ORDER_FIELDS).isNotNull()
    return parsed.withColumn("is_object", has_field | F.coalesce(is_json_object(F.col(text)), F.lit(False)))


def rejection_reason(customer_id_int: Column) -> Column:
    """The first rule that rejects the message, or null when it is accepted."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("malformed_json"))
        .when(F.col("customer_id").isNull() | F.col("order_id").isNull(), F.lit("missing_required"))
        .when(customer_id_int.isNull(), F.lit("bad_integer"))
    )


def classify_parsed(parsed: DataFrame, fail_on_bad_id: bool = False) -> DataFrame:
    """Add ``customerId`` (int) and ``reason`` to parsed order messages.

    With ``fail_on_bad_id`` the job stops on the first message that has both ids but a
    customer id that is not a 32-bit integer, instead of rejecting it.
    """
    looks_accepted = (
        F.col("value").isNotNull()
        & F.col("is_object")
        & F.col("customer_id").isNotNull()
        & F.col("order_id").isNotNull()
    )
    cid = (
        strict_int_or_fail(F.col("customer_id"), looks_accepted)
        if fail_on_bad_id
        else strict_int(F.col("customer_id"))
    )
    with_id = parsed.withColumn("customerId", F.when(looks_accepted, cid))
    return with_id.withColumn("reason", rejection_reason(F.col("customerId")))


def classify_messages(
    messages: DataFrame,
    topic_pattern: str | None = r"shop\.orders",
    fail_on_bad_id: bool = False,
) -> DataFrame:
    """Raw log records of the matching topics, decoded, parsed and classified.

    Columns: topic, partition, offset, timestamp, timestampType, key, value, is_object,
    customer_id, order_id, created_at, client, customerId, reason. The optimizer prunes
    whatever a caller does not use, down to the Parquet scan.
    """
    selected = messages if topic_pattern is None else messages.where(topic_matches(topic_pattern))
    decoded = selected.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )
    return classify_parsed(parse_order_payload(decoded), fail_on_bad_id)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def distinct_positions(df: DataFrame, position: tuple[str, ...] = POSITION) -> DataFrame:
    """One row per log position; copies of a record are identical, so any one is kept."""
    return df.dropDuplicates(list(position))
