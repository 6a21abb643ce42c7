"""The order job's stages as named views, for SQL users and for inspection.

Each stage is registered as a temporary view over the previous one, so a stage can be
read by name or queried with ``spark.sql``; on a streaming DataFrame the views stay
streaming. The optimizer sees through the views, so naming stages costs nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.time import processing_time
from docsync.operators.validate import classify_messages
from docsync.session import table_path
from docsync.sources.messages import decode_envelope, read_messages, topic_matches

#: Which classified messages each stage holds.
STAGES = {
    "decoded": "true",
    "payload_fields": "value is not null",
    "required_fields": "customer_id is not null and order_id is not null",
    "order_records": "reason is null",
}


def register_order_stages(
    spark: SparkSession,
    messages: DataFrame,
    prefix: str = "orders_",
    clock: dt.datetime | str | None = None,
    topic_pattern: str | None = r"shop\.orders",
    views: Sequence[str] | None = None,
) -> dict[str, str]:
    """Register decoded messages, payload fields, required fields and order records as
    views named ``<prefix><stage>``, or as ``views`` names them in this order; return
    stage -> view name."""
    names = dict(zip(STAGES, views or [f"{prefix}{s}" for s in STAGES], strict=True))
    classified = classify_messages(messages, topic_pattern)
    of_topic = messages if topic_pattern is None else messages.where(topic_matches(topic_pattern))
    decode_envelope(of_topic).createOrReplaceTempView(names["decoded"])
    fields = classified.where(STAGES["payload_fields"]).select(
        "partition", "offset", "customer_id", "order_id", "created_at", "client", "customerId", "reason"
    )
    fields.drop("customerId", "reason").createOrReplaceTempView(names["payload_fields"])
    required = fields.where(STAGES["required_fields"])
    required.drop("customerId", "reason").createOrReplaceTempView(names["required_fields"])
    records = required.where(STAGES["order_records"]).select(
        "client",
        F.col("created_at").alias("createdAt"),
        "customerId",
        F.col("order_id").alias("orderId"),
        processing_time(clock).alias("packetProcessingTime"),
        "partition",
        "offset",
    )
    records.createOrReplaceTempView(names["order_records"])
    return names


def named_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stages as ``PIPELINE_1`` to ``PIPELINE_4`` and count the rows of each, all
    in one pass over the archive."""
    messages = read_messages(spark, table_path(data_dir, "order_messages"))
    views = register_order_stages(spark, messages, views=[f"PIPELINE_{i}" for i in range(1, 5)])
    counts = classify_messages(messages).agg(*[F.count_if(F.expr(STAGES[s])).alias(v) for s, v in views.items()])
    return counts.unpivot([], list(views.values()), "stage", "rows")
