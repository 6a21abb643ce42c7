"""One table of all orders, merged from order messages and the typed export.

Two streams each keep a table current, with a checkpoint of their own: the newest message per
order and the newest exported change per order. Either side may arrive first. Readers join
both, so orders that one side lacks show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsync.operators.documents import record_fields
from docsync.operators.validate import classify_messages
from docsync.plans.messages import ORDER_TOPICS
from docsync.session import fresh_dir, table_path
from docsync.sources.messages import read_file_stream, read_message_stream
from docsync.streaming.jobs import TRIGGER_INTERVAL, trigger_of
from docsync.streaming.tables import LatestTable

LOG_ORDER = ["timestamp", "topic", "partition", "offset"]
EXPORT_ORDER = ["updated_at", "detail_id"]


def merged_tables(spark: SparkSession, path: str) -> tuple[LatestTable, LatestTable]:
    """The tables of both sides: orders as sent, and orders as exported."""
    return LatestTable(spark, f"{path}/log", ["order_id"], LOG_ORDER), LatestTable(spark, f"{path}/export", ["order_id"], EXPORT_ORDER)


def run_merged_orders_streams(
    spark: SparkSession, messages: DataFrame, details: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL
) -> list[StreamingQuery]:
    """Keep both sides current from a stream of messages and one of exported changes."""
    log, export = merged_tables(spark, path)

    def sent(batch: DataFrame) -> DataFrame:
        return record_fields(classify_messages(batch, ORDER_TOPICS)).select(F.col("orderId").alias("order_id"), F.col("customerId").alias("log_customer"), "client", "createdAt", *LOG_ORDER)

    def exported(batch: DataFrame) -> DataFrame:
        return batch.where("order_ref is not null").select(
            F.col("order_ref").alias("order_id"), F.col("customer_id").alias("export_customer"), "amount", "quantity", "placed_at", "tags", "ship_to", *EXPORT_ORDER
        )

    def start(stream: DataFrame, name: str, rows, table: LatestTable) -> StreamingQuery:
        at = f"{checkpoint}/{name}"
        writer = stream.writeStream.foreachBatch(lambda batch, i: table.add(rows(batch), i, at))
        return trigger_of(writer.option("checkpointLocation", at).queryName(f"merged_orders_{name}"), trigger).start()

    return [start(messages, "log", sent, log), start(details, "export", exported, export)]


def read_merged_orders(spark: SparkSession, path: str) -> DataFrame:
    """All orders of either side; ``found`` is 'both', 'log_only' or 'export_only'."""
    log, export = (table.read() for table in merged_tables(spark, path))
    both = log.withColumn("in_log", F.lit(True)).join(export.withColumn("in_export", F.lit(True)), "order_id", "full")
    found = F.when(F.col("in_export").isNull(), "log_only").when(F.col("in_log").isNull(), "export_only").otherwise("both")
    return both.select(
        "order_id", found.alias("found"), "log_customer", "client", "createdAt", "export_customer", "amount", "quantity", "placed_at", "tags", "ship_to", "updated_at"
    )


def merged_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived messages and the export as streams until done, and return all orders."""
    work = fresh_dir(spark, "merged_orders_stream")
    details = table_path(data_dir, "order_details")
    queries = run_merged_orders_streams(
        spark, read_message_stream(spark, table_path(data_dir, "order_messages")),
        read_file_stream(spark, details, spark.read.parquet(details).schema), f"{work}/orders", f"{work}/checkpoint", trigger=None,
    )
    for query in queries:
        query.awaitTermination()
    return read_merged_orders(spark, f"{work}/orders")
