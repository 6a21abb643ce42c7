"""Catch-up after a stop: read the rest of the log in batches that can be repeated exactly.

A checkpoint log has two entries per batch: its end offsets, planned before anything is written, and
its commit afterwards. A batch without a commit was interrupted, and the next run reads the same
offsets again. Its documents replace those of the interrupted run, so nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.time import read_clock
from docsync.operators.validate import classify_messages
from docsync.plans.progress import next_offsets_of, planned_offsets_of
from docsync.session import fresh_dir, table_path
from docsync.sources.messages import read_messages, topic_matches
from docsync.streaming.jobs import ORDERS_TOPIC, document_table, read_current_documents, write_order_batch

QUERY = "order_catch_up"
LOG_SCHEMA = "entry_id bigint, query_name string, log string, batch_id bigint, written_at timestamp, offsets string"
#: Offset that stands for a partition's first message in the start offsets of a live source.
EARLIEST = -2


def read_checkpoint_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Entries of several logs. The last may not exist yet: runs append to it."""
    log = spark.createDataFrame([], LOG_SCHEMA)
    for path in paths:
        try:
            log = log.unionByName(spark.read.schema(LOG_SCHEMA).parquet(path))
        except AnalysisException as exc:
            if path != paths[-1] or exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return log


def plan_batches(messages: DataFrame, log: DataFrame) -> DataFrame:
    """What is left to read per log partition, as offsets: the interrupted batch from ``done`` up to
    ``planned``, then the rest up to ``end``. ``done`` is null for a partition that no committed
    batch covers; it is read from its ``first`` message on, in the second batch."""
    present = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
    known = next_offsets_of(log).withColumnRenamed("next_offset", "done").join(planned_offsets_of(log), ["topic", "partition"], "left")
    both = present.join(known, ["topic", "partition"], "full")
    planned = F.when(F.col("done").isNotNull(), F.greatest("done", "planned"))
    return both.select("topic", "partition", "done", planned.alias("planned"), "first", F.greatest("end", planned).alias("end"))


def batch_of(offset: Column) -> Column:
    """The batch, 'repeated' or 'new', that reads a message, given its row of ``plan_batches``;
    null if it was read before or has arrived since the plan."""
    repeated = (offset >= F.col("done")) & (offset < F.col("planned"))
    return F.when(repeated, "repeated").when((offset >= F.coalesce("planned", "first")) & (offset < F.col("end")), "new")


def _with_batch(messages: DataFrame, plan: DataFrame) -> DataFrame:
    return messages.join(plan, ["topic", "partition"]).withColumn("batch", batch_of(F.col("offset"))).where("batch is not null")


def _append(log: DataFrame, log_out: str, kind: str, batch_id: int, offsets: DataFrame | None = None) -> None:
    """Add one entry to the log; ``offsets`` has ``topic``, ``partition`` and ``next``."""
    last = log.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("entry_id"), F.max("written_at").alias("written_at"))
    if offsets is None:
        entry = last.withColumn("offsets", F.lit(None).cast("string"))
    else:
        parts = offsets.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct(F.col("partition").cast("string"), "next"))).alias("parts"))
        entry = last.withColumn("offsets", parts.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "parts"))))).scalar())
    entry.select(
        (F.col("entry_id") + 1).alias("entry_id"), F.lit(QUERY).alias("query_name"), F.lit(kind).alias("log"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.greatest("written_at", F.current_timestamp()).alias("written_at"), "offsets",
    ).coalesce(1).write.mode("append").parquet(log_out)


def catch_up(
    spark: SparkSession,
    source: str,
    checkpoint_log: str,
    log_out: str,
    documents_out: str,
    quarantine_out: str,
    plan_out: str,
    clock: dt.datetime | str | None = None,
) -> None:
    """Read what committed batches have not covered, first the interrupted batch and then the rest.

    ``checkpoint_log`` is only read; this job's entries go to ``log_out``, which later runs must
    name again. Documents and rejected messages are written per batch, as by the streaming job.
    ``plan_out``, a new folder, keeps the offsets of this run.
    """
    entries = lambda: read_checkpoint_log(spark, checkpoint_log, log_out)
    messages = read_messages(spark, source).where(topic_matches(ORDERS_TOPIC))
    plan_batches(messages.select("topic", "partition", "offset"), entries()).write.parquet(plan_out)
    plan = spark.read.parquet(plan_out)
    own = entries().where(F.col("query_name") == QUERY).groupBy("batch_id").agg(F.max(F.when(F.col("log") == "commits", 1)).alias("done"))
    last, last_done = own.agg(F.max("batch_id"), F.max(F.when(F.col("done") == 1, F.col("batch_id")))).first()
    first_id = 0 if last is None else last + 1 if last == last_done else last
    todo, documents = _with_batch(messages, plan), document_table(spark, documents_out)
    # A new partition counts as known from its first message on once the first batch is done.
    ends = {"repeated": F.coalesce("planned", "first"), "new": F.coalesce("end", "planned", "first")}
    for batch_id, (name, end) in enumerate(ends.items(), first_id):
        _append(entries(), log_out, "offsets", batch_id, plan.select("topic", "partition", end.alias("next")).where("next is not null"))
        write_order_batch(todo.where(F.col("batch") == name).select(*messages.columns), batch_id, log_out, documents, quarantine_out, clock or read_clock())
        _append(entries(), log_out, "commits", batch_id)


def _run(spark: SparkSession, data_dir: str, work: str, clock: dt.datetime | str | None) -> None:
    catch_up(
        spark, table_path(data_dir, "order_messages"), table_path(data_dir, "checkpoint_log"),
        f"{work}/log", f"{work}/documents", f"{work}/quarantine", f"{work}/plan", clock,
    )


def resume_from_checkpoint(spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None) -> DataFrame:
    """Documents produced only from messages beyond each query's committed offsets."""
    work = fresh_dir(spark, "resume_from_checkpoint")
    _run(spark, data_dir, work, clock)
    return read_current_documents(spark, f"{work}/documents")


def restartable_catch_up(spark: SparkSession, data_dir: str, clock: dt.datetime | str | None = None) -> DataFrame:
    """Catch up with the archive, and report what each batch read of each log partition."""
    work = fresh_dir(spark, "restartable_catch_up")
    _run(spark, data_dir, work, clock)
    return batches_read(read_messages(spark, table_path(data_dir, "order_messages")), spark.read.parquet(f"{work}/plan"))


def batches_read(messages: DataFrame, plan: DataFrame) -> DataFrame:
    """Per batch and partition: offsets, distinct messages, and how many of them were accepted."""
    positions = classify_messages(messages, ORDERS_TOPIC).select("topic", "partition", "offset", F.col("reason").isNull().alias("accepted")).distinct()
    return _with_batch(positions, plan).groupBy("batch", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"), F.count_if("accepted").alias("accepted")
    )


def start_offsets(log: DataFrame, partitions: Mapping[str, Sequence[int]]) -> str:
    """Start offsets for a live source (``starting_offsets`` of ``kafka_options``).

    ``partitions`` are those that the source has now, per topic. Known ones go on after the last
    committed batch, new ones start at their first message, and partitions that only the log
    knows are left out, as the source would reject them.
    """
    known = {(r.topic, r.partition): r.next_offset for r in next_offsets_of(log).collect()}
    return json.dumps({topic: {str(p): known.get((topic, p), EARLIEST) for p in parts} for topic, parts in partitions.items()})
