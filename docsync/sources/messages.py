"""The message log: its record schema, archive and Kafka readers, and decoding.

An archived message log is a table with exactly the columns a Kafka consumer sees. The
schema is declared on read, never inferred, so batch reads, file streams and the live
Kafka source all yield the same columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record envelope of a log consumer, in the order the Kafka source returns it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

_REGEX_META = set(".^$*+?{}[]|()")


def _literal_prefix(pattern: str) -> tuple[str, bool]:
    """Split a topic pattern into its literal prefix and whether that prefix is all of it.

    ``shop\\.orders`` is the literal ``shop.orders``; ``shop\\.orders.*`` starts with
    ``shop.orders``. The literal part becomes a filter Parquet can evaluate on its own.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern) and not pattern[i + 1].isalnum():
            out.append(pattern[i + 1])
            i += 2
            continue
        if ch in _REGEX_META or ch == "\\":
            return "".join(out), False
        out.append(ch)
        i += 1
    return "".join(out), True


def topic_matches(pattern: str, topic: Column | None = None) -> Column:
    """Whole-name, case-sensitive match of the topic against a regular expression.

    A pattern that is a plain name compiles to equality, and one that starts with a plain
    name adds a prefix test, so the topic filter reaches the Parquet scan and prunes
    topic-partitioned folders.
    """
    topic = F.col("topic") if topic is None else topic
    prefix, whole = _literal_prefix(pattern)
    if whole:
        return topic == F.lit(prefix)
    anchored = topic.rlike(r"\A(?:" + pattern + r")\z")
    return topic.startswith(prefix) & anchored if prefix else anchored


def offset_bounds(start: int | None = None, end: int | None = None) -> Column:
    """Starting offset (inclusive) and ending offset (exclusive), applied to every partition."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("offset") >= F.lit(int(start)))
    if end is not None:
        cond = cond & (F.col("offset") < F.lit(int(end)))
    return cond


def read_messages(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Read an archived message log (Parquet) with the declared message schema.

    ``spread`` deals the rows to that many partitions by log position. It costs a shuffle
    of whole payloads, and pays off only for an archive of a few large row groups.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages.repartition(spread, "partition", "offset") if spread else messages


def topic_offset_scan(
    messages: DataFrame,
    pattern: str = r"shop\.orders",
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Messages of the topics matching ``pattern`` within per-partition offset bounds."""
    return messages.where(topic_matches(pattern) & offset_bounds(start, end))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read archived message files as a stream, with the declared schema."""
    return read_file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream.

    ``path`` is a folder that receives files, or one file; a single file is read through its
    folder with a name filter, as the file source needs a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", re.sub(r"([\[\]{}*?])", r"\\\1", name)).parquet(folder)


def kafka_options(
    bootstrap_servers: str,
    pattern: str,
    starting_offsets: str = "earliest",
    max_partition_fetch_bytes: int = 1_000_000,
    poll_timeout_ms: int = 120_000,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of the Kafka source: topics by pattern, fetch size and poll timeout.

    The Kafka source always returns key and value as bytes, so no deserializer settings
    are passed. ``earliest`` is the default start so that a first run reads the backlog;
    after that the checkpoint decides where reading resumes.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": pattern,
        "startingOffsets": starting_offsets,
        "kafka.max.partition.fetch.bytes": str(int(max_partition_fetch_bytes)),
        "kafkaConsumer.pollTimeoutMs": str(int(poll_timeout_ms)),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Read topics from Kafka (needs the Spark Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def decode_envelope(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key and value as text, with partition and offset (and any ``keep`` columns)."""
    return messages.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "partition",
        "offset",
        *keep,
    )


def drop_null_payloads(decoded: DataFrame) -> DataFrame:
    """Drop tombstones (null values). Empty text, 'null' text and bad JSON all stay."""
    return decoded.where(F.col("value").isNotNull())
