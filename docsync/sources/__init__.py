"""Message-log sources: the record schema, archive readers and byte decoding."""

from docsync.sources.messages import (
    MESSAGE_SCHEMA,
    decode_envelope,
    drop_null_payloads,
    kafka_options,
    read_kafka,
    read_messages,
    read_message_stream,
    topic_offset_scan,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "decode_envelope",
    "drop_null_payloads",
    "kafka_options",
    "read_kafka",
    "read_messages",
    "read_message_stream",
    "topic_offset_scan",
]
