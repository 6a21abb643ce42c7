"""Checkpointed Structured Streaming jobs over message files or Kafka."""
