"""Catch-up runs against plain Python over the same log, also when they are interrupted."""

import json

import pytest

from docsync.plans import catch_up
from docsync.sources.messages import kafka_options
from tests.rules_model import classified, current_documents

CLOCK = "2024-01-01T00:00:00Z"


def expected(folder):
    """Offsets per partition from the log, and the messages of both batches."""
    import pyarrow.parquet as pq

    entries = pq.read_table(f"{folder}/checkpoint_log.parquet").to_pylist()
    queries, done, planned = {}, {}, {}
    for e in sorted(entries, key=lambda e: e["entry_id"]):
        queries.setdefault(e["query_name"], {}).setdefault(e["batch_id"], {})[e["log"]] = e["offsets"]
    for batches in queries.values():
        committed = [b for b, logs in batches.items() if len(logs) == 2]
        pending = [b for b, logs in batches.items() if "commits" not in logs and committed and b > max(committed)]
        for found, batch in ((done, committed), (planned, pending)):
            if batch:
                for p, o in json.loads(batches[max(batch)]["offsets"]).get("shop.orders", {}).items():
                    found[int(p)] = max(found.get(int(p), 0), o)
    batches = {}
    for m in classified(f"{folder}/order_messages.parquet"):
        p, o = m["partition"], m["offset"]
        if o >= done.get(p, 0):
            name = "repeated" if p in done and o < planned.get(p, 0) else "new"
            batches.setdefault((name, p), {})[o] = m
    return batches


def report(batches):
    return {(name, p, min(ms), max(ms), len(ms), sum(m["reason"] is None for m in ms.values())) for (name, p), ms in batches.items()}


def test_start_offsets_of_a_live_source(spark):
    entries = [(1, "q", "offsets", 0, None, '{"t": {"0": 5, "1": 7}}'), (2, "q", "commits", 0, None, None), (3, "q", "offsets", 1, None, '{"t": {"0": 9}}')]
    log = spark.createDataFrame(entries, catch_up.LOG_SCHEMA)
    start = catch_up.start_offsets(log, {"t": [0, 2], "u": [0]})
    assert json.loads(start) == {"t": {"0": 5, "2": -2}, "u": {"0": -2}}
    assert kafka_options("host:9092", "t|u", start)["startingOffsets"] == start
