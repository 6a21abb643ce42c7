"""Streaming jobs against their batch results, over message files the tests write."""

import functools
import json
import os
import random
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from docsync.plans.messages import order_records_report
from docsync.plans.orders import customer_order_documents, order_message_quarantine
from docsync.sources.messages import read_file_stream, read_message_stream
from docsync.streaming import merged
from docsync.streaming.delivery import DeliveryWriter, FolderDelivery
from docsync.streaming.tables import LatestTable
from tests.rules_model import classified

CLOCK = "2024-01-01T00:00:00Z"


def split_archive(data_dir, folder, parts=3):
    """Write the archive as several files, the later offsets first, with rising times."""
    os.makedirs(folder)
    table = pq.read_table(f"{data_dir}/order_messages.parquet").sort_by("offset")
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    for i, chunk in enumerate(reversed(chunks)):
        path = os.path.join(folder, f"messages-{i}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (time.time() + i, time.time() + i))
    return folder


@pytest.fixture(scope="module")
def source(sf001, tmp_path_factory):
    return split_archive(sf001, str(tmp_path_factory.mktemp("src") / "messages"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_foreach_writer_delivers_each_partition_once(spark, scratch):
    writer = DeliveryWriter(FolderDelivery(f"file:{scratch}/out"), batch_size=3)

    def run(epoch, numbers, error=None):
        if taken := writer.open(0, epoch):
            for i in numbers:
                writer.process(Row(i=i))
        if error:
            with pytest.raises(type(error)):
                writer.close(error)
        else:
            writer.close(None)
        return taken

    assert run(5, range(4), OSError("made up")) and not os.listdir(f"{scratch}/out")
    assert run(5, range(7)) and not run(5, range(7)) and run(6, [])
    lines = {name: open(f"{scratch}/out/{name}").read().splitlines() for name in os.listdir(f"{scratch}/out")}
    assert {name: [json.loads(x)["i"] for x in rows] for name, rows in lines.items()} == {"epoch-5-part-0.jsonl": list(range(7)), "epoch-6-part-0.jsonl": []}


class Unreachable:
    """A host that refuses every connection."""

    def send(self, body, meta=None):
        raise ConnectionRefusedError("no such host")

    def close(self):
        pass


def test_a_table_keeps_few_folders_and_the_latest_rows(spark, scratch):
    rng, latest = random.Random(3), {}
    open_table = lambda: LatestTable(spark, f"{scratch}/t", ["k"], ["at"], merge_at=3)
    table = open_table()
    with pytest.raises(ValueError):
        table.read()
    for batch in range(30):
        added = [(rng.randrange(20), rng.randrange(1000) * 100 + batch, None if batch % 4 else f"v{batch}") for _ in range(5)]
        for k, at, v in added:
            latest[k] = max(latest.get(k, (-1,)), (at, v), key=lambda x: x[0])
        before = table.read() if batch else None
        table.add(spark.createDataFrame(added, "k int, at long, v string").coalesce(1), batch, "a")
        if batch % 9 == 5:
            table = open_table()  # a restart
            table.add(spark.createDataFrame([(0, 10**9, "replayed")], "k int, at long, v string"), batch, "a")
            assert before.count() > 0  # a reader that began before still finds its files
    assert {r.k: (r.at, r.v) for r in table.read().collect()} == latest
    assert len(table.folders()) <= 2 * 4
    assert len([f for f in os.listdir(f"{scratch}/t") if "json" not in f]) < 30
    table.add(spark.createDataFrame([(0, 10**9, "other")], "k int, at long, v string"), 0, "b")
    assert table.read().where("k = 0").first().v == "other"


def test_merged_orders(spark, sf0001, scratch):
    details = pq.read_table(f"{sf0001}/order_details.parquet")
    os.makedirs(f"{scratch}/details")
    for i in range(3):
        pq.write_table(details.take([j for j in reversed(range(details.num_rows)) if j % 3 == i]), f"{scratch}/details/{i}.parquet")
    messages = split_archive(sf0001, f"{scratch}/messages")
    schema = spark.read.parquet(f"{scratch}/details").schema
    for _ in range(2):
        for query in merged.run_merged_orders_streams(
            spark, read_message_stream(spark, messages, 1), read_file_stream(spark, f"{scratch}/details", schema, 1), f"{scratch}/orders", f"{scratch}/ck", trigger=None
        ):
            query.awaitTermination()
    log, export = {}, {}
    place = lambda m: (m["timestamp"], m["topic"], m["partition"], m["offset"])
    for m in classified(f"{sf0001}/order_messages.parquet", None):
        if m["reason"] is None and m["topic"].startswith("shop.orders") and (m["order_id"] not in log or place(m) > place(log[m["order_id"]])):
            log[m["order_id"]] = m
    for d in details.to_pylist():
        at = lambda d: (d["updated_at"], d["detail_id"])
        if d["order_ref"] not in export or at(d) > at(export[d["order_ref"]]):
            export[d["order_ref"]] = d
    want = {}
    for i in log.keys() | export.keys():
        m, d = log.get(i), export.get(i)
        found = "both" if m and d else "log_only" if m else "export_only"
        want[i] = (found, m and m["customerId"], m and m["client"], d and d["customer_id"], d and d["amount"], d and d["quantity"], d and d["tags"])
    for got in (merged.read_merged_orders(spark, f"{scratch}/orders").collect(), merged.merged_orders_stream(spark, sf0001).collect()):
        assert {r.order_id: (r.found, r.log_customer, r.client, r.export_customer, r.amount, r.quantity, r.tags) for r in got} == want and len(got) == len(want)
    assert {v[0] for v in want.values()} >= {"both", "log_only"}
