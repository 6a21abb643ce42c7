"""Operators on small rows built here: sequencing under skew, upsert, bulk batches."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docsync.operators.documents import bulk_batches, index_actions, routed_actions
from docsync.operators.sequence import sequence_within
from docsync.operators.upsert import latest_by_key
from docsync.operators.validate import classify_messages
from docsync.operators.documents import current_documents
from docsync.sources.messages import MESSAGE_SCHEMA


def test_sequence_matches_plain_window_with_a_hot_key(spark):
    # One key holds a third of the rows, the rest spread thin; blocks are small on purpose.
    rows = [(0, i, (i * 37) % 1000) for i in range(3000)]
    rows += [(k, i, (i * 11 + k) % 500) for k in range(1, 301) for i in range(20)]
    df = spark.createDataFrame(rows, "k int, o int, v int").repartition(5)
    got = sequence_within(df, ["k"], ["o"], previous=["v"], prior_max=["v"], blocks=16)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", "v",
        F.row_number().over(w).alias("seq"),
        F.lag("v").over(w).alias("previous_v"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max_v"),
    )
    assert sorted(got.collect()) == sorted(want.collect())
    blocks_of_hot = got.where("k = 0").count()
    assert blocks_of_hot == 3000


def test_latest_by_key_takes_the_whole_winning_row(spark):
    df = spark.createDataFrame(
        [(7, 0, 0, "A", "web"), (7, 1, 0, "B", None), (8, 5, 1, "C", "app"), (8, 5, 0, "D", "ios")],
        "k int, offset bigint, partition int, o string, client string",
    )
    got = {r.k: (r.o, r.client) for r in latest_by_key(df, ["k"], ["offset", "partition"]).collect()}
    assert got == {7: ("B", None), 8: ("C", "app")}


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_upsert_order_follows_arrival(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [
        (b"7", b'{"customer_id":7,"order_id":"A","created_at":"2024","client":"web"}', "shop.orders", 0, 0, t, 0),
        (b"7", b'{"customer_id":"007","order_id":"B","created_at":"2020"}', "shop.orders", 0, 1, t, 0),
        (b"7", b'{"customer_id":"x","created_at":"2025","client":"app"}', "shop.orders", 0, 2, t, 0),
        (b"7", None, "shop.orders", 0, 3, t, 0),
    ]
    classified = classify_messages(_messages(spark, rows), fail_on_bad_id=True)
    docs = current_documents(classified, "2024-01-01T00:00:00Z").collect()
    assert [(d.customerId, d.orderId, d.client) for d in docs] == [(7, "B", None)]
    reasons = {r.offset: r.reason for r in classified.collect()}
    assert reasons == {0: None, 1: None, 2: "missing_required", 3: "null_value"}


def _actions(spark, n_docs, partition=0):
    rows = [(1000 + i % 7, f"O{i}", "c", "web", "2024-01-01T00:00:00Z[GMT]", partition, 10 * i) for i in range(n_docs)]
    docs = spark.createDataFrame(
        rows, "customerId int, orderId string, createdAt string, client string, packetProcessingTime string, "
        "partition int, offset bigint",
    )
    return index_actions(docs)


@pytest.mark.parametrize("docs,size,expected", [(0, 50, []), (3, 1, [1, 1, 1]), (100, 50, [50, 50]), (120, 50, [50, 50, 20])])
def test_bulk_batch_sizes(spark, docs, size, expected):
    got = bulk_batches(_actions(spark, docs), size).orderBy("batch").collect()
    assert [r.docs for r in got] == expected
    for r in got:
        lines = r.body.split("\n")
        assert lines[-1] == "" and len(lines) == 2 * r.docs + 1
        assert json.loads(lines[0])["index"]["_index"] == "myindexname"
    offsets = [json.loads(line)["orderId"] for r in got for line in r.body.split("\n")[1::2]]
    assert offsets == [f"O{i}" for i in range(docs)]


def test_index_action_shape(spark):
    r = _actions(spark, 1).collect()[0]
    assert json.loads(r.action) == {"index": {"_index": "myindexname", "_id": "1000", "routing": "1000"}}
    assert r.type is None and r.id == r.routing == "1000"
    assert list(json.loads(r.body)) == ["client", "createdAt", "customerId", "orderId", "packetProcessingTime"]
    typed = index_actions(_actions(spark, 1).select(
        F.lit(5).alias("customerId"), F.lit("o").alias("orderId"), F.lit(None).cast("string").alias("createdAt"),
        F.lit(None).cast("string").alias("client"), F.lit("t").alias("packetProcessingTime")), with_type=True).collect()[0]
    assert json.loads(typed.action)["index"]["_type"] == "esTypeName"
    assert json.loads(typed.body)["client"] is None


def test_routed_actions_keep_each_routing_in_one_group_in_order(spark):
    acts = _actions(spark, 70)
    got = routed_actions(acts, groups=4).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.routing, set()).add(r.group)
    assert all(len(g) == 1 for g in groups.values())
    last = {}
    for r in sorted(got, key=lambda r: (r.routing, r.seq)):
        last[r.routing] = json.loads(r.body)["orderId"]
    assert last == {str(1000 + k): f"O{max(i for i in range(70) if i % 7 == k)}" for k in range(7)}
