"""Reports on rows made up for the test: repeated keys, null keys, offsets of several digits."""

import datetime as dt

from docsync.operators.sequence import sequence_within
from docsync.plans.messages import payload_key_inventory, resent_orders
from docsync.sources.messages import MESSAGE_SCHEMA

NOW = dt.datetime(2026, 3, 1)


def test_the_last_value_of_a_repeated_key_counts(spark, scratch):
    texts = [b'{"a":"x","a":null}', b'{"b":null,"b":"x"}', b'{"a":1,"b":null}']
    rows = [(None, t, "shop.orders", 0, i, NOW, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/order_messages.parquet")
    got = {r.key_name: (r.messages, r.nulls) for r in payload_key_inventory(spark, scratch).collect()}
    assert got == {"a": (2, 1), "b": (2, 1)}


def test_keys_are_counted_once_per_position(spark, scratch):
    at = [(0, -1), (0, 0), (0, 63), (0, 63), (0, 64), (0, 10**12), (1, 63)]  # one position is delivered twice
    rows = [(None, b'{"a":1,"b":null}', "shop.orders", p, o, NOW, 0) for p, o in at]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/order_messages.parquet")
    got = {r.key_name: (r.messages, r.nulls) for r in payload_key_inventory(spark, scratch).collect()}
    assert got == {"a": (6, 0), "b": (6, 6)}


def test_orders_are_resent_at_another_position_only(spark, scratch):
    # Orders made up for the test: id, customer, topic, partition, offset, minute.
    sent = [
        ("once", 1, "shop.orders", 0, 1, 1),
        ("copied", 1, "shop.orders", 0, 2, 2),
        ("copied", 1, "shop.orders", 0, 2, 2),
        ("again", 1, "shop.orders", 0, 3, 3),
        ("again", 1, "shop.orders", 0, 3, 3),
        ("again", 2, "shop.orders", 1, 3, 9),
        ("topics", 3, "shop.orders", 0, 4, 4),
        ("topics", 3, "shop.orders.retry", 0, 4, 5),
        ("topics", 3, "shop.payments", 0, 4, 6),
    ]
    minute = lambda m: NOW + dt.timedelta(minutes=m)
    rows = [
        (None, f'{{"customer_id":{c},"order_id":"{i}"}}'.encode(), topic, p, o, minute(m), 0)
        for i, c, topic, p, o, m in sent
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/order_messages.parquet")
    assert {tuple(r) for r in resent_orders(spark, scratch).collect()} == {
        ("again", 2, 1, 2, minute(3), minute(9)),
        ("topics", 2, 2, 1, minute(4), minute(5)),
    }


def test_rows_without_a_key_are_numbered_too(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("k", 1)], "k string, n int")
    got = sorted((r.k or "", r.n, r.seq) for r in sequence_within(df, ["k"], ["n"]).collect())
    assert got == [("", 1, 1), ("", 2, 2), ("k", 1, 1)]
