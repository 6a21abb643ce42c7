"""Laws of the order job on small generated message sets (values made up for the test)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docsync.operators.documents import bulk_batches, current_documents, index_actions, order_records
from docsync.operators.validate import classify_messages, distinct_positions
from docsync.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1)
ids = st.one_of(
    st.integers(-5, 5).map(str), st.sampled_from(["007", "+7", " 7", "7.0", "x", "", "2147483648"]),
    st.integers(0, 9),
)
payloads = st.one_of(
    st.none(),
    st.sampled_from(['{"customer_id":', "[1]", "null", "", "{}"]),
    st.fixed_dictionaries(
        {},
        optional={
            "customer_id": st.one_of(st.none(), ids),
            "order_id": st.one_of(st.none(), st.text("ABC0123", min_size=0, max_size=4)),
            "client": st.one_of(st.none(), st.sampled_from(["web", "ios", " Web", ""])),
        },
    ).map(json.dumps),
)
messages = st.lists(st.tuples(payloads, st.integers(0, 2)), min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, msgs, copies=1):
    rows = []
    for offset, (payload, partition) in enumerate(msgs):
        value = None if payload is None else payload.encode()
        rows += [(b"k", value, "shop.orders", partition, offset, T0, 0)] * copies
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@SETTINGS
@given(msgs=messages)
def test_accepted_plus_rejected_is_every_position(spark, msgs):
    c = classify_messages(frame(spark, msgs, copies=2))
    pos = distinct_positions(c.select("topic", "partition", "offset", "reason"))
    counts = {r.reason: r["count"] for r in pos.groupBy("reason").count().collect()}
    assert sum(counts.values()) == len(msgs)


@SETTINGS
@given(msgs=messages, n=st.integers(1, 4))
def test_upsert_ignores_copies_and_partitioning(spark, msgs, n):
    once = current_documents(classify_messages(frame(spark, msgs)), "2024-01-01T00:00:00Z")
    twice = current_documents(
        classify_messages(frame(spark, msgs, copies=3).repartition(n)), "2024-01-01T00:00:00Z"
    )
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SETTINGS
@given(msgs=messages, size=st.integers(1, 7))
def test_bulk_batches_lose_no_document(spark, msgs, size):
    records = order_records(classify_messages(frame(spark, msgs)), "2024-01-01T00:00:00Z", distinct=True)
    batches = bulk_batches(index_actions(records), size).collect()
    assert sum(b.docs for b in batches) == records.count()
    assert all(1 <= b.docs <= size for b in batches)
