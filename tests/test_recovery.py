"""Recovery jobs, delivery and named stages against the plain model of the order rules."""

import json
import os

import pyarrow.parquet as pq
import pytest
from docsync.plans import orders, stages
from tests.rules_model import classified, classify, current_documents

CLOCK, STAMP = "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z[GMT]"


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def body(m):
    return {"client": m["client"], "createdAt": m["created_at"], "customerId": m["customerId"], "orderId": m["order_id"], "packetProcessingTime": STAMP}


def current(folder):
    return current_documents(classified(f"{folder}/order_messages.parquet"))


def test_stage_counts_equal_the_stages(spark, folder):
    counts = {r.stage: r.rows for r in stages.named_stages(spark, folder).collect()}
    rows = classified(f"{folder}/order_messages.parquet")
    both = [m for m in rows if m["customer_id"] is not None and m["order_id"] is not None]
    want = [len(rows), sum(m["value"] is not None for m in rows), len(both), sum(m["reason"] is None for m in rows)]
    assert [counts[f"PIPELINE_{i}"] for i in range(1, 5)] == want
    assert [spark.table(f"PIPELINE_{i}").count() for i in range(1, 5)] == want


@pytest.mark.parametrize("size", [1, 7])
def test_the_sync_sends_each_document_once(spark, folder, size):
    rows = orders.index_sync_requests(spark, folder, size, CLOCK).collect()
    assert {r.routing: json.loads(r.body) for r in rows} == {str(i): body(m) for i, m in current(folder).items()}
    places = {}
    for r in rows:
        places.setdefault(r.batch, []).append(r.position)
        assert json.loads(r.action) == {"index": {"_index": "myindexname", "_id": r.routing, "routing": r.routing}}
    assert all(sorted(p) == list(range(len(p))) and len(p) <= size for p in places.values()) and len(rows) == sum(map(len, places.values()))


class RejectsOddIds:
    """Answers with a failed item for each odd id."""

    def send(self, text, meta):
        ids = [json.loads(line)["index"]["_id"] for line in text.split("\n")[:-1:2]]
        error = {"type": "es_rejected_execution_exception", "reason": "queue full"}
        return 200, json.dumps({"items": [{"index": {"_id": i, "status": 429, "error": error} if int(i) % 2 else {"_id": i, "status": 201}} for i in ids]})

    def close(self):
        pass
