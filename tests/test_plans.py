"""Physical plans of the order job: pushdown, pruning, no Python, one keyed shuffle."""

import pytest

from docsync.plans import messages
from docsync.plans.orders import order_documents_of
from docsync.sources.messages import MESSAGE_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def parses(plan):
    """Times that a plan reads fields out of JSON."""
    return plan.count("from_json(") + plan.count("Generate json_tuple(")


def test_document_plan(spark, sf001):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/order_messages.parquet")
    plan = plan_of(order_documents_of(messages, "2024-01-01T00:00:00Z"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop.orders)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "timestampType" not in read_schema and "key" not in read_schema
    assert parses(plan) == 1
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "customerId" in shuffles[0]


def test_key_inventory_keeps_no_row_per_position(spark, sf0001):
    plan = plan_of(messages.payload_key_inventory(spark, sf0001))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("offset#" in line for line in shuffles)


def test_orders_sent_once_are_dropped_before_positions_are_compared(spark, sf0001):
    plan = messages.resent_orders(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.split("Expand ")[1]
