"""The order job and its reports against the plain-Python model of the rules."""

import collections
import datetime as dt

import pytest

from docsync.plans import messages, orders
from tests import rules_model as ref

CLOCK = "2024-01-01T00:00:00Z"
CLOCK_TEXT = "2024-01-01T00:00:00Z[GMT]"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    rows = ref.classified(f"{data_dir}/order_messages.parquet")
    return data_dir, rows


def test_customer_order_documents(spark, case):
    data_dir, rows = case
    got = {r.customerId: r for r in orders.customer_order_documents(spark, data_dir, clock=CLOCK).collect()}
    want = ref.current_documents(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.orderId, g.createdAt, g.client) == (w["order_id"], w["created_at"], w["client"]), k
        assert g.packetProcessingTime == CLOCK_TEXT


def test_quarantine_and_outcomes_cover_every_position(spark, case):
    data_dir, rows = case
    got = {(r.partition, r.offset): r for r in orders.order_message_quarantine(spark, data_dir).collect()}
    pos = ref.distinct_positions(rows)
    want = {(r["partition"], r["offset"]): r for r in pos if r["reason"] is not None}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].reason == w["reason"], k
        assert got[k].value == w["value_text"]
        assert got[k].customer_id == w["customer_id"]
    per = collections.Counter((r["partition"], r["reason"] or "accepted") for r in pos)
    report = {(r.partition, r.outcome): r.messages for r in messages.reject_reasons_by_partition(spark, data_dir).collect()}
    assert report == dict(per)
    assert sum(report.values()) == len(pos)


def test_customer_aggregates(spark, case):
    data_dir, rows = case
    acc = [r for r in ref.distinct_positions(rows) if r["reason"] is None]
    per = collections.defaultdict(list)
    for r in acc:
        per[r["customerId"]].append(r)
    got = {r.customerId: r for r in messages.orders_per_customer(spark, data_dir).collect()}
    assert set(got) == set(per)
    for k, rs in per.items():
        g = got[k]
        assert g.messages == len(rs)
        assert g.orders == len({r["order_id"] for r in rs})
        assert g.first_timestamp == min(r["timestamp"] for r in rs).replace(tzinfo=None)
    clients = collections.defaultdict(list)
    for r in acc:
        clients[r["client"]].append(r["customerId"])
    got_c = {r.client: (r.messages, r.customers) for r in messages.client_order_counts(spark, data_dir).collect()}
    assert got_c == {c: (len(v), len(set(v))) for c, v in clients.items()}


def test_top_customers_and_partition_load(spark, case):
    data_dir, rows = case
    pos = ref.distinct_positions(rows)
    acc = [r for r in pos if r["reason"] is None]
    counts = collections.Counter(r["customerId"] for r in acc)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.customerId, r.messages) for r in messages.top_customers(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    load = {r.partition: r for r in messages.partition_load(spark, data_dir).collect()}
    for p in {r["partition"] for r in pos}:
        in_p = [r for r in pos if r["partition"] == p]
        acc_p = collections.Counter(r["customerId"] for r in in_p if r["reason"] is None)
        g = load[p]
        assert (g.messages, g.accepted, g.customers) == (len(in_p), sum(acc_p.values()), len(acc_p))
        if acc_p:
            top = sorted(acc_p.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            assert g.top_customer == top[0]
            assert g.top_share == pytest.approx(top[1] / sum(acc_p.values()))


def test_overwrite_history_ends_in_the_document(spark, case):
    data_dir, rows = case
    acc = [r for r in ref.distinct_positions(rows) if r["reason"] is None]
    per = collections.defaultdict(list)
    for r in acc:
        per[r["customerId"]].append(r)
    want = {}
    for k, rs in per.items():
        rs.sort(key=lambda r: (r["offset"], r["partition"]))
        for i, r in enumerate(rs):
            want[(k, i + 1)] = (r["partition"], r["offset"], r["order_id"], rs[i - 1]["order_id"] if i else None)
    got = {(r.customerId, r.seq): (r.partition, r.offset, r.orderId, r.previous_orderId)
           for r in messages.overwrite_history(spark, data_dir).collect()}
    assert got == want


def test_winner_audits(spark, case):
    data_dir, rows = case
    acc = [r for r in rows if r["reason"] is None]
    per = collections.defaultdict(list)
    for r in acc:
        per[r["customerId"]].append(r)
    stale, erased = {}, {}
    for k, rs in per.items():
        w = max(rs, key=lambda r: (r["offset"], r["partition"]))
        t = max(rs, key=lambda r: (r["timestamp"], r["offset"], r["partition"]))
        if (w["offset"], w["partition"]) != (t["offset"], t["partition"]):
            stale[k] = (w["order_id"], t["order_id"])
        if w["client"] is None:
            earlier = [r for r in rs if r["client"] is not None]
            if earlier:
                c = max(earlier, key=lambda r: (r["offset"], r["partition"]))
                erased[k] = (w["order_id"], c["client"], c["offset"])
    got_s = {r.customerId: (r.winner_orderId, r.newest_orderId) for r in messages.stale_winners(spark, data_dir).collect()}
    got_e = {r.customerId: (r.winner_orderId, r.lost_client, r.lost_offset)
             for r in messages.erased_client_values(spark, data_dir).collect()}
    assert got_s == stale
    assert got_e == erased


def test_id_forms_and_keys(spark, case):
    data_dir, rows = case
    acc = [r for r in ref.distinct_positions(rows) if r["reason"] is None]
    forms = collections.defaultdict(set)
    n = collections.Counter()
    for r in acc:
        forms[r["customerId"]].add(r["customer_id"])
        n[r["customerId"]] += 1
    want = {k: (sorted(v), n[k]) for k, v in forms.items() if len(v) >= 2}
    got = {r.customerId: (list(r.forms), r.messages) for r in messages.canonical_id_variants(spark, data_dir).collect()}
    assert got == want
    mism = {(r["partition"], r["offset"]) for r in acc if r["key_text"] != str(r["customerId"])}
    got_m = {(r.partition, r.offset) for r in messages.key_id_mismatch(spark, data_dir).collect()}
    assert got_m == mism


def test_payload_key_inventory(spark, case):
    data_dir, _ = case
    msgs = ref.distinct_positions([ref.classify(m) for m in ref.load_messages(f"{data_dir}/order_messages.parquet")])
    want = collections.Counter()
    nulls = collections.Counter()
    for r in msgs:
        if r["obj"] is None:
            continue
        for k, v in r["obj"].items():
            want[(r["topic"], k)] += 1
            nulls[(r["topic"], k)] += v is None
    got = {(r.topic, r.key_name): (r.messages, r.nulls) for r in messages.payload_key_inventory(spark, data_dir).collect()}
    assert got == {k: (v, nulls[k]) for k, v in want.items()}


def test_created_at_instants(spark, case):
    data_dir, rows = case
    zones = {"IST": 330, "UTC": 0, "GMT": 0, "PST": -480, "CET": 60}

    def parse(text):
        if text is None:
            return None
        for fmt, zone in (("%a %b %d %H:%M:%S {} %Y", True), ("%Y-%m-%dT%H:%M:%SZ", False)):
            try:
                if zone:
                    parts = text.split(" ")
                    if len(parts) != 6 or parts[4] not in zones or len(parts[2]) != 2:
                        continue
                    local = dt.datetime.strptime(text.replace(" " + parts[4] + " ", " X "), fmt.format("X"))
                    if local.strftime("%a") != parts[0]:
                        return None
                    return local - dt.timedelta(minutes=zones[parts[4]])
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
        return None

    acc = [r for r in ref.distinct_positions(rows) if r["reason"] is None]
    want = {(r["partition"], r["offset"]): parse(r["created_at"]) for r in acc}
    got = {(r.partition, r.offset): r.created_instant for r in messages.created_at_instants(spark, data_dir).collect()}
    assert got == want


def test_added_reports(spark, case):
    data_dir, _ = case
    msgs = ref.distinct_positions(
        [ref.classify(m) for m in ref.load_messages(f"{data_dir}/order_messages.parquet")
         if m["topic"].startswith("shop.orders")]
    )
    want = collections.Counter(
        (r["timestamp"].date(), r["topic"], r["reason"]) for r in msgs if r["reason"] is not None
    )
    got = {(r.day, r.topic, r.reason): r.messages for r in messages.quarantine_by_reason_day(spark, data_dir).collect()}
    assert got == dict(want)
    acc = [r for r in ref.classified(f"{data_dir}/order_messages.parquet") if r["reason"] is None]
    per = collections.defaultdict(list)
    for r in acc:
        per[r["customerId"]].append(r)
    stale = {}
    for k, rs in per.items():
        w = max(rs, key=lambda r: (r["offset"], r["partition"]))["timestamp"]
        n = max(r["timestamp"] for r in rs)
        stale[k] = int((n - w).total_seconds() // 1)
    got_s = {r.customerId: r.lag_s for r in messages.document_staleness(spark, data_dir).collect()}
    assert got_s == stale
