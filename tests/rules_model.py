"""A plain-Python model of the order rules, used to check the Spark jobs row by row.

It reads the archive with pyarrow and applies the rules one message at a time, the
slow and obvious way: decode bytes (invalid sequences as U+FFFD), parse the payload as
one JSON object (trailing text ignored, a repeated key keeps its last non-null value), take the
four fields as text, require both ids, and parse the customer id strictly.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"[+-]?[0-9]+")


def last_known(pairs):
    """An object whose repeated keys keep their last non-null value."""
    out = {}
    for key, value in pairs:
        if value is not None or key not in out:
            out[key] = value
    return out


_DECODER = json.JSONDecoder(object_pairs_hook=last_known, strict=False, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))


def load_messages(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def parse_object(text):
    if text is None:
        return None
    try:
        obj, _ = _DECODER.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        if math.isinf(v):
            return '"Infinity"' if v > 0 else '"-Infinity"'
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def strict_int(text):
    if text is None or not INT_TEXT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v <= 2**31 - 1 else None


def classify(msg: dict) -> dict:
    value = decode(msg["value"])
    obj = parse_object(value)
    fields = {k: (as_text(obj.get(k)) if obj is not None else None)
              for k in ("customer_id", "order_id", "created_at", "client")}
    cid = strict_int(fields["customer_id"])
    if value is None:
        reason = "null_value"
    elif obj is None:
        reason = "malformed_json"
    elif fields["customer_id"] is None or fields["order_id"] is None:
        reason = "missing_required"
    elif cid is None:
        reason = "bad_integer"
    else:
        reason = None
    return {**msg, "key_text": decode(msg["key"]), "value_text": value, "obj": obj, **fields,
            "customerId": cid if reason is None else None, "reason": reason}


def distinct_positions(rows, position=("topic", "partition", "offset")):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[p] for p in position), r)
    return list(seen.values())


def classified(path: str, topic: str | None = "shop.orders") -> list[dict]:
    msgs = load_messages(path)
    if topic is not None:
        msgs = [m for m in msgs if m["topic"] == topic]
    return [classify(m) for m in msgs]


def current_documents(rows: list[dict]) -> dict[int, dict]:
    best = {}
    for r in rows:
        if r["reason"] is not None:
            continue
        k = r["customerId"]
        if k not in best or (r["offset"], r["partition"]) > (best[k]["offset"], best[k]["partition"]):
            best[k] = r
    return best
