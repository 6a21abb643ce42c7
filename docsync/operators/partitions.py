"""Per-partition user functions under a declared output schema.

``map_partitions`` runs a function over each partition's Arrow record batches, so data
crosses to Python in columnar batches, never row by row. The shipped function maps
required order fields to order records with vectorized Arrow compute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docsync.session import ship_package

RECORD_SCHEMA = (
    "client string, createdAt string, customerId int, orderId string, "
    "packetProcessingTime string, partition int, offset bigint"
)

ArrowFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_partitions(df: DataFrame, fn: ArrowFn, schema: str) -> DataFrame:
    """Apply ``fn`` to each partition's record batches; rows keep their input order."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def order_record_batches(processing_time_text: str) -> ArrowFn:
    """The shipped function: required order fields to typed order records, one per row
    in input order. Rows whose customer id is not a strict 32-bit integer are left out."""

    def strict_int32(text: pa.Array) -> pa.Array:
        ok = pc.fill_null(pc.match_substring_regex(text, r"\A[+-]?[0-9]+\z"), False)
        digits = pc.replace_substring_regex(pc.if_else(ok, text, None), r"\A\+", "")
        digits = pc.replace_substring_regex(digits, r"\A(-?)0+([0-9])", r"\1\2")
        short = pc.fill_null(pc.less_equal(pc.utf8_length(digits), 11), False)
        wide = pc.cast(pc.if_else(short, digits, None), pa.int64())
        in_range = pc.and_(pc.greater_equal(wide, -(2**31)), pc.less_equal(wide, 2**31 - 1))
        return pc.cast(pc.if_else(pc.fill_null(in_range, False), wide, None), pa.int32())

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cid = strict_int32(b.column("customer_id"))
            keep = pc.is_valid(cid)
            n = len(b)
            out = pa.record_batch(
                [
                    b.column("client"),
                    b.column("created_at"),
                    cid,
                    b.column("order_id"),
                    pa.array([processing_time_text] * n, pa.string()),
                    b.column("partition"),
                    b.column("offset"),
                ],
                names=[
                    "client", "createdAt", "customerId", "orderId",
                    "packetProcessingTime", "partition", "offset",
                ],
            )
            yield out.filter(keep)

    return fn
