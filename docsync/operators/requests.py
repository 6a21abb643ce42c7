"""Requests cut by count and bytes, in order, however long a log partition is.

Where a request ends depends on where the one before ended, so a cut runs from the first document
to the last. It can still be shared out. A block of documents can only be entered with its
first few documents added to an open request, and for each such entry the cuts inside are
fixed. Every block works them out for all entries, and one short pass over the blocks of a
partition then picks the entry that each of them really has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import shared_dir, ship_package


_ENTRY = pa.schema([("part", pa.int32()), ("blk", pa.int32()), ("entry", pa.int32()), ("request", pa.int64())])


def numbered_requests(rows: DataFrame, most: int = 50, most_bytes: int = 10_000_000) -> DataFrame:
    """Request number of each document: ``partition``, ``offset`` and ``request``, from 0.

    ``rows`` have ``partition``, ``offset`` (once in a partition) and ``size`` in bytes. Documents
    fill requests in order of offset; the next request begins where one more would exceed ``most``
    documents or ``most_bytes``. A document over the limit goes alone.
    """
    if most < 1:
        raise ValueError("a request holds at least one document")
    spark = rows.sparkSession
    shared_dir(spark)
    ship_package(spark)
    # Written once, as a second evaluation could draw other bounds between the blocks.
    blocks = (
        rows.select(F.col("partition").alias("part"), "offset", F.col("size").cast("long").alias("size"))
        .repartitionByRange("part", "offset").select(F.spark_partition_id().alias("blk"), "part", "offset", "size").checkpoint()
    )
    keys = ["part", "blk"]
    ways = blocks.groupBy(*keys).applyInPandas(lambda b: _ways(b, most, most_bytes), "part int, blk int, heads array<bigint>, begun array<bigint>, held array<bigint>, bytes array<bigint>")
    entries = ways.repartition("part").sortWithinPartitions(*keys).mapInArrow(lambda b: _entries(b, most, most_bytes), "part int, blk int, entry int, request bigint")
    cut = blocks.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(
        lambda b, e: _cut(b, e, most, most_bytes), "partition int, offset bigint, request bigint"
    )
    return cut


def _next_starts(sizes: np.ndarray, most: int, most_bytes: int) -> np.ndarray:
    """For a request that starts at each place, where the next one starts."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(len(sizes))
    return np.maximum(at + 1, np.minimum(at + most, np.searchsorted(ends, ends[:-1] + most_bytes, side="right") - 1))


def _ways(block: pd.DataFrame, most: int, most_bytes: int) -> pd.DataFrame:
    """For each number of documents that may go to an open request: the requests that begin in
    the block, and documents and bytes of the last one, which stays open."""
    sizes = block.sort_values("offset")["size"].to_numpy()
    after, n = _next_starts(sizes, most, most_bytes), len(sizes)
    begun, last = np.ones(n, np.int64), np.arange(n)
    for i in reversed(range(n)):
        if after[i] < n:
            begun[i], last[i] = begun[after[i]] + 1, last[after[i]]
    entries = min(n, most + 1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    last = last[:entries]
    return pd.DataFrame([{
        "part": block["part"].iloc[0], "blk": block["blk"].iloc[0], "heads": sizes[:most], "begun": begun[:entries], "held": n - last, "bytes": ends[-1] - ends[last],
    }])


def _entries(batches: Iterator[pa.RecordBatch], most: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Follow the open request from block to block of each partition."""
    part, request, held, size = None, -1, 0, 0
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            if r["part"] != part:
                part, request, held, size = r["part"], -1, most, 0
            entry = 0
            for head in r["heads"]:
                if held == most or size + head > most_bytes:
                    break
                entry, held, size = entry + 1, held + 1, size + head
            rows.append({"part": part, "blk": r["blk"], "entry": entry, "request": request})
            if entry < len(r["begun"]):
                request, held, size = request + r["begun"][entry], r["held"][entry], r["bytes"][entry]
        yield pa.RecordBatch.from_pylist(rows, _ENTRY)


def _cut(block: pd.DataFrame, entry: pd.DataFrame, most: int, most_bytes: int) -> pd.DataFrame:
    block = block.sort_values("offset")
    after, start = _next_starts(block["size"].to_numpy(), most, most_bytes), np.zeros(len(block), np.int64)
    at = int(entry["entry"].iloc[0])
    while at < len(block):
        start[at] = 1
        at = after[at]
    return pd.DataFrame({"partition": block["part"], "offset": block["offset"], "request": entry["request"].iloc[0] + np.cumsum(start)})
