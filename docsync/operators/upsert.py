"""Keyed upsert: the latest whole row per key.

An index write replaces the whole document stored under an id, so the current state of a
key is the single row that wins by the ordering columns: never a merge of the latest
non-null value per column. ``max_by`` over a struct of the row is a partial aggregate, so
a hot key is reduced on the map side before any shuffle and one row per key and task
crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry_order: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns from it."""
    keys = list(keys)
    order = list(order)
    values = [c for c in df.columns if c not in keys]
    won = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias(
            "__row"
        )
    )
    out = won.select(*keys, *[F.col("__row")[c].alias(c) for c in values])
    if not carry_order:
        out = out.drop(*[c for c in order if c not in keys])
    return out.select(*[c for c in df.columns if c in out.columns])
