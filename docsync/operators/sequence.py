"""Skew-safe ordered sequencing within keys: positions, previous values, running maxima.

A window partitioned by a key sends every row of that key to one task; with a key that
holds a third of all rows (a busy log partition, a hot customer) that task decides the
run time and can exhaust its executor. Here the rows are range-partitioned on the key
and the ordering columns instead, so the range partitioner splits a hot key into
contiguous blocks of similar size. Each row gets its position within its block from a
window over (key, block), which is balanced, and a per-(key, block) summary, one row per
block, carries counts, last values and maxima from earlier blocks of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import shared_dir

BLOCK = "__blk"


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    seq: str = "seq",
    previous: Sequence[str] = (),
    prior_max: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add ``seq`` (1, 2, ... in ``order`` within ``keys``) and, per column ``c``,
    ``previous_<c>`` (its value on the row before, null on the first) for ``previous``
    and ``prior_max_<c>`` (its greatest value on all earlier rows) for ``prior_max``.

    ``order`` must be a total order within each key (deduplicate first).
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the input, and its order after a shuffle is
    # not fixed, so every evaluation could draw other bounds. The block-tagged rows are
    # therefore written once to the shared checkpoint folder; both branches below, and
    # any retried task, read the same blocks.
    shared_dir(spark)
    ranged = (
        df.repartitionByRange(n, *keys, *order)
        .withColumn(BLOCK, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    local_w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    before_w = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__lpos", F.row_number().over(local_w))
    for c in previous:
        local = local.withColumn(f"__lprev_{c}", F.lag(c, 1).over(local_w))
    for c in prior_max:
        local = local.withColumn(f"__lmax_{c}", F.max(c).over(before_w))

    order_struct = F.struct(*[F.col(c) for c in order])
    summary = ranged.groupBy(*keys, BLOCK).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.max_by(F.col(c), order_struct).alias(f"__last_{c}") for c in previous],
        *[F.max(c).alias(f"__bmax_{c}") for c in prior_max],
    )
    chain = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = chain.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        BLOCK,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
        *[F.lag(f"__last_{c}", 1).over(chain).alias(f"__cprev_{c}") for c in previous],
        *[F.max(f"__bmax_{c}").over(earlier).alias(f"__cmax_{c}") for c in prior_max],
    )

    carry = carry.withColumnsRenamed({k: f"__key_{k}" for k in [*keys, BLOCK]})
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in [*keys, BLOCK]]
    joined = local.join(carry, same, "inner")
    out = joined.withColumn(seq, (F.col("__before") + F.col("__lpos")).cast("long"))
    for c in previous:
        out = out.withColumn(
            f"previous_{c}",
            F.when(F.col("__lpos") == 1, F.col(f"__cprev_{c}")).otherwise(F.col(f"__lprev_{c}")),
        )
    for c in prior_max:
        out = out.withColumn(
            f"prior_max_{c}", F.greatest(F.col(f"__lmax_{c}"), F.col(f"__cmax_{c}"))
        )
    extra = [seq, *[f"previous_{c}" for c in previous], *[f"prior_max_{c}" for c in prior_max]]
    return out.select(*df.columns, *extra)
