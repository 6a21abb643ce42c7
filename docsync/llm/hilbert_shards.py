"""Shards of near rows along a Hilbert curve, so files can be skipped on several columns.

Metadata columns are cut into ranges of about equal row counts. A Hilbert curve through the
grid of these ranges orders the rows, and equal runs of that order become shards. Each shard
then covers a small box in every column, and Parquet's minima and maxima rule it out for
most filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def curve_shards(df: DataFrame, dims: Sequence[str], id_col: str, shards: int = 16, bits: int = 4) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1; sizes differ by one row at most) and
    ``slot`` (place in the shard, from 0 without gaps).

    ``dims`` are number, date, time or string columns; each is cut into up to ``2**bits``
    ranges. Nulls count as lowest. Rows of one grid cell follow in a hashed order of ``id_col``;
    equal rows take places of their own. Existing columns ``shard`` and ``slot`` are replaced.
    """
    # Columns get names that can't clash with those made here.
    given = {c: f"c{i}" for i, c in enumerate(df.columns)}
    df, dims, id_col = df.toDF(*given.values()), [given[d] for d in dims], given[id_col]
    measures = {d: _measure(df, d) for d in dims}
    steps = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(F.count(F.lit(1)), *[F.percentile_approx(m, steps, 10_000) for m in measures.values()]).first()
    total, places = found[0], []
    for m, cuts in zip(measures.values(), found[1:]):
        over = [F.when(m > c, 1).otherwise(0) for c in sorted(set(cuts or []))]
        places.append(sum(over, F.lit(0)))
    # A cell can hold most rows, so its rows are numbered in parts that keep their size.
    parts = 64 + total // 1_000_000
    cell = sum((F.shiftleft(p.cast("long"), i * bits) for i, p in enumerate(places)), F.lit(0).cast("long"))
    at = df.withColumn("_cell", cell).withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
    sizes = at.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    corners = [F.shiftright("_cell", i * bits).bitwiseAND(2**bits - 1) for i in range(len(places))]
    cells = sizes.groupBy("_cell").agg(F.sum("_n").alias("_all")).withColumn("_curve", hilbert_index(corners, bits)).select(
        "_cell", F.coalesce(F.sum("_all").over(before(Window.orderBy("_curve"))), F.lit(0)).alias("_start")
    )
    starts = sizes.join(cells, "_cell").select(
        "_cell", "_part",
        (F.col("_start") + F.coalesce(F.sum("_n").over(before(Window.partitionBy("_cell").orderBy("_part"))), F.lit(0))).alias("_start"),
    )
    place = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy(id_col))
    ranked = at.withColumn("_place", place).join(starts, ["_cell", "_part"]).withColumn("_rank", F.col("_start") + F.col("_place") - 1)
    return (
        ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div {max(1, total)} as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*[F.col(new).alias(c) for c, new in given.items() if c not in ("shard", "slot")], "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard in slot order to a folder of its own, ``shard=N``."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def hilbert_index(places: Sequence[Column], bits: int) -> Column:
    """Place along a Hilbert curve of a grid cell with ``2**bits`` steps a side.

    One step per bit level looks up the next turn of the curve and the corner it visits.
    """
    n = len(places)
    levels = F.array(*[sum((F.shiftleft(F.shiftright(p.cast("long"), b).bitwiseAND(1), j) for j, p in enumerate(places)), F.lit(0).cast("long")) for b in reversed(range(bits))])
    turns, states = F.array(*map(F.lit, _turns(n))), n << n

    def step(at: Column, corner: Column) -> Column:
        turn = F.element_at(turns, (at % states * (1 << n) + corner + 1).cast("int"))
        return (F.floor(at / states) * (1 << n) + turn % (1 << n)) * states + F.floor(turn / (1 << n))

    return F.floor(F.aggregate(levels, F.lit(0).cast("long"), lambda at, corner: step(at, corner).cast("long")) / states)


def _turns(n: int) -> list[int]:
    """For each state (entry corner and direction) and corner: next state and visit number."""
    full = (1 << n) - 1
    left = lambda x, k: (x << k % n | x >> (n - k % n)) & full
    gray = lambda x: x ^ x >> 1
    rank = {gray(x): x for x in range(1 << n)}
    ones = lambda x: (~x & x + 1).bit_length() - 1
    out = []
    for state in range(n << n):
        entry, way = state % (1 << n), state >> n
        for corner in range(1 << n):
            w = rank[left(corner ^ entry, n - (way + 1) % n)]
            start = gray(2 * ((w - 1) // 2)) if w else 0
            turn = (ones(w) if w % 2 else ones(w - 1)) % n if w else 0
            out.append((entry ^ left(start, way + 1) | (way + turn + 1) % n << n) << n | w)
    return out


def _measure(df: DataFrame, name: str) -> Column:
    """A number that orders the column's values; for strings, of the bytes after the start
    that all values share."""
    kind = df.schema[name].dataType
    if not isinstance(kind, StringType):
        return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))
    low, high = df.agg(F.min(name), F.max(name)).first()
    a, b = (low or "").encode(), (high or "").encode()
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    head = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), same + 1, 6)), 12, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(-1.0))
