"""Sampling that brings several token marginals to target shares at once.

Token counts by source, language and topic are raked: iterative proportional fitting scales
the cells until each margin has its target shares of a token budget. No cell gives more tokens
than it has: scarce ones are kept whole, and the others fill the budget. A document is then
kept with the probability that its cell's scaled count asks for.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.session import fresh_dir

#: Most rounds of raking, and the largest change of a rate in a round that ends them.
ROUNDS, SETTLED = 1000, 1e-9
#: Most cells that are raked in the driver's memory; larger tables of cells stay in Spark.
HELD_CELLS = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sample_mix(
    docs: DataFrame, dims: Mapping[str, float | Mapping[str, float]], id_col: str = "doc_id", tokens: Column | None = None, seed: int = 0,
    budget: float | None = None,
) -> DataFrame:
    """The sampled rows of ``docs``, with their ``keep_probability``.

    ``dims`` names the margins. A number ``p`` flattens one: target shares are the present
    shares to the power ``p``, normalised. A mapping gives target weights by value; values
    without a weight keep their tokens' present share. Null is a value of its own. ``budget``
    is the number of tokens to keep, or up to 1 their share of all tokens. Values that have
    fewer tokens than their target are kept whole. Without a budget the targets are met
    exactly, with as many tokens as the scarcest cell allows. A row's fate depends on its id, ``seed`` and the table's counts, so repeated rows share it. Rows
    without tokens are kept. ``tokens`` counts a row's tokens (default: words of ``text``).
    """
    names, free = list(dims), "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    value = {d: F.coalesce(F.col(d).cast("string"), F.lit("\x00null")) for d in names}
    counted = docs.select(*[value[d].alias(f"_d{i}") for i, d in enumerate(names)], (word_count(F.col("text")) if tokens is None else tokens).alias("_tokens"))
    total = counted.groupBy(*[f"_d{i}" for i in range(len(names))]).agg(F.sum("_tokens").alias("_tokens")).persist()
    at = [f"_d{i}" for i in range(len(names))]
    cells, targets = total.withColumnRenamed("_tokens", "n").where("n > 0"), list(dims.values())
    if small := cells.count() <= HELD_CELLS:
        rows = cells.collect()
        keys = [r[:-1] for r in rows]
        share = keep_shares(keys, np.array([r[-1] for r in rows], float), targets, budget)
        rates = docs.sparkSession.createDataFrame([(*k, float(v)) for k, v in zip(keys, share)], ", ".join([*(f"{d} string" for d in at), "_rate double"]))
    else:
        rates = keep_rates(cells, at, targets, budget)
    total.unpersist()
    at, rate = [f"{free}d{i}" for i in range(len(names))], F.col(f"{free}rate")
    rates = rates.withColumnsRenamed({"_rate": f"{free}rate", **{f"_d{i}": d for i, d in enumerate(at)}})
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rated = docs.withColumns({d: value[name] for d, name in zip(at, names)}).join(F.broadcast(rates) if small else rates, at, "left").withColumn(f"{free}rate", F.coalesce(rate, F.lit(1.0)))
    return rated.where(chance < rate).select(*[docs[c] for c in docs.columns if c != "keep_probability"], rate.alias("keep_probability"))


def keep_shares(
    keys: list[tuple], tokens: np.ndarray, targets: list[float | Mapping[str, float]], budget: float | None = None, rounds: int = ROUNDS
) -> np.ndarray:
    """Share of each cell's tokens to keep so that every margin gets its target shares.

    If the margins can't all be met with the cells there are, the last rounds' mix counts.
    """
    if not len(keys):
        return tokens
    total = tokens.sum()
    kept, most = (total, np.inf) if budget is None else (total * budget if budget <= 1 else min(budget, total), 1.0)
    margins = []
    for i, target in enumerate(targets):
        values, at = np.unique([k[i] for k in keys], return_inverse=True)
        held = np.bincount(at, tokens)
        present = held / total
        if isinstance(target, Mapping):
            asked = np.array([target.get(v, np.nan) for v in values], float)
            free = np.isnan(asked)
            asked[~free] *= (1 - present[free].sum()) / max(asked[~free].sum(), 1e-300)
            want = np.where(free, present, asked)
        else:
            want = present**target
        margins.append((at, _goals(want / want.sum(), held * most, kept)))
    rate = np.full(len(tokens), kept / total)
    for _ in range(rounds):
        before = rate
        for at, goal in margins:
            now = np.bincount(at, rate * tokens, len(goal))
            rate = np.minimum(most, rate * np.divide(goal, now, out=np.zeros_like(goal), where=now > 0)[at])
        if np.abs(rate - before).max() < SETTLED:
            break
    return rate / rate.max() if budget is None else rate


def _goals(want: np.ndarray, held: np.ndarray, kept: float) -> np.ndarray:
    """Tokens of each value: its share ``want`` of ``kept``, but at most ``held``. What scarce
    values lack goes to the others."""
    scale, more = 0.0, kept
    while more > scale * (1 + 1e-12):
        scale = more
        whole = want * scale > held
        left = want[~whole].sum()
        more = (kept - held[whole].sum()) / left if left > 0 else scale
    return np.minimum(held, want * scale)


def keep_rates(cells: DataFrame, dims: list[str], targets: list[float | Mapping[str, float]], budget: float | None = None, rounds: int = ROUNDS) -> DataFrame:
    """What ``keep_shares`` gives, as ``_rate`` of each row of ``cells`` (the columns ``dims``
    and the tokens ``n``), for tables of any size, by the same rounds."""
    spark = cells.sparkSession
    folder, written = fresh_dir(spark, "mix"), count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(written)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    total = float(cells.agg(F.sum("n")).first()[0])
    kept = total if budget is None else total * budget if budget <= 1 else min(budget, total)
    bounded = lambda rate: rate if budget is None else F.least(rate, F.lit(1.0))
    goals = []
    for d, target in zip(dims, targets):
        held = cells.groupBy(d).agg(F.sum("n").cast("double").alias("held"))
        present = F.col("held") / total
        if isinstance(target, Mapping):
            weights = spark.createDataFrame([(v, float(w)) for v, w in target.items()], f"{d} string, asked double")
            held = stored(held.join(weights, d, "left"))
            free, asked = held.agg(F.sum(F.when(F.col("asked").isNull(), present)), F.sum("asked")).first()
            want = F.coalesce(F.col("asked") * ((1 - (free or 0.0)) / max(asked or 0.0, 1e-300)), present)
        else:
            want = F.pow(present, F.lit(float(target)))
        held = stored(held.select(d, "held", want.alias("want")))
        held = held.withColumn("want", F.col("want") / held.agg(F.sum("want")).first()[0])
        scale, more = 0.0, kept
        while budget is not None and more > scale * (1 + 1e-12):
            scale = more
            whole = F.col("want") * scale > F.col("held")
            full, left = held.agg(F.sum(F.when(whole, F.col("held"))), F.sum(F.when(~whole, F.col("want")))).first()
            more = (kept - (full or 0.0)) / left if left else scale
        goal = F.col("want") * kept if budget is None else F.least("held", F.col("want") * scale)
        goals.append(stored(held.select(d, goal.alias("goal"))))
    rated = stored(cells.select(*dims, "n", F.lit(kept / total).alias("_rate"), F.lit(0.0).alias("_before")))
    for _ in range(rounds):
        rated = rated.withColumn("_before", F.col("_rate"))
        for d, goal in zip(dims, goals):
            now = rated.groupBy(d).agg(F.sum(F.col("_rate") * F.col("n")).alias("now"))
            factor = now.join(goal, d).select(d, F.when(F.col("now") > 0, F.col("goal") / F.col("now")).otherwise(0.0).alias("factor"))
            rated = stored(rated.join(factor, d).select(*dims, "n", bounded(F.col("_rate") * F.col("factor")).alias("_rate"), "_before"))
        if rated.agg(F.max(F.abs(F.col("_rate") - F.col("_before")))).first()[0] < SETTLED:
            break
    most = 1.0 if budget is not None else rated.agg(F.max("_rate")).first()[0]
    return rated.select(*dims, (F.col("_rate") / most).alias("_rate"))
