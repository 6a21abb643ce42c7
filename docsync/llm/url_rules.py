"""URL filter rules, matched by hashed host-suffix and path-prefix expressions.

A rule is a host and a path, such as ``example.org/news/``. It fits URLs on its host and
on all its subdomains whose path starts with the rule's path. Every URL is expanded into
the expressions that could name a rule; those meet the rules in an equi-join on the first
four bytes of a digest, and the full digest confirms each meeting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. The longest
    fitting rule wins, then the one with the longer host, then ``block``. Pages that no rule
    fits have a null ``rule`` and the ``default`` verdict. Only the lengths of rule paths
    that occur are tried as prefixes, so the expansion stays small for long paths. Repeated
    rows are judged once for each distinct (id, url) and come back as often as they went in.
    """
    parsed = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = rules.select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        _digest(F.lower("host"), F.col("path")).alias("rule_digest"),
    ).dropna().distinct().withColumn("short", F.substring("rule_digest", 1, 8))
    lengths = sorted(r[0] for r in listed.select(F.length("rule_path")).distinct().limit(1 + MAX_PATH_LENGTHS).collect())
    if len(lengths) > MAX_PATH_LENGTHS:
        raise ValueError(f"rule paths have over {MAX_PATH_LENGTHS} different lengths")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]), lambda p: p.isNotNull())
    places = parsed.where("host <> ''").select("host", "path").distinct()
    asked = (
        places.withColumn("suffix", F.explode(suffixes)).withColumn("head", F.explode(heads))
        .withColumn("digest", _digest(F.col("suffix"), F.col("head")))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("long"), F.length("rule_host").alias("host_long"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
    )
    won = asked.join(listed, "short").where("digest = rule_digest").groupBy("host", "path").agg(F.max(rank).alias("won"))
    return parsed.join(won, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict")
    )


#: Most different lengths of rule paths; each adds one expression per host suffix.
MAX_PATH_LENGTHS = 2000


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)
