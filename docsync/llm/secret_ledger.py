"""Secret scan that reads each distinct content once per set of rules.

Every version of every text has a content address. A ledger keeps which address was scanned
with which rules, and the spans found. A run scans only addresses that are new to the ledger
and joins the findings back to all rows that hold the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.session import shared_dir

#: Kind, pattern, group that must have the least length, least length. Matches are the
#: leftmost ones that don't overlap, within a kind.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Names the rules above in ledgers; change it with them.
RULES_VERSION = "1"

_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"


def content_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(text: Column) -> Column:
    """All secrets in a text, by start and then by kind in the order of ``RULES``. Start and
    end (exclusive) count code points."""
    return F.array_sort(F.concat(*[_spans(text, i, *rule) for i, rule in enumerate(RULES)]))


def _spans(text: Column, kind_no: int, kind: str, pattern: str, group: int, least: int) -> Column:
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(match))
    nothing = F.expr(f"cast(array() as {_SPANS})")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.length(x["between"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))
        long_enough = F.length(F.regexp_extract(x["match"], pattern, group)) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    found = F.aggregate(F.arrays_zip(between.alias("between"), match.alias("match")), start, add, lambda x: x["spans"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows (``blob``, ``rules``, ``spans``) for the contents of ``versions``
    (``id``, ``text``) that ``ledger`` lacks with the present rules.

    Append them to the ledger to skip these contents next time. Each content is read from
    the row with its least id; copies are not scanned.
    """
    shared_dir(versions.sparkSession)
    blobs = versions.select("id", "text", content_address(F.col("text")).alias("blob"))
    unseen = blobs.groupBy("blob").agg(F.min("id").alias("id"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules") == RULES_VERSION), "blob", "left_anti")
    spans = find_spans(F.coalesce("text", F.lit("")))
    scanned = blobs.join(unseen, ["id", "blob"], "left_semi").select("blob", F.lit(RULES_VERSION).alias("rules"), spans.alias("spans"))
    return scanned.dropDuplicates(["blob"]).checkpoint()


def findings(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each row's ``id`` and ``spans``, empty where the ledger has none for its content."""
    known = ledger.where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0)).select("blob", "spans")
    return (
        versions.select("id", content_address(F.col("text")).alias("blob"))
        .join(known, "blob", "left")
        .select("id", F.coalesce("spans", F.expr(f"cast(array() as {_SPANS})")).alias("spans"))
    )
