"""Corpus preparation in stages, each of which reads what the one before has kept.

``run`` applies them to the ``documents`` table of a folder. Stages take the session, the
documents so far and the folder with the other tables (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.decontaminate import benchmark_leaks
from docsync.llm.hilbert_shards import curve_shards
from docsync.llm.jaccard_join import similar_groups
from docsync.llm.mixing import sample_mix
from docsync.llm.quality import fit_quality, with_quality
from docsync.llm.queries import FLATTENED, KEPT_TOKENS, LEAST_QUALITY, benchmark_items, text_form
from docsync.session import fresh_dir, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return with_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies, and all that have none."""
    groups = similar_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark_items(spark.read.parquet(table_path(sf_dir, "benchmark"))))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flatter shares of sources, languages and topics."""
    return sample_mix(docs.withColumn("topic", text_form(F.col("text"))), FLATTENED, budget=KEPT_TOKENS).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return curve_shards(docs, ["lang", "source", "n_chars"], "doc_id")


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each_group),
    ("benchmark items", clean_of_benchmarks),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each written to the session's shared folder and read by the next."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
