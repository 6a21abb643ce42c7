"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.conversation_trie import digest_of_endings, prefix_tree
from docsync.llm.decontaminate import benchmark_leaks
from docsync.llm.embedding_join import near_vectors
from docsync.llm.hilbert_shards import curve_shards
from docsync.llm.jaccard_join import similar_groups
from docsync.llm.kd_search import best_matches
from docsync.llm.merkle_manifest import audit
from docsync.llm.mixing import sample_mix
from docsync.llm.quality import fit_quality, held_out, score_quality
from docsync.llm.secret_ledger import RULES, findings, scan_unseen
from docsync.llm.substring_dedup import drop_repeated_passages
from docsync.llm.training_order import training_order
from docsync.llm.url_rules import judge_urls
from docsync.session import table_path

#: Host, path and verdict of the site rules that pages are judged by.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the site rules on every page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(sf_dir, "pages")), rules)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return similar_groups(spark.read.parquet(table_path(sf_dir, "documents")), 3, (90, 100))


def words_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of fifty words that an earlier one holds."""
    return drop_repeated_passages(spark.read.parquet(table_path(sf_dir, "documents")), 50, with_text=False)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of all documents, near in language, source and length."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return curve_shards(rows, ["lang", "source", "n_chars"], "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links between embeddings of one label, and the one to keep of each linked group."""
    return near_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")), 0.93)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select(F.col("doc_id").alias("id"), "text")
    found = findings(docs, scan_unseen(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("id").alias("doc_id"), *[count(kind) for kind, *_ in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark texts as question and answer: the last quarter of an item's words answers it."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    answer = F.floor(F.size(words) / 4).cast("int")
    join = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    return benchmark.select("item_id", join(F.lit(1), F.size(words) - answer).alias("question"), join(F.size(words) - answer + 1, answer).alias("answer"))


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    items = benchmark_items(spark.read.parquet(table_path(sf_dir, "benchmark")))
    return benchmark_leaks(spark.read.parquet(table_path(sf_dir, "documents")), items)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences in training order. The folder ``TOKENIZER_DIR`` holds
    the vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return training_order(spark.read.parquet(table_path(sf_dir, "documents")), vocabulary)


#: Powers that flatten the token shares of sources, languages and topics.
FLATTENED = {"source": 0.8, "lang": 0.9, "topic": 0.9}
#: Share of all tokens that the mix keeps.
KEPT_TOKENS = 0.6


def text_form(text: Column) -> Column:
    """Form of a text, which stands in for a topic where a table has none."""
    size = F.length(text)
    return (
        F.when(text.isNull() | (size < 500), "note").when(F.contains(text, F.lit(" | ")), "table")
        .when(size < 5000, "article").otherwise("long read")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sample of the documents with flatter token shares of sources, languages and topics."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "source", "lang", text_form(F.col("text")).alias("topic"), "text")
    return sample_mix(docs, FLATTENED, budget=KEPT_TOKENS).drop("text")


def audited_documents(documents: DataFrame, found: dict[str, str] | None = None) -> DataFrame:
    """Documents checked against their manifest: a tree per language under one root. ``found``
    names the column with the present value of a field."""
    checked = audit(documents, ["doc_id", "source", "lang", "n_chars", "text"], found=found)
    return checked.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix tree of all conversations, with what sharing each prefix saves."""
    nodes, ends = prefix_tree(turns, conversations)
    return nodes.join(digest_of_endings(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth embedding among all others."""
    return best_matches(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 20 == 0)
