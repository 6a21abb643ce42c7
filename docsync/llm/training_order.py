"""Token sequences in training order, as shards that can be read on from any slot.

Documents follow each other and are cut into sequences of a fixed length, so that only the last
sequence of a task needs filling. A keyed permutation gives every sequence its
slot in the global order without a sort or a table of the order: a Feistel network permutes
the next power of four, and numbers past the end walk on until they fall inside. Slots are
dealt by range: a shard is one run of slots, and its file holds their tokens at fixed stride.
With ``n`` sequences a shard, the tokens of slot ``s`` start at byte ``s % n * stride`` of the
file of shard ``s // n``, so a reader goes on from any slot with one seek.
"""

from __future__ import annotations

import re
import uuid
from base64 import b64decode
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.llm.graph import free_shuffles
from docsync.llm.words import bounded, mix
from docsync.session import fresh_dir, ship_package

#: Where byte-pair vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
SHARD_SEQUENCES = 4096
#: Passes over the tokens in which shards are written.
PASSES = 4

#: Runs of blanks that are encoded on their own: all of a run at the end of a text, else all but
#: the blank before the next word.
LONG_BLANKS = re.compile(r"((?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{65536,}(?:\Z|(?=[^\S\x1c-\x1f])))")

_COLUMNS = ["slot", "shard", "shard_offset", "n_tokens", "spans", "tokens"]
_SPANS = "n_tokens int, spans array<struct<doc_id: long, doc_start: long, n_tokens: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("doc_start", pa.int64()), ("n_tokens", pa.int32())]))
_INDEX = f"slot long, shard long, shard_offset long, {_SPANS}, stride int"
_ROW = _INDEX.replace("stride int", "tokens binary")


def slot_of(index: np.ndarray, total: int, key: int, rounds: int = 4) -> np.ndarray:
    """Slots of the sequence numbers ``index`` among ``total``: a permutation for each key."""
    half = np.uint64(max(1, -(-(max(1, total) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for r in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + r) % (1 << 40)) * np.uint64(1 << 20 | 1)) & mask)
        return left << half | right

    x = once(np.asarray(index).astype(np.uint64))
    while (beyond := x >= total).any():
        x[beyond] = once(x[beyond])
    return x.astype(np.int64)


def byte_pair_encoder(ranks: bytes) -> tiktoken.Encoding:
    """Encoder of a rank file: one token in base64 and its id a line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={b64decode(t): int(i) for t, i in pairs}, special_tokens={})


def training_order(docs: DataFrame, rank_file: str, length: int = 1024, key: int = 1) -> DataFrame:
    """The sequences of new shards in the session's shared folder, as ``read_from`` gives them."""
    folder = fresh_dir(docs.sparkSession, "shards")
    write_shards(docs, rank_file, folder, length, key)
    return read_from(docs.sparkSession, folder)


def shard_file(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shards(docs: DataFrame, rank_file: str, folder: str, length: int = 1024, key: int = 1, sequences: int = SHARD_SEQUENCES) -> None:
    """Write all sequences to ``folder``, which all executors reach: the shard files of
    ``sequences`` slots each, and the table ``index`` with the documents of each slot.

    A slot holds ``length`` little-endian ids of two bytes (four for a vocabulary over
    65,536). The end token follows each document and fills the last sequence of a task. Null
    and empty texts are one end token. Repeated rows are separate documents. ``rank_file``
    lists the vocabulary; the first free id is the end token. Sequences are numbered as the
    tokenised table, written once to the session's shared folder, holds them. Shards are written
    in passes over that table, so only a part of all tokens is in shuffle files at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        ranks = file.read()
    end = byte_pair_encoder(ranks).n_vocab
    width = 2 if end < 1 << 16 else 4
    shared, table = spark.sparkContext.broadcast(ranks), fresh_dir(spark, "tokens") + "/table"
    docs.select("doc_id", "text").mapInArrow(
        lambda b: _packed(b, byte_pair_encoder(shared.value), end, width, length), f"lane int, number long, {_SPANS}, tokens binary"
    ).write.option("compression", "zstd").parquet(table)
    tokens = spark.read.parquet(table)
    lanes = tokens.groupBy("lane").agg(F.count("*").alias("n"))
    starts = lanes.select("lane", (F.sum("n").over(Window.orderBy("lane")) - F.col("n")).alias("start"))
    total = lanes.agg(F.sum("n")).first()[0] or 0
    numbered = tokens.join(F.broadcast(starts), "lane").withColumn("number", F.col("start") + F.col("number")).select("number", *_COLUMNS[3:])
    shards = max(1, -(-total // sequences))
    of_pass = -(-shards // PASSES)
    each = -(-of_pass // 100_000)
    for first in range(0, shards, of_pass):
        free_shuffles(spark)
        task = F.expr(f"cast((shard - {first}) div {each} as int)")
        ordered = (
            numbered.mapInArrow(partial(_placed, total=total, key=key, stride=width * length, sequences=sequences, shards=(first, first + of_pass)), _ROW)
            .repartitionById(-(-of_pass // each), task).sortWithinPartitions("slot")
        )
        ordered.mapInArrow(lambda b: _written(b, folder, width * length), _INDEX).write.mode("append").parquet(f"{folder}/index")


def encode(encoder: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """Ids of a text, in pieces. Very long runs of blanks are encoded on their own, as the
    encoder's pattern cannot look past them; the ids are those of the text as a whole."""
    for piece in LONG_BLANKS.split(text):
        if piece:
            yield encoder.encode_ordinary(piece)


def _packed(batches: Iterator[pa.RecordBatch], encoder: tiktoken.Encoding, end: int, width: int, length: int) -> Iterator[pa.RecordBatch]:
    """Sequences of one task: its documents one after the other, cut at every ``length`` tokens."""
    lane, number, stride, dtype = TaskContext.get().partitionId(), 0, width * length, f"<u{width}"
    held, spans, last = bytearray(), [], np.array([end], dtype).tobytes()

    def batch_of(rows: list[tuple[bytes, list[dict]]]) -> pa.RecordBatch:
        numbers = np.arange(number, number + len(rows))
        columns = [
            pa.array(np.full(len(rows), lane, np.int32)), pa.array(numbers), pa.array([sum(s["n_tokens"] for s in spans) for _, spans in rows], pa.int32()),
            pa.array([spans for _, spans in rows], _SPAN_TYPE), pa.array([tokens for tokens, _ in rows], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lane", "number", "n_tokens", "spans", "tokens"])

    for batch in bounded(batches):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = b"".join([*(np.array(x, dtype).tobytes() for x in encode(encoder, text or "")), last])
            done = 0
            while done < len(ids):
                piece = ids[done : done + stride - len(held)]
                spans.append({"doc_id": doc_id, "doc_start": done // width, "n_tokens": len(piece) // width})
                held += piece
                done += len(piece)
                if len(held) == stride:
                    rows.append((bytes(held), spans))
                    held, spans = bytearray(), []
        yield batch_of(rows)
        number += len(rows)
    if held:
        yield batch_of([(bytes(held) + last * ((stride - len(held)) // width), spans)])


def _placed(batches: Iterator[pa.RecordBatch], total: int, key: int, stride: int, sequences: int, shards: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The sequences that belong to a range of shards, with their places."""
    for batch in batches:
        slot = slot_of(batch.column("number").to_numpy(), total, key)
        inside = (slot >= shards[0] * sequences) & (slot < shards[1] * sequences)
        slot, batch = slot[inside], batch.filter(pa.array(inside))
        places = [pa.array(slot), pa.array(slot // sequences), pa.array(slot % sequences * stride)]
        yield pa.RecordBatch.from_arrays([*places, *(batch.column(c) for c in _COLUMNS[3:])], _COLUMNS)


def _written(batches: Iterator[pa.RecordBatch], folder: str, stride: int) -> Iterator[pa.RecordBatch]:
    """Write the shards of slots in order. A file gets its name once it is whole, so a task
    that is tried again leaves no part of a shard under that name."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    shard, out, unfinished = None, None, f"{path}/.{uuid.uuid4().hex}"

    def finish():
        if out:
            out.close()
            files.move(unfinished, f"{path}/{shard_file(shard)}")

    for batch in batches:
        for number, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens").to_pylist()):
            if number != shard:
                finish()
                shard, out = number, files.open_output_stream(unfinished)
            out.write(tokens)
        yield batch.drop_columns("tokens").append_column("stride", pa.array(np.full(batch.num_rows, stride, np.int32)))
    finish()


def read_from(spark: SparkSession, folder: str, slot: int = 0) -> DataFrame:
    """The sequences in ``folder`` from ``slot`` on, in training order: how an interrupted run
    resumes. Earlier slots are not read.

    One row for each: ``slot``, ``shard``, ``shard_offset`` (bytes), ``n_tokens`` (without the
    filling), ``spans`` (the documents in it: id, first token within the document, and number
    of tokens) and ``tokens``.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{folder}/index").where(F.col("slot") >= slot)
    return index.orderBy("slot").mapInArrow(lambda b: _read(b, folder), _ROW)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, path = FileSystem.from_uri(folder)
    shard, source = None, None
    for batch in batches:
        tokens = []
        for number, offset, stride in zip(*(batch.column(c).to_pylist() for c in ("shard", "shard_offset", "stride"))):
            if number != shard:
                if source:
                    source.close()
                shard, source = number, files.open_input_file(f"{path}/{shard_file(number)}")
            if source.tell() != offset:
                source.seek(offset)
            tokens.append(source.read(stride))
        yield batch.drop_columns("stride").append_column("tokens", pa.array(tokens, pa.binary()))
    if source:
        source.close()
