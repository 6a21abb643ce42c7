"""Tables on shared storage that streams keep current, the latest row per key.

Every micro-batch adds one folder. As soon as several folders of about one size have come
together, they are merged into one, so their number grows only with the logarithm of the number of
batches, and each row is rewritten as rarely. A small list names the folders that make up the
table. It is replaced in one step, so readers always see a whole table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docsync.operators.upsert import latest_by_key
from docsync.session import read_file, remove_files, write_file

LIST = "table.json"


class LatestTable:
    """The latest whole row per ``keys`` by ``order``, in the folder ``path``.

    One writer at a time may add to it. ``merge_at`` folders of one size are merged into one.
    Merged folders that this object has written are removed ``merge_at`` batches later, when no
    reader should need them any more.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], merge_at: int = 8):
        if merge_at < 2:
            raise ValueError("merge_at must be at least 2")
        self.spark, self.path, self.keys, self.order, self.merge_at = spark, path.rstrip("/"), list(keys), list(order), merge_at
        self._written: set[str] = set()
        self._left: list[list[str]] = []

    def _state(self) -> dict:
        content = read_file(self.spark, f"{self.path}/{LIST}")
        return json.loads(content) if content else {"batches": {}, "folders": []}

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        latest_by_key(rows, self.keys, self.order, carry_order=True).write.parquet(f"{self.path}/{name}")
        self._written.add(name)
        return name

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{name}" for name in folders])

    def add(self, rows: DataFrame, batch_id: int, writer: str) -> None:
        """Add a micro-batch. ``writer`` names the query, by its checkpoint for example; a batch
        that the table has from it already is skipped, so a replay changes nothing."""
        state = self._state()
        if batch_id <= state["batches"].get(writer, -1):
            return
        folders, merged = [*state["folders"], [self._write(rows), 0]], []
        level = 0
        while len(same := [name for name, size in folders if size == level]) >= self.merge_at:
            folders = [f for f in folders if f[1] != level] + [[self._write(self._read(same)), level + 1]]
            merged += same
            level += 1
        state = {"batches": state["batches"] | {writer: batch_id}, "folders": folders}
        write_file(self.spark, f"{self.path}/{LIST}", json.dumps(state).encode())
        self._left.append([name for name in merged if name in self._written])
        if len(self._left) > self.merge_at:
            remove_files(self.spark, [f"{self.path}/{name}" for name in self._left.pop(0)])

    def folders(self) -> list[str]:
        """Names of the folders that make up the table."""
        return [name for name, _ in self._state()["folders"]]

    def read(self) -> DataFrame:
        """The latest row per key, with all columns that were written."""
        folders = self.folders()
        if not folders:
            raise ValueError(f"no batch was added to {self.path} yet")
        return latest_by_key(self._read(folders), self.keys, self.order, carry_order=True)
