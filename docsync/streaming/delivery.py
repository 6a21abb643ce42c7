"""Writers that hand the rows of a stream to external code, each partition of a micro-batch once."""

from __future__ import annotations

import json
import uuid
from typing import Protocol

from pyarrow.fs import FileSystem, FileType


class Delivery(Protocol):
    """External code that takes rows. What it took counts once ``commit`` returns."""

    def begin(self, partition_id: int, epoch_id: int) -> bool:
        """Start a partition of a micro-batch; false if it was committed before."""

    def take(self, rows: list[dict]) -> None: ...

    def commit(self) -> None: ...

    def abort(self) -> None: ...


class DeliveryWriter:
    """A sink for ``DataStreamWriter.foreach`` with open, process and close per partition and
    micro-batch. Rows are handed over in groups of ``batch_size``, the remainder on a clean close.

    A micro-batch that runs again skips the partitions that were committed. This needs the same
    rows in the same partition, as after a grouping by key or from a source that can be repeated.
    """

    def __init__(self, delivery: Delivery, batch_size: int = 50):
        self.delivery, self.batch_size = delivery, batch_size
        self.rows, self.active = [], False

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.rows, self.active = [], self.delivery.begin(partition_id, epoch_id)
        return self.active

    def process(self, row) -> None:
        self.rows.append(row.asDict())
        if len(self.rows) >= self.batch_size:
            self.delivery.take(self.rows)
            self.rows = []

    def close(self, error: Exception | None) -> None:
        rows, active = self.rows, self.active
        self.rows, self.active = [], False
        if active and error is None:
            if rows:
                self.delivery.take(rows)
            self.delivery.commit()
        elif active:
            self.delivery.abort()
        if error is not None:
            raise error


class FolderDelivery:
    """One file of JSON lines per partition and micro-batch, in a folder that all executors reach.

    Rows go to a file with a hidden name, which gets its own name on commit, so readers see whole
    files only, and two attempts at one partition never write to the same file.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def begin(self, partition_id: int, epoch_id: int) -> bool:
        self.files, path = FileSystem.from_uri(self.folder)
        self.target = f"{path}/epoch-{epoch_id}-part-{partition_id}.jsonl"
        if self.files.get_file_info(self.target).type != FileType.NotFound:
            return False
        self.files.create_dir(path, recursive=True)
        self.staged = f"{path}/.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.staged)
        return True

    def take(self, rows: list[dict]) -> None:
        self.out.write("".join(json.dumps(r, default=str) + "\n" for r in rows).encode())

    def commit(self) -> None:
        self.out.close()
        self.files.move(self.staged, self.target)

    def abort(self) -> None:
        self.out.close()
        self.files.delete_file(self.staged)
