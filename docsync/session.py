"""Session helpers: the shared work folder and the table layout of a data folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, read from the session.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach. Only
    when the session has none (a local run) is a fresh local folder created, once a session.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="docsync-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per run of a job."""
    path = f"{shared_dir(spark)}/docsync/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver to wherever Spark can write, all of it or nothing:
    it gets its name once it is complete, and replaces a file of that name."""
    fs, part = _file_system(spark, f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(part, True)
    out.write(bytearray(content))
    out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = gateway.new_array(kind, 1)
    replace[0] = kind.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(part, jvm.org.apache.hadoop.fs.Path(path), replace)


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, from wherever Spark can read; null if there is none."""
    fs, source = _file_system(spark, path)
    if not fs.exists(source):
        return None
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove files and folders that the caller wrote in this run."""
    for path in paths:
        fs, target = _file_system(spark, path)
        fs.delete(target, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Functions that run in Python on executors (per-partition Arrow or pandas functions,
    bulk senders, foreach writers) are pickled by reference to this package, and an
    executor may not have it installed. The package is zipped once per session into
    the shared folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_docsync_shipped", None):
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{fresh_dir(spark, 'pyfiles')}/docsync.zip"
    write_file(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    sc._docsync_shipped = archive
