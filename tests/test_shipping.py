"""Python functions that run on executors work when the package is not on their path."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
from docsync.sinks.jobs import partition_mapped_records
n = partition_mapped_records(spark, {data!r}, clock="2024-01-01T00:00:00Z").count()
print("ROWS", n)
"""


def test_executor_functions_run_outside_the_repository(data_root):
    cwd = tempfile.mkdtemp(prefix="docsync-elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    env["PYSPARK_PYTHON"] = sys.executable
    code = SCRIPT.format(root=ROOT, data=f"{data_root}/sf0.001")
    out = subprocess.run([sys.executable, "-c", code], cwd=cwd, env=env, capture_output=True, text=True, timeout=600)
    assert "ROWS" in out.stdout, out.stderr[-3000:]
    assert int(out.stdout.split("ROWS")[1].split()[0]) > 0
