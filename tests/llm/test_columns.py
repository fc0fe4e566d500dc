"""Shared helpers of the text operators."""

from __future__ import annotations

import subprocess
import sys

# Runs in a session of its own, whose only shuffle files are the ones looked for.
SCRIPT = """
import pathlib, sys, time
from pyspark.sql import SparkSession
from zonecast.llm.columns import pinned
work = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.local.dir", work + "/local")
    .config("spark.checkpoint.dir", work + "/checkpoints")
    .getOrCreate()
)
setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
before = spark.conf.get(setting)
counts = pinned(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
files = lambda: len(list(pathlib.Path(work).rglob("shuffle_*.data")))
# They are removed in the background.
until = time.time() + 20
while files() and time.time() < until:
    time.sleep(0.1)
print("left", files(), "rows", counts.count(), "restored", spark.conf.get(setting) == before)
spark.stop()
"""


def test_a_pinned_result_leaves_no_shuffle_files(scratch):
    run = subprocess.run([sys.executable, "-c", SCRIPT, scratch], capture_output=True, text=True, timeout=120, check=True)
    assert "left 0 rows 7 restored True" in run.stdout
