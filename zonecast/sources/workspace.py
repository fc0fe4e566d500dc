"""The shared work folder for checkpoints, stored models and job outputs.

Jobs that write (model tables, cleaned trips, stream checkpoints and sinks)
write under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. A machine-local temporary folder is only used when
that setting is absent *and* Spark runs in local mode, where driver and
executors share one file system.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Base folder for everything the library writes; also sets the checkpoint dir."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir() is not None:
        base = sc.getCheckpointDir()
    if not base:
        key = sc.applicationId
        base = _LOCAL_ROOTS.get(key)
        if base is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            base = tempfile.mkdtemp(prefix="zonecast-")
            _LOCAL_ROOTS[key] = base
    base = base.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base}/lineage")
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, e.g. ``work_path(spark, "models", key)``."""
    return "/".join([shared_root(spark), "zonecast", *parts])


def fingerprint(*items: object) -> str:
    """Short stable key for an input path plus parameters."""
    h = hashlib.sha256("\x1f".join(repr(i) for i in items).encode()).hexdigest()
    return h[:16]


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
