"""Where a job may write scratch and output data.

Jobs write only beneath the shared folder the session names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), which a
cluster points at storage every executor can reach.  A local session with
neither set gets a fresh temporary folder; a cluster session without one is
refused rather than scattering files over machine-local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local runs if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starloom-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder beneath the shared root for one run of a job."""
    return f"{shared_root(spark)}/starloom/{purpose}/{uuid.uuid4().hex}"
