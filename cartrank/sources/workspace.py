"""Where jobs write their layers.

Layers go under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own (and the
setting is then filled in), so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cartrank-")
        try:
            spark.conf.set(CHECKPOINT_KEY, root)
        except Exception:
            # Some sessions refuse to change core settings at run time; the folder
            # is still registered with the context below.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique per call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def share_package(spark: SparkSession) -> None:
    """Python workers started from here on also look for this package where the caller found it,
    so nothing needs installing where that folder is reachable."""
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    here = str(Path(__file__).resolve().parents[2])
    if here not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [here, *known]))
