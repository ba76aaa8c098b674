"""Where jobs store their tables.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir`` (visible to every executor, so it survives the loss
of any one of them).  Only a local session without that setting gets a
private folder, created here; a cluster session without it is an error,
since a machine-local folder would not be visible to other nodes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first for a local session."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder visible to all executors"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """A fresh storage root for one run of a job, under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"
