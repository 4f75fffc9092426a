"""Shared folders for written tables and lineage cuts.

Jobs that must materialise data (partitioned writes, catalog tables, stream
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``: a location every executor can reach.  The setting is
read from the session.  Only a session with a local master (one machine, so
its disk is the shared disk) gets a fresh folder of its own when the setting
is missing; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        # named in the session after the context started: register it
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="lakesmith-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/lakesmith/{label}-{uuid.uuid4().hex[:12]}"
