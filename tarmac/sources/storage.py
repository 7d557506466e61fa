"""Where jobs write their tables.

Jobs that persist a result (an enriched table, a quarantine, a streaming
checkpoint) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a job never
overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The setting is read from the session. Only a local-mode session without
    one gets a private temporary folder, since on a cluster every executor
    must see the same path.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        if not context.getCheckpointDir():
            # The folder was named in the session only; give it to
            # DataFrame.checkpoint as well.
            context.setCheckpointDir(root)
        return root.rstrip("/")
    master = context.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
        context.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables need a folder "
        "that every executor can reach"
    )


def output_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"
