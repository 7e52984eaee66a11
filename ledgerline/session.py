"""Where jobs write their outputs: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage that every executor sees (HDFS, object store).
    A local session without the setting gets a fresh temporary folder, which is then also
    used as the checkpoint directory, so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "so that job outputs and checkpoints survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """``df`` checkpointed to the shared checkpoint folder, so later plans start from files.

    Used between steps that each read their input several times, where nesting them would
    make the plan grow with every step.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
