"""Session helpers: durable scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is used as
    is. Only a local-mode session without the setting gets a fresh folder of
    its own, because a machine-local folder is useless to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geowrangle-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/geowrangle/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one expensive intermediate feeds several outputs, so that a lost
    executor costs a re-read of the checkpoint rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
