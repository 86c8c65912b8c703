"""Session settings every job relies on, and where jobs may write their own tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the gap arithmetic and the plans depend on. The session time zone must be UTC:
# second differences on zoneless timestamps still go through it, and a daylight-saving
# change would otherwise turn a one-hour gap into two.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # An object that repeats a member name is valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition (say one key holding a third of the events) even when
    # the operator after the join reused its partitioning and now needs a shuffle of its own;
    # without skew the plan keeps its single shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session, including one handed in by a caller."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` by ``keys``, in as many parts as a shuffle has.

    Spark merges parts by their size when compressed. Where each tracker has a row for every day or
    hour, that is a small fraction of the memory that they take, so a few tasks would get them all.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set (to storage every executor sees). Only a local
    session without one gets a fresh temporary folder, which also becomes its checkpoint
    directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="uptrack-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/uptrack/{name}-{uuid.uuid4().hex[:12]}"
