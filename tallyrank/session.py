"""Spark session defaults for the jobs in this package."""

from __future__ import annotations

import gc
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


_FALLBACK_ROOT: str | None = None


def build_session(app_name: str = "tallyrank", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution.

    On a cluster leave ``master`` unset and let spark-submit choose it. The
    shuffle partition count defaults to Spark's own setting; pass a value sized
    so that one shuffle partition fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder when that was set in code).

    Jobs write lineage cuts and scratch tables below it. A local fallback is
    created only when the setting is absent and Spark runs in local mode, as
    in unit tests; on a cluster the setting is required.
    """
    global _FALLBACK_ROOT
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if _FALLBACK_ROOT is None:
        _FALLBACK_ROOT = tempfile.mkdtemp(prefix="tallyrank-ckpt-")
    return _FALLBACK_ROOT


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's reliable checkpoints at ``checkpoint_root``."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used for intermediates that a job reads in several branches (a matrix
    feeding pair statistics and norms, statistics feeding scalers): each
    branch then scans the written result instead of re-running the scan and
    shuffles of the source tables. The write is a reliable checkpoint, so it
    also cuts lineage and survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished shuffles take.

    Spark deletes shuffle files only after the driver's garbage collector has
    met the plans that wrote them, which may be long after the job. Jobs of
    several rounds call this between them, so that only one round's files lie
    on disk at a time.
    """
    gc.collect()  # frames that refer to each other keep their plans too
    spark.sparkContext._jvm.System.gc()
