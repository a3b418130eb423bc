"""Session helpers: shared storage locations and sensible defaults.

Jobs never write to a machine-local temporary folder.  Checkpoints and run
outputs go below the folder the cluster names in ``spark.checkpoint.dir``; when
that is unset (a developer session), the catalog's warehouse folder is used,
which is the other location every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and run outputs."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = root.rstrip("/") + "/_rookery"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keeps a directory already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = shared_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def run_tag() -> str:
    """Short unique suffix for catalog names created by one run."""
    return uuid.uuid4().hex[:10]


def recommended_conf(cores: int) -> dict[str, str]:
    """Session settings these jobs are tuned for; apply them when building a session.

    Adaptive execution re-plans at run time: it coalesces small shuffle
    partitions, splits skewed join partitions, and turns a join into a
    broadcast once a side proves small.  Shuffle partitions start at a few per
    core and adapt from there; file splits stay at 128 MB.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(8, cores * 2)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def builder_with(builder, cores: int):
    """A ``SparkSession.Builder`` with :func:`recommended_conf` applied."""
    for key, value in recommended_conf(cores).items():
        builder = builder.config(key, value)
    return builder
