"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job on this library benefits from. The caller owns the session, so
# the library never changes them itself; ``recommended_conf`` lets a launcher
# apply them.
RECOMMENDED_CONF = {
    # Adaptive execution re-plans at stage boundaries from measured sizes:
    # it coalesces small shuffle partitions, splits skewed ones and turns a
    # join into a broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Wall-clock timestamps are read as TIMESTAMP_NTZ; a fixed zone keeps
    # date arithmetic on TIMESTAMP columns reproducible.
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf() -> dict[str, str]:
    """A copy of the recommended session settings."""
    return dict(RECOMMENDED_CONF)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it, never to a
    machine-local temporary folder. Where it is unset, a folder in the SQL
    warehouse serves, which driver and executors share as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cleanlens/{purpose}-{uuid.uuid4().hex[:12]}"
