"""Session settings and shared-folder helpers.

The library never creates its own SparkSession: callers bring one. This
module holds the settings a production session should carry and the rules
for where intermediate data may be written.

Intermediate data (materialised key ranges, stream checkpoints, scratch
tables) always goes under the checkpoint folder the session names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage
that every executor and the driver can reach, so work survives lost
executors. The library never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

# Settings that keep the plans of this library efficient at scale. Adaptive
# execution re-plans joins from measured sizes (broadcast only when the
# runtime size is small, sort-merge otherwise), splits skewed join partitions
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


class CheckpointDirMissing(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed.

    The folder comes from ``SparkContext.getCheckpointDir()`` or, failing
    that, from the ``spark.checkpoint.dir`` setting of the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a folder on shared storage "
            "(HDFS, S3, ...) before building warehouse keys or streams"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's data."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_work_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A folder as from ``new_work_dir``, for a with block only: it is removed at the end."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lasting_dir(spark: SparkSession, label: str, source_dir: str) -> str:
    """The folder that keeps what job ``label`` makes from ``source_dir``.

    It is the same in every session, so a later run replaces earlier tables
    and a stream resumes. It lies under the setting ``starforge.target.dir``
    or, if that is unset, under Spark's warehouse folder.
    """
    root = spark.conf.get("starforge.target.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starforge"
    return f"{root.rstrip('/')}/{label}-{sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}"
