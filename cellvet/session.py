"""Session helpers: shared folders for checkpoints and settings that suit cell audits."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on a cluster. AQE coalesces the many small shuffle partitions
# left by the per-row reduction and splits skewed ones (a placeholder row can hold a large share
# of all cells); the rest keeps timestamps in UTC, as cell versions are epoch milliseconds.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # scan splits and post-shuffle partitions of a few hundred MB keep task counts sane at
    # 100 TB (about 400k scan tasks) while each sort-based partial aggregate fits in memory
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # live audits keep one state entry per row key: keep that state off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # retry copies of one saved result collapse in each task before they are shuffled
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that cut lineage, keep streaming state or write intermediate tables put them here, so
    that they survive the loss of an executor. Raises when a cluster names no such folder; a local
    session, whose tasks all run on this machine, gets a new temporary one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="cellvet-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/cellvet/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint dir at ``spark.checkpoint.dir`` if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
