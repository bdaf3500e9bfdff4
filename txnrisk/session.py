"""Session settings the jobs rely on.

The library never creates a session; callers own it. These helpers read the
settings a job depends on (UTC clock, shared checkpoint folder) and suggest
configuration for large runs.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins and coalesces or
# splits skewed shuffle partitions at run time, so no partition count is fixed.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    # Rebalanced outputs (copy numbering, partitioned table writes) split hot partitions.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Checkpoints cut long plans; let Spark delete them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Start with about ``target_bytes`` per partition; adaptive execution then
    coalesces small partitions and splits skewed ones at run time. For
    100 TB this gives about 400,000 partitions before coalescing.
    """
    return max(minimum, -(-int(input_bytes) // target_bytes))


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: hour, weekday and day features are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate layers and checkpoints go there, never to a machine-local
    folder, so they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example on the cluster's distributed file system)"
            )
        # A single-machine session has no shared storage to name; its own
        # scratch folder is the only place every task can reach.
        path = tempfile.mkdtemp(prefix="txnrisk-")
        spark.sparkContext.setCheckpointDir(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def work_root(spark: SparkSession, source_folder: str, job: str = "") -> str:
    """A per-input work folder under the shared folder.

    The folder name is a digest of the input location so runs over different
    inputs never overwrite each other's layers, and reruns over the same input
    replace them.
    """
    digest = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    root = f"{shared_dir(spark)}/txnrisk/{digest}"
    return f"{root}/{job}" if job else root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
