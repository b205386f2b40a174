"""Session helpers: building a session and cutting lineage reliably.

Long plans (the feature table reads the anchor table some thirty times) are cut
by writing the intermediate result to the shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``.  Only when no folder is configured do
we fall back to a memory-and-disk persist, which Spark can still recompute from
lineage when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and coalesces partitions from runtime statistics and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Batch jobs need no Python call-site capture per column expression; it
    # dominates driver time when plans have hundreds of expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "anchorage",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages reuse it instead of recomputing it.

    Writes Parquet to the session's checkpoint folder and reads it back.  Unlike a checkpoint, the
    files tell Spark the table's true size, so that a small one is broadcast and large tables that
    meet it are not shuffled.  Without a checkpoint folder, persists to memory and disk.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder.rstrip('/')}/materialised-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
