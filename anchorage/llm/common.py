"""Helpers shared by the corpus operators: stored intermediates and word patterns."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: space and the control characters tab to return.
SPACES = r"[\x20\x09-\x0D]"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors and the driver share, from ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then gets a new
    temporary folder, which the setting names from then on.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = "file://" + tempfile.mkdtemp(prefix="anchorage-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    The result survives lost executors, has no lineage, and its size is known
    to Spark, which then broadcasts it only when it is small.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def windows_of(words: str, size: int) -> str:
    """SQL for the 64-bit hashes of all runs of ``size`` consecutive elements.

    ``words`` names a column of its own (not an expression: Spark would
    evaluate it again for each element).  Fewer elements give an empty array.
    """
    run = ", ".join(["x", *(f"get({words}, i + {k})" for k in range(1, size))])
    return (f"if(size({words}) < {size}, array(), "
            f"slice(transform({words}, (x, i) -> xxhash64({run})), 1, greatest(size({words}) - {size - 1}, 0)))")
