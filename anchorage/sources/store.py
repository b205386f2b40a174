"""Stored stage results: replace a table in full, read it back, check completion.

Each write goes to a new version folder inside the table's folder.  A version counts once
Spark's committer has put its ``_SUCCESS`` marker there, in one step after all
tasks; readers take the newest such version.  So a table can be replaced while it is
being read or written by others, and earlier results stay readable.  A version's name
ends in the run id it was written for, which therefore cannot be mixed up with that of other data.
Old versions stay until someone deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from anchorage.sources.parts import PartTable


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


class TableStore:
    """Parquet tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_warehouse(cls, spark: SparkSession, database: str) -> "TableStore":
        """A store in the session's warehouse folder, under ``database``."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{warehouse.rstrip('/')}/{database}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None, run_id: str = "") -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return the stored rows."""
        path = f"{self.path(table)}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{run_id}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def version(self, table: str, run_id: str | None = None) -> str | None:
        """The folder of the newest complete version, of those written for ``run_id`` if given."""
        fs, folder = _hadoop_path(self.spark, self.path(table))
        if not fs.exists(folder):
            return None
        names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
        for name in names:
            if name.startswith("v-") and (run_id is None or name.split("-", 3)[3] == run_id):
                path = f"{self.path(table)}/{name}"
                if path_exists(self.spark, f"{path}/_SUCCESS"):
                    return path
        return None

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """The newest version, or the current parts where a stream keeps the table up to date."""
        version = self.version(table, run_id)
        return self.spark.read.parquet(version) if version else self.parts(table).read()

    def parts(self, table: str) -> PartTable:
        """The table as one whose parts can be replaced."""
        return PartTable(self.spark, self.path(table))

    def is_complete(self, table: str, run_id: str | None = None) -> bool:
        return self.version(table, run_id) is not None
