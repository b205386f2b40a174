"""Named tables, from a folder of Parquet files or from the catalog, read with declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.sources.schemas import SCHEMAS


class Tables:
    """Reads ``{root}/{name}.parquet`` (a file or a folder of part files).

    ``read(name, columns)`` selects only the named columns so that the Parquet
    scan reads nothing else; filters applied afterwards are pushed to the scan
    by Catalyst.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        df = reader.parquet(self.path(name))
        return df.select(*columns) if columns else df

    __call__ = read

    def fingerprint(self, names: list[str]) -> str:
        """Hash of the paths, sizes and modification times of all files of the named tables.

        One Spark job lists the files without opening them, so a rewrite is noticed in any subfolder and at any size.
        """
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        paths = {name: jvm.org.apache.hadoop.fs.Path(self.path(name)) for name in names}
        found = [self.path(name) for name, path in paths.items() if path.getFileSystem(conf).exists(path)]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(found) if found else None
        state = files and files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        return hashlib.sha256(f"{self.root} {names} {found} {state}".encode()).hexdigest()[:16]


class CatalogTables:
    """Reads the tables of one catalog database by name, as they are at the time of the call."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        table = f"{self.database}.{name}"
        self.spark.catalog.refreshTable(table)  # it may have been replaced since this session read it
        df = self.spark.table(table)
        if name in SCHEMAS:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        return df.select(*columns) if columns else df

    __call__ = read
