"""Intermediate tables on shared storage, which survive the loss of executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aqframe.plans.outputs import checkpoint_dir, output_root


class Workspace:
    """Parquet tables of one run, each under a new name in the cluster's checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        root = checkpoint_dir(spark) or output_root(spark)
        self._folder = f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write a table and read it back, so that later steps start from files."""
        path = f"{self._folder}/{len(self._written):04d}"
        df.write.parquet(path, compression=compression)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this workspace wrote and that nothing reads any more."""
        written = next(path for table, path in self._written if table is stored)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
