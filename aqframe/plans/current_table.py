"""The current station-day table: one row per (station_id, date), latest delivery winning.

Deliveries are merged batch by batch.  The table is Parquet partitioned by
observation month (``obs_month``), so a merge rewrites only the months its
batch touches: the batch's rows and the stored rows of those months are
reduced to the latest version per station-day, staged under a fresh folder,
and then swapped in with a dynamic partition overwrite.  Untouched months
are not read or written.

Merging is idempotent and order-free: the result of a merge is the latest
version of every station-day over all rows ever merged, so merging a batch
twice, or batches in any order, gives the same table.  If a merge stops
while it swaps months in, the next one first merges what was staged, which
holds those months whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqframe.operators.cleaning import latest_versions
from aqframe.plans.outputs import path_exists
from aqframe.schema import DAILY_COLUMNS
from aqframe.sources.tables import TABLE_SCHEMAS

PARTITION = "obs_month"
STORED_SCHEMA = TABLE_SCHEMAS["daily_obs"] + f", {PARTITION} string"


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format(F.col("date"), "yyyy-MM"))


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this merge created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current table without its partition column."""
    return _read_partitioned(spark, path).select(*DAILY_COLUMNS)


def _write(df: DataFrame, path: str, dynamic: bool) -> None:
    """Write partitioned by month, one or a few files per month.

    Rows are range-partitioned on (month, station, date): a month's rows
    land in neighbouring tasks, so each task writes few files, and a month
    holding many rows is still split across tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, PARTITION, "station_id", "date")
    writer = laid_out.write.mode("overwrite").partitionBy(PARTITION)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Completely staged months of merges that stopped before they were swapped in."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(_staging_root(path))
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    staged = [str(s.getPath()) for s in fs.listStatus(root) if s.isDirectory()]
    return [s for s in staged if path_exists(spark, f"{s}/_SUCCESS") and not path_exists(spark, f"{s}_merged")]


def _staging_root(path: str) -> str:
    return f"{path.rstrip('/')}_staging"


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge a batch of delivered rows into the current table at ``path``."""
    for staged in _unfinished(spark, path):
        _merge(spark, path, _read_partitioned(spark, staged))
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staged}_merged")
        done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()
    _merge(spark, path, batch)


def _merge(spark: SparkSession, path: str, batch: DataFrame) -> None:
    touched = _with_partition(batch.select("date")).select(PARTITION).distinct()
    batch = _with_partition(latest_versions(batch.select(*DAILY_COLUMNS)))
    if not path_exists(spark, path):
        _write(batch, path, dynamic=False)
        return
    # Months are few per batch (one per observation month touched), so the
    # list is small whatever the batch size.
    months = [r[0] for r in touched.collect()]
    if not months:
        return
    stored = _read_partitioned(spark, path).filter(F.col(PARTITION).isin(months))
    merged = _with_partition(latest_versions(stored.select(*DAILY_COLUMNS).unionByName(batch.select(*DAILY_COLUMNS))))
    # The table cannot be read and overwritten in one job, so the merged
    # months are staged first and then swapped in.
    staging = f"{_staging_root(path)}/{uuid.uuid4().hex}"
    _write(merged, staging, dynamic=False)
    _write(_read_partitioned(spark, staging).select(*DAILY_COLUMNS, PARTITION), path, dynamic=True)
    _delete_own(spark, staging)
