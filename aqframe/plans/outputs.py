"""Where jobs write their tables.

Jobs write to a shared folder that every executor can reach.  The folder is,
in order: the ``out_dir`` argument, the setting ``spark.aqframe.output.dir`` (or
``aqframe.output.dir`` set in the session), an ``aqframe`` folder under the
cluster's ``spark.checkpoint.dir``, or one under the session's table warehouse
(``spark.sql.warehouse.dir``).  The warehouse is a folder of one machine unless it is
configured, so on a cluster a local one is refused.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: ``--conf`` passes on only settings that start with "spark."; the short name can be set in a session.
OUTPUT_SETTINGS = ("spark.aqframe.output.dir", "aqframe.output.dir")


def checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    configured = next(filter(None, (spark.conf.get(name, None) for name in OUTPUT_SETTINGS)), None)
    if configured:
        return configured.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/aqframe"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse and (runs_on_one_machine(spark) or not _is_local(spark, warehouse)):
        return warehouse.rstrip("/") + "/aqframe"
    raise RuntimeError(
        f"no output location: pass out_dir, set {OUTPUT_SETTINGS[0]} or spark.checkpoint.dir to a shared folder"
    )


def runs_on_one_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _is_local(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file"


def source_scope(source: str) -> str:
    """A short, stable name for an input location.

    Jobs that accumulate state across runs (merged tables, stream progress)
    keep it under this name, so inputs from different locations never mix.
    """
    return "src-" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, job: str, table: str, out_dir: str | None = None, scope: str | None = None) -> str:
    """Where a job keeps a table.  ``scope`` names its input, so that results of different inputs lie apart."""
    base = f"{output_root(spark, out_dir)}/{job}"
    if scope:
        base = f"{base}/{source_scope(scope)}"
    return f"{base}/{table}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write (replacing an earlier run's output at the same path) and read back.

    Reading back returns a DataFrame whose lineage starts at the written
    files, so later steps do not recompute the job.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_per(df: DataFrame, path: str, key: str, order: str) -> None:
    """One CSV file with a header per value of ``key``, its rows sorted by ``order``.

    A file lies in a folder ``<key>=<value>`` and leaves the key out.  One task writes it, so this suits tables with
    a bounded number of rows per key, such as one a day.
    """
    together = df.repartition(key).sortWithinPartitions(key, order)
    together.write.mode("overwrite").option("header", True).partitionBy(key).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names an existing folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def state_scope(spark: SparkSession, folder: str, table: str, out_dir: str | None) -> str | None:
    """What accumulated state is kept under besides its output folder.

    A caller who names the output folder names the state: batches from any
    input accumulate there.  Without one, state is kept per input, see :func:`input_version`.
    """
    return None if out_dir else input_version(spark, folder, table)


def input_version(spark: SparkSession, folder: str, table: str) -> str:
    """The input folder, plus the modification time of a table that is one file.

    Used as the scope of accumulated state, so that state built from a
    table is not mixed with a later, rewritten version of the same file.  A table
    stored as a folder grows by files and keeps its state.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isDirectory():
        return folder
    return f"{folder.rstrip('/')}@{fs.getFileStatus(hpath).getModificationTime()}"
