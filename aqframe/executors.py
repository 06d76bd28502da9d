"""Making the package importable in executors' Python workers.

Steps that run Python on executors (grouped pandas functions, pandas
batches, pandas state) pickle references to functions of this package, so
the workers must be able to import it.  On a cluster the package is usually
installed on every node or passed with ``--py-files``; when it is not,
:func:`ship_package` zips the package the driver runs and adds it with
``SparkContext.addPyFile``, once per application.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the application's Python path, once."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(package_dir)
        target = os.path.join(tempfile.mkdtemp(prefix="aqframe-pyfiles-"), "aqframe.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(target)
        _shipped.add(key)


def python_task_count(spark: SparkSession, per_core: int = 4) -> int:
    """Tasks for a stage of heavy per-group Python work.

    Several tasks per core balance uneven groups.  Callers repartition to
    this count explicitly: a shuffle with a user-given partition count is
    not merged into fewer tasks by adaptive execution, which would
    otherwise fold small inputs (one row per day, a few MB) into one task
    and run every group's Python work in sequence.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(cores * per_core, int(spark.conf.get("spark.sql.shuffle.partitions")))


def typed(df: DataFrame, columns: Sequence[str]) -> str:
    """Some columns with their types, as a schema for a Python stage that passes them on."""
    return ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in columns)


def spread_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows dealt out by key for a stage of heavy Python work; without keys they are one series and stay together."""
    return df.repartition(partitions or python_task_count(df.sparkSession), *keys) if keys else df
