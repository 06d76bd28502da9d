"""Shared first step of the daily jobs: the clean station-day table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aqframe.operators.cleaning import current_complete
from aqframe.plans.outputs import job_path, write_table
from aqframe.sources.tables import read_table


def clean_daily(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Latest complete version of each station-day, narrowed to ``columns``."""
    return current_complete(read_table(spark, tables_dir, "daily_obs"), columns, start_year, end_year)


def clean_daily_stored(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    columns: Sequence[str] | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The clean table written once under ``job`` and read back.

    Jobs that derive several outputs from the clean rows read this copy, so
    the delivered rows are scanned and reduced to their latest versions
    once, and lineage starts at the written files.
    """
    path = job_path(spark, job, "clean_rows", out_dir, scope=f"{tables_dir} {start_year}-{end_year}")
    kept = clean_daily(spark, tables_dir, columns, start_year, end_year)
    return write_table(kept.select("station_id", "date", *columns) if columns else kept, path)
