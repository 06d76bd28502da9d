"""Jobs on each station's daily series, and the clean and current tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqframe.operators import backfill, imputation
from aqframe.operators import series as T
from aqframe.operators.cleaning import calendar_parts, latest_versions, measured_only
from aqframe.plans import current_table
from aqframe.plans.daily import clean_daily
from aqframe.plans.outputs import job_path, state_scope, write_table
from aqframe.schema import DAILY_COLUMNS, FORECAST_FEATURES, MEASURES
from aqframe.sources.tables import read_table


def run_drop_incomplete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current station-day rows whose measures and sensor count are all present."""
    return clean_daily(spark, tables_dir).select(*DAILY_COLUMNS)


def run_upsert_daily_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every delivered version into the current table, one row per station-day."""
    path = job_path(spark, "upsert_daily_observations", "current", out_dir, scope=state_scope(spark, tables_dir, "daily_obs", out_dir))
    current_table.merge_batch(spark, path, read_table(spark, tables_dir, "daily_obs"))
    return current_table.read_current(spark, path)


def run_publish_clean_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current complete table with calendar parts, partitioned by year."""
    kept = calendar_parts(clean_daily(spark, tables_dir, ["city_code"]))
    cols = ["station_id", "city_code", "date", "year", "month"] + MEASURES + ["sensor_count"]
    path = job_path(spark, "publish_clean_daily", "daily_clean", out_dir, scope=None if out_dir else tables_dir)
    # Range-partitioned on (year, station, date): each task writes into few
    # year folders, and a year holding many rows is still split across tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = kept.select(*cols).repartitionByRange(n, "year", "station_id", "date")
    written = write_table(laid_out, path, partition_by=["year"])
    return written.select(*cols)


def run_densify_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and calendar day between its first and last complete day."""
    kept = clean_daily(spark, tables_dir, ["pm25_mean"])
    return T.densify_daily(kept.select("station_id", "date", "pm25_mean"))


def run_interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing calendar days filled linearly in time between complete neighbours."""
    kept = clean_daily(spark, tables_dir, ["pm25_mean"])
    return T.interpolate_linear(kept.select("station_id", "date", "pm25_mean"))


def run_stl_eligible_series(spark: SparkSession, tables_dir: str, start: int = 2017, end: int = 2025, min_rows: int = 731) -> DataFrame:
    """Stations with more than ``min_rows − 1`` complete rows in the year range."""
    kept = clean_daily(spark, tables_dir, ["pm25_mean"], start, end)
    return T.require_history(kept, min_rows)


def run_latest_measured_rows(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    """The last ``n`` measured complete days of each station with the forecast features."""
    kept = measured_only(clean_daily(spark, tables_dir, FORECAST_FEATURES))
    return T.latest_rows(kept, n)


def run_lookback_windows(spark: SparkSession, tables_dir: str, lookback: int = 60) -> DataFrame:
    """Each station's last ``lookback`` measured days packed as a time × feature matrix."""
    rows = run_latest_measured_rows(spark, tables_dir, lookback)
    return T.lookback_windows(rows, lookback)


def run_pollution_episodes(spark: SparkSession, tables_dir: str, threshold: float = 15.0, min_days: int = 3) -> DataFrame:
    """Runs of consecutive days above the threshold lasting at least ``min_days``."""
    kept = clean_daily(spark, tables_dir, ["pm25_mean"]).select("station_id", "date", "pm25_mean")
    return T.high_runs(kept, "pm25_mean", threshold, min_days).select(
        "station_id", "start_date", "end_date", "n_days", "peak_pm25", "mean_pm25"
    )


def run_persistence_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-day persistence forecast errors per station and year."""
    kept = clean_daily(spark, tables_dir, ["pm25_mean"])
    pairs = T.persistence_pairs(kept)
    e = F.col("error")
    return pairs.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
    )


def run_load_observation_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw CSV export lines into the typed, cleaned, indexed observation table.

    Files holding a malformed date are listed in a rejected-files table;
    the cleaned table is written and returned from its stored copy.
    """
    from aqframe.sources import exports

    scope = None if out_dir else tables_dir
    records = exports.export_records(read_table(spark, tables_dir, "obs_files"))
    rejected = write_table(exports.rejected_files(records), job_path(spark, "load_observation_files", "rejected_files", out_dir, scope))
    clean = exports.clean_records(records, rejected)
    return write_table(clean, job_path(spark, "load_observation_files", "observations", out_dir, scope))


def run_load_all_variables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all variables of the raw exports into one typed table and profile each of them.

    Records whose number of fields differs from their header's are set aside, and files holding a malformed
    date are rejected; both are listed in tables of their own.
    """
    from aqframe.sources import exports, variables

    def stored(rows: DataFrame, table: str) -> DataFrame:
        return write_table(rows, job_path(spark, "load_all_variables", table, out_dir, None if out_dir else tables_dir))

    lines = read_table(spark, tables_dir, "obs_files")
    records = stored(exports.export_records(lines), "records")
    stored(records.filter("surplus != 0").select("file_name", "line_no", "surplus"), "records_set_aside")
    whole = records.filter("surplus = 0")
    rejected = stored(exports.rejected_files(whole), "rejected_files").select("file_name")
    accepted = whole.join(rejected, "file_name", "left_anti")
    headers = exports.file_headers(lines).join(rejected, "file_name", "left_anti")
    profile = stored(variables.variable_profile(accepted, headers), "profile")
    # One row per variable, which the table's schema needs in any case.
    types = {row.variable: row.data_type for row in profile.select("variable", "data_type").collect()}
    stored(variables.typed_table(accepted, types), "observations")
    return profile


def run_station_outages(spark: SparkSession, tables_dir: str, min_days: int = 1) -> DataFrame:
    """Outages per station: runs of days without any delivered row, between its first and last delivered day.

    A day counts as delivered when any version of it arrived, complete or
    not; the current version of each station-day is enough to know that.
    """
    days = latest_versions(read_table(spark, tables_dir, "daily_obs"), ["station_id", "date"]).select("station_id", "date")
    return T.gaps(days, min_days)


def run_backfill_from_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table with the days that deliveries lack, or left incomplete, taken from the raw exports.

    Export rows without a single matching station, and station-days whose export
    rows differ, are left out and listed in tables of their own.
    """

    def stored(rows: DataFrame, table: str) -> DataFrame:
        return write_table(rows, job_path(spark, "backfill_from_exports", table, out_dir, None if out_dir else tables_dir))

    exported = run_load_observation_files(spark, tables_dir, out_dir)
    matched, unmatched = backfill.match_stations(exported, read_table(spark, tables_dir, "stations"))
    stored(unmatched, "unmatched_rows")
    usable, conflicts = backfill.agreed_days(matched)
    stored(conflicts, "conflicting_days")
    return stored(backfill.backfilled(clean_daily(spark, tables_dir), usable), "daily_complete")


def run_fill_missing_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table with every missing day and measure estimated from all stations.

    Beside it, the error of such estimates per measure on withheld runs of 30 days, compared with linear interpolation.
    """

    def store_as(folder: str):
        return lambda rows, table: write_table(rows, job_path(spark, "fill_missing_days", f"{folder}{table}", out_dir, None if out_dir else tables_dir))

    stored, trial = store_as(""), store_as("trial_")
    current = latest_versions(read_table(spark, tables_dir, "daily_obs"), [*MEASURES, "sensor_count"])
    days = imputation.all_days(current, read_table(spark, tables_dir, "stations")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days.count()  # Plans made from here on know how the rows are laid out.
        stored(imputation.trial_errors(imputation.estimates(imputation.for_trial(days), trial)), "trial_errors")
        return stored(imputation.filled(imputation.with_estimates(days, stored)), "daily_filled")
    finally:
        days.unpersist()
