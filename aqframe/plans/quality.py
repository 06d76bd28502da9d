"""Jobs on the quality of deliveries, the registry, scenarios and the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqframe.operators import quality as Q
from aqframe.operators.cleaning import latest_versions
from aqframe.operators.live_check import RECORDED, live_weather_check
from aqframe.operators.revisions import ratification_impact
from aqframe.plans.outputs import job_path, write_table
from aqframe.schema import COMPLETENESS_COLUMNS
from aqframe.sources.tables import read_table
from aqframe.sources.weather import parse_replies


def run_data_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: span, delivered, complete, measured and missing days."""
    current = latest_versions(read_table(spark, tables_dir, "daily_obs"), COMPLETENESS_COLUMNS)
    return Q.data_completeness(current)


def run_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: repeated deliveries, revised days and late first deliveries."""
    return Q.delivery_audit(read_table(spark, tables_dir, "daily_obs"))


def run_station_reference_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries with an unknown station, a city that disagrees with the registry, or a date outside service.

    The failing rows are written to a quarantine table and returned from it.
    """
    failing = Q.station_reference_check(read_table(spark, tables_dir, "daily_obs"), read_table(spark, tables_dir, "stations"))
    return write_table(failing, job_path(spark, "station_reference_check", "quarantine", out_dir, scope=None if out_dir else tables_dir))


def run_validate_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each what-if scenario checked against the accepted ranges, with a normalised key."""
    return Q.validate_scenarios(read_table(spark, tables_dir, "scenarios"))


def parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_replies(read_table(spark, tables_dir, "weather_replies"))


def run_parse_weather_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed weather reply parsed into an ok flag, rounded readings or an error."""
    return parsed_replies(spark, tables_dir).select(
        "reply_id", "station_id", "requested_at", "ok", "temp", "wind", "press", "error"
    )


def run_weather_reply_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: replies, usable replies, failures by kind and quick retries."""
    return Q.weather_reply_health(parsed_replies(spark, tables_dir))


def run_live_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable live weather per station with a range check, else the manual values."""
    return Q.live_conditions(parsed_replies(spark, tables_dir))


def run_latest_station_status(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Status board of every registered station: last delivery, last measured day and its band."""
    daily = read_table(spark, tables_dir, "daily_obs")
    current = latest_versions(daily, COMPLETENESS_COLUMNS)
    return Q.latest_station_status(daily, current, read_table(spark, tables_dir, "stations"), as_of)


def run_late_delivery_profile(spark: SparkSession, tables_dir: str, late_hours: float = 72.0) -> DataFrame:
    """Per delivery batch: how late its rows arrived, to tune the on-time rule of the monitors."""
    return Q.late_delivery_profile(read_table(spark, tables_dir, "daily_obs"), late_hours)


def run_ratification_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How revisions changed each station-year's mean and exceedance, and which yearly alerts they turned."""
    return ratification_impact(read_table(spark, tables_dir, "daily_obs"))


def run_live_weather_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live weather beside the recorded weather of the same station-days, to find feeds in a wrong unit."""
    readings = parse_replies(read_table(spark, tables_dir, "weather_replies"), defaults=False)
    return live_weather_check(readings, latest_versions(read_table(spark, tables_dir, "daily_obs"), list(RECORDED.values())))
