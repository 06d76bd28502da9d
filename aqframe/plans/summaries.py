"""Jobs that summarise the clean daily table per station, city, site type or band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqframe.operators import summaries as S
from aqframe.plans.daily import clean_daily
from aqframe.sources.tables import read_table

PM = ["city_code", "pm25_mean"]


def run_station_year_summary(
    spark: SparkSession, tables_dir: str, start: int = 2017, end: int = 2025, guideline: float = 5.0, alert_pct: float = 40.0
) -> DataFrame:
    """Per station and year in a range: mean PM2.5 and the share of days above the guideline."""
    kept = clean_daily(spark, tables_dir, PM, start, end)
    return S.station_year_summary(kept, guideline, alert_pct)


def run_annual_mean_pm25(spark: SparkSession, tables_dir: str, guideline: float = 5.0) -> DataFrame:
    """Mean PM2.5 per station and calendar year against the annual guideline."""
    return S.annual_mean(clean_daily(spark, tables_dir, PM), guideline).select(
        "station_id", "year", "n_days", "mean_pm25", "above_guideline"
    )


def run_monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal profile: mean PM2.5 per station and month of year."""
    return S.monthly_climatology(clean_daily(spark, tables_dir, PM)).select(
        "station_id", "month", "n_days", "mean_pm25", "month_name", "is_winter"
    )


def run_exceedance_by_year(
    spark: SparkSession, tables_dir: str, start: int = 2017, end: int = 2025, threshold: float = 5.0, alert_pct: float = 40.0
) -> DataFrame:
    """Rounded share of observed days above a threshold per station and year, with an alert."""
    kept = clean_daily(spark, tables_dir, PM, start, end)
    return S.exceedance_by_year(kept, threshold, alert_pct).select(
        "station_id", "year", "n_days", "days_above", "pct_above", "alert"
    )


def run_city_annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and year: reporting stations, station-days, mean PM2.5, share above 5 µg/m³."""
    kept = clean_daily(spark, tables_dir, PM)
    return S.city_annual_summary(kept, read_table(spark, tables_dir, "stations"), read_table(spark, tables_dir, "cities"))


def run_site_type_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual PM2.5 and NO2 means and exceedance by site type."""
    kept = clean_daily(spark, tables_dir, PM + ["no2_mean"])
    return S.site_type_annual_means(kept, read_table(spark, tables_dir, "stations"))


def run_seasonal_exceedance_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winter against non-winter exceedance per city and year."""
    kept = clean_daily(spark, tables_dir, PM)
    return S.seasonal_exceedance_by_city(kept, read_table(spark, tables_dir, "stations"))


def run_health_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per health band per station and year."""
    return S.health_band_counts(clean_daily(spark, tables_dir, PM)).select(
        "station_id", "year", "band", "n_days", "pct_days"
    )


def run_city_daily_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide daily PM2.5: stations reporting, mean, maximum and band."""
    kept = clean_daily(spark, tables_dir, PM)
    return S.daily_composite(kept, read_table(spark, tables_dir, "stations"), ["city_code"]).select(
        "city_code", "date", "n_stations", "mean_pm25", "max_pm25", "band"
    )


def run_worst_stations_by_city(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The stations with the highest share of days above the guideline per city and year."""
    kept = clean_daily(spark, tables_dir, PM)
    return S.worst_stations_by_city(kept, read_table(spark, tables_dir, "stations"), top)


def run_pm25_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 98th percentile of daily PM2.5 per city and year."""
    return S.pm25_percentiles_approx(clean_daily(spark, tables_dir, PM), accuracy)


def run_rolling_exceedance_by_city(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Per city and day: share of station-days above 5 µg/m³ over the trailing year."""
    kept = clean_daily(spark, tables_dir, PM)
    return S.rolling_exceedance_by_city(kept, read_table(spark, tables_dir, "stations"), days)
