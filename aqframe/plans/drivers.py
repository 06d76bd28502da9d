"""Jobs on how PM2.5 relates to co-pollutants and weather, per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqframe.operators import adjusted_trend
from aqframe.operators import drivers as D
from aqframe.plans.daily import clean_daily, clean_daily_stored
from aqframe.plans.outputs import job_path, write_table
from aqframe.schema import CORRELATION_VARIABLES, MEASURES, SAMPLE_DRIVERS

SAMPLE_COLUMNS = ["station_id", "date", *CORRELATION_VARIABLES]
OLS_REGRESSORS = [m for m in MEASURES if m != "pm25_mean"]


def run_sample_driver_rows(spark: SparkSession, tables_dir: str, n: int = 600, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` complete days per station, shared by every driver fit."""
    kept = clean_daily(spark, tables_dir, CORRELATION_VARIABLES)
    return D.sample_rows(kept, n, seed).select(*SAMPLE_COLUMNS)


def run_driver_line_fit(spark: SparkSession, tables_dir: str, n: int = 600, seed: int = 42) -> DataFrame:
    """Least-squares line and Pearson r of PM2.5 on each driver over each station's sample."""
    fits = D.line_fits(run_sample_driver_rows(spark, tables_dir, n, seed), SAMPLE_DRIVERS)
    return fits.select("station_id", "driver", "n", "slope", "intercept", "r")


def run_driver_trendline(spark: SparkSession, tables_dir: str, n: int = 600, seed: int = 42, points: int = 100) -> DataFrame:
    """Evenly spaced points of each station-driver line across the sample's driver range."""
    fits = D.line_fits(run_sample_driver_rows(spark, tables_dir, n, seed), SAMPLE_DRIVERS)
    return D.trendline(fits, points)


def run_drivers_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correlation matrix of eight variables per station; sampled line fits written alongside."""
    kept = clean_daily_stored(spark, tables_dir, "drivers_report", CORRELATION_VARIABLES, out_dir=out_dir)
    fits = D.line_fits(D.sample_rows(kept).select(*SAMPLE_COLUMNS), SAMPLE_DRIVERS)
    write_table(fits.select("station_id", "driver", "n", "slope", "intercept", "r"), job_path(spark, "drivers_report", "driver_line_fit", out_dir, None if out_dir else tables_dir))
    return D.correlation_matrix(kept, CORRELATION_VARIABLES)


def run_ols_pm25_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of daily PM2.5 on the other nine measures per station, with R²."""
    kept = clean_daily(spark, tables_dir, MEASURES)
    return D.ols_fit(kept, "pm25_mean", OLS_REGRESSORS)


def run_partial_correlation_no2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial correlation of PM2.5 with NO2 per station given temperature, wind and pressure."""
    kept = clean_daily(spark, tables_dir, MEASURES)
    return D.partial_correlation(kept, "no2_mean", "pm25_mean", ["temp_avg", "wind_speed", "pressure"])


def run_driver_significance(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Signed correlation of PM2.5 with each driver per station and its Fisher z test."""
    kept = clean_daily(spark, tables_dir, MEASURES)
    return D.driver_significance(kept, alpha=alpha)


def run_weather_adjusted_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly PM2.5 per station without the effects of weather and season, to tell improvement from a windy year."""
    return adjusted_trend.weather_adjusted_trend(clean_daily(spark, tables_dir, ["pm25_mean", *adjusted_trend.WEATHER]))
