"""Jobs that score forecasts and test long-term trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqframe.operators import evaluation as E
from aqframe.operators import summaries as S
from aqframe.operators import trend_tests as TT
from aqframe.operators.grain_trends import trend_by_grain
from aqframe.plans.daily import clean_daily
from aqframe.sources.tables import read_table


def run_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE and RMSE of every model's out-of-sample forecasts per station."""
    return E.forecast_errors(read_table(spark, tables_dir, "predictions"))


def run_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by pooled RMSE with skill against the ARIMA baseline."""
    return E.leaderboard(read_table(spark, tables_dir, "predictions"))


def run_station_skill_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, each model's RMSE skill against that station's own ARIMA baseline."""
    return E.station_skill(run_forecast_errors(spark, tables_dir))


def run_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default model scores overridden by stored ones, with skill, label and best model."""
    return E.model_comparison(spark, read_table(spark, tables_dir, "model_metrics"))


def run_mann_kendall_trend(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mann-Kendall trend test on each station's annual mean PM2.5."""
    annual = S.annual_mean(clean_daily(spark, tables_dir, ["pm25_mean"]))
    return TT.mann_kendall(annual, "mean_pm25", alpha)


def run_trend_by_grain(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Trend test and slope of each station's PM2.5 by day, month, month of the year and year."""
    return trend_by_grain(clean_daily(spark, tables_dir, ["pm25_mean"]), alpha=alpha)


def run_exceedance_trend(spark: SparkSession, tables_dir: str, start: int = 2022, end: int = 2025) -> DataFrame:
    """Whether each station's yearly exceedance share is worsening or improving over recent years."""
    yearly = S.exceedance_by_year(clean_daily(spark, tables_dir, ["pm25_mean"], start, end))
    return TT.exceedance_trend(yearly.filter(F.col("year").between(start, end)))


def run_paired_model_test(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Which forecast models really differ, compared two by two on the station-days that both forecast."""
    return E.paired_model_test(read_table(spark, tables_dir, "predictions"), alpha)
