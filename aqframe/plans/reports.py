"""Report jobs: the overview, trends and decomposition views for all stations at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqframe.executors import spread_by
from aqframe.functions.rounding import round_half_even
from aqframe.operators import series as T
from aqframe.operators import summaries as S
from aqframe.operators.decompose import stl_by_series
from aqframe.operators.arima import arima_by_series
from aqframe.operators.evaluation import model_comparison
from aqframe.operators.trend_tests import mann_kendall
from aqframe.plans.daily import clean_daily, clean_daily_stored
from aqframe.plans.outputs import job_path, write_table
from aqframe.schema import STATION
from aqframe.sources.tables import read_table

PM = ["city_code", "pm25_mean"]


def run_stl_decompose(spark: SparkSession, tables_dir: str, start: int = 2017, end: int = 2025, min_rows: int = 731, period: int = 365) -> DataFrame:
    """Trend, seasonal and residual parts of each eligible station's gap-filled daily PM2.5.

    A station is eligible with at least ``min_rows`` complete rows in the
    year range; its series is those rows, gap-filled linearly.
    """
    kept = clean_daily(spark, tables_dir, ["pm25_mean"], start, end).select("station_id", "date", "pm25_mean")
    return decompose_rows(kept, min_rows, period)


def decompose_rows(kept: DataFrame, min_rows: int = 731, period: int = 365, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """STL of every gap-filled series with at least ``min_rows`` rows."""
    counted = spread_by(kept, keys).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    eligible = counted.filter(F.col("_rows") >= F.lit(min_rows)).drop("_rows")
    filled = T.interpolate_linear(eligible, "pm25_mean", keys)
    return stl_by_series(filled, "value", period=period, keys=keys)


def run_trends_report(
    spark: SparkSession, tables_dir: str, start: int = 2017, end: int = 2025, n: int = 30, out_dir: str | None = None
) -> DataFrame:
    """Trailing rolling mean per station within a year range.

    Writes alongside it the decomposition of eligible stations and the
    yearly exceedance per station for the same range.
    """
    if not 7 <= n <= 90:
        raise ValueError("rolling window must be 7 to 90 rows")
    scope = None if out_dir else f"{tables_dir} {start}-{end}"
    kept = clean_daily_stored(spark, tables_dir, "trends_report", ["pm25_mean"], start, end, out_dir).select("station_id", "date", "pm25_mean")
    write_table(decompose_rows(kept), job_path(spark, "trends_report", "stl_decompose", out_dir, scope))
    write_table(S.exceedance_by_year(kept), job_path(spark, "trends_report", "exceedance_by_year", out_dir, scope))
    return T.rolling_mean(kept, "pm25_mean", n)


def run_overview_report(spark: SparkSession, tables_dir: str, guideline: float = 5.0, out_dir: str | None = None) -> DataFrame:
    """Per station: size, span and the latest year's rounded share of days above the guideline.

    Writes alongside it the annual means, the monthly climatology and the
    model comparison table.
    """
    scope = None if out_dir else tables_dir
    kept = clean_daily_stored(spark, tables_dir, "overview_report", PM, out_dir=out_dir)
    write_table(S.annual_mean(kept, guideline), job_path(spark, "overview_report", "annual_mean_pm25", out_dir, scope))
    write_table(S.monthly_climatology(kept), job_path(spark, "overview_report", "monthly_climatology", out_dir, scope))
    write_table(model_comparison(spark, read_table(spark, tables_dir, "model_metrics")), job_path(spark, "overview_report", "model_comparison", out_dir, scope))
    per_year = kept.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pm25_mean") > F.lit(guideline)).alias("above"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    latest = F.max_by(F.struct("year", "n", "above"), F.col("year"))
    g = per_year.groupBy("station_id").agg(
        F.sum("n").alias("n_rows"), F.min("first").alias("first_date"), F.max("last").alias("last_date"), latest.alias("_l")
    )
    pct = round_half_even(F.col("_l.above") / F.col("_l.n") * F.lit(100.0), 1)
    return g.select("station_id", "n_rows", "first_date", "last_date", F.col("_l.year").alias("latest_year"), pct.alias("latest_pct_above"))


def run_city_series_report(
    spark: SparkSession,
    tables_dir: str,
    start: int = 2017,
    end: int = 2025,
    n: int = 30,
    by: Sequence[str] = ("city_code",),
    cutoff: str = "2024-12-31",
    out_dir: str | None = None,
) -> DataFrame:
    """The trend analysis on one combined series per city: the mean over the stations that reported each day.

    ``by`` names other columns of the station registry to combine by, or none for one series of all stations.  Returns
    the days of the year range with their trailing mean over ``n`` rows and, where the series is long enough, its
    decomposition.  Annual means, monthly climatology, exceedance, the trend test and the ARIMA baseline of the combined
    series are written alongside.
    """
    by = list(by)
    scope = None if out_dir else f"{tables_dir} {start}-{end} {by}"

    def stored(rows: DataFrame, table: str) -> DataFrame:
        return write_table(rows, job_path(spark, "city_series_report", table, out_dir, scope))

    composite = S.daily_composite(clean_daily(spark, tables_dir, ["pm25_mean"]), read_table(spark, tables_dir, "stations"), by)
    series = stored(composite.select(*by, "date", F.col("mean_pm25").alias("pm25_mean")), "series")
    in_range = series.filter(F.year("date").between(start, end))
    annual = stored(S.annual_mean(series, keys=by), "annual_mean_pm25")
    stored(S.monthly_climatology(series, keys=by), "monthly_climatology")
    stored(S.exceedance_by_year(in_range, keys=by), "exceedance_by_year")
    stored(mann_kendall(annual, "mean_pm25", keys=by), "mann_kendall_trend")
    fits = stored(arima_by_series(T.interpolate_linear(spread_by(series, by), "pm25_mean", by), cutoff, keys=by), "arima_fits")
    stored(fits.filter("kind = 'forecast'").select(*by, "date", "actual", "predicted"), "arima_baseline")
    stored(fits.filter("kind = 'coef'").select(*by, "term", "coef"), "arima_coefficients")

    parts = ["trend", "seasonal", "resid"]
    split = decompose_rows(in_range, keys=by).select(*[F.col(c).alias(f"_{c}") for c in [*by, "date"]], *parts)
    rolling = T.rolling_mean(in_range, "pm25_mean", n, by)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*by, "date"]]
    joined = rolling.join(split, reduce(Column.__and__, same), "left")
    return joined.select(*by, "date", F.col("pm25_mean").alias("pm25"), "rolling_pm25", *parts)
