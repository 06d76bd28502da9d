"""Grouped summaries of the clean daily table.

Inputs are clean rows (see :func:`aqframe.operators.cleaning.current_complete`).
Summaries by city or site type first aggregate to station-year (or
station-year-season), which shrinks the data about 365 times, and only then
join the station registry; a city holding a large share of all rows is
therefore never a hot key in a shuffle of daily rows.  The registry join is
left to the planner: it is broadcast when its measured size is under the
broadcast threshold (adaptive execution checks the real size at run time)
and sort-merge joined otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqframe.functions.labels import classify_band, is_winter, month_name
from aqframe.functions.rounding import round_half_even
from aqframe.schema import DATE, MEASURES, STATION

GUIDELINE = 5.0


def _above(threshold: float):
    return F.count_if(F.col("pm25_mean") > F.lit(threshold))


def annual_mean(kept: DataFrame, guideline: float = GUIDELINE, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Mean PM2.5 per series and calendar year, flagged against the guideline."""
    g = kept.groupBy(*keys, F.year(DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("pm25_mean").alias("mean_pm25")
    )
    return g.withColumn("above_guideline", F.col("mean_pm25") > F.lit(guideline))


def monthly_climatology(kept: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Mean PM2.5 per series and month of year, pooling all years."""
    g = kept.groupBy(*keys, F.month(DATE).alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("pm25_mean").alias("mean_pm25")
    )
    return g.withColumn("month_name", month_name(F.col("month"))).withColumn(
        "is_winter", is_winter(F.col("month"))
    )


def exceedance_by_year(
    kept: DataFrame, threshold: float = GUIDELINE, alert_pct: float = 40.0, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Share of observed days above a daily threshold per series and year.

    The percentage is rounded to one decimal, halves to even, and the alert
    tests the rounded value.  Only observed days count.
    """
    g = kept.groupBy(*keys, F.year(DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), _above(threshold).alias("days_above")
    )
    pct = round_half_even(F.col("days_above") / F.col("n_days") * F.lit(100.0), 1)
    return g.withColumn("pct_above", pct).withColumn("alert", F.col("pct_above") > F.lit(alert_pct))


def station_year_summary(
    kept: DataFrame, guideline: float = GUIDELINE, alert_pct: float = 40.0
) -> DataFrame:
    """Mean PM2.5, guideline flag, rounded exceedance share and alert per station-year."""
    g = kept.groupBy(STATION, F.year(DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("pm25_mean").alias("mean_pm25"),
        _above(guideline).alias("_days_above"),
    )
    pct = round_half_even(F.col("_days_above") / F.col("n_days") * F.lit(100.0), 1)
    return g.select(
        STATION,
        "year",
        "n_days",
        "mean_pm25",
        (F.col("mean_pm25") > F.lit(guideline)).alias("above_guideline"),
        pct.alias("pct_above"),
        (pct > F.lit(alert_pct)).alias("alert"),
    )


def _station_year_parts(kept: DataFrame, extra_keys=(), guideline: float = GUIDELINE) -> DataFrame:
    """Additive station-year partials: rows, sums and days above the guideline."""
    keys = [STATION, F.year(DATE).alias("year"), *extra_keys]
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("pm25_mean").alias("sum_pm25"),
        F.sum("no2_mean").alias("sum_no2"),
        _above(guideline).alias("n_above"),
    )


def city_annual_summary(kept: DataFrame, stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and year: reporting stations, station-days, mean PM2.5, share above."""
    parts = _station_year_parts(kept)
    registry = stations.select(STATION, "city_code")
    joined = parts.join(registry, STATION, "inner")
    g = joined.groupBy("city_code", "year").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").alias("station_days"),
        (F.sum("sum_pm25") / F.sum("n")).alias("mean_pm25"),
        (F.sum("n_above") * F.lit(100.0) / F.sum("n")).alias("pct_above"),
    )
    return g.join(cities.select("city_code", "city_name"), "city_code", "left").select(
        "city_code", "year", "city_name", "stations", "station_days", "mean_pm25", "pct_above"
    )


def site_type_annual_means(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Annual PM2.5 and NO2 means and share above the guideline by site type."""
    parts = _station_year_parts(kept)
    joined = parts.join(stations.select(STATION, "site_type"), STATION, "inner")
    return joined.groupBy("site_type", "year").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").alias("station_days"),
        (F.sum("sum_pm25") / F.sum("n")).alias("mean_pm25"),
        (F.sum("sum_no2") / F.sum("n")).alias("mean_no2"),
        (F.sum("n_above") * F.lit(100.0) / F.sum("n")).alias("pct_above"),
    )


def seasonal_exceedance_by_city(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Winter (October–February) against other months, per city and calendar year."""
    season = F.when(is_winter(F.month(DATE)), F.lit("winter")).otherwise(F.lit("other")).alias("season")
    parts = _station_year_parts(kept, extra_keys=[season])
    joined = parts.join(stations.select(STATION, "city_code"), STATION, "inner")
    return joined.groupBy("city_code", "year", "season").agg(
        F.sum("n").alias("station_days"),
        (F.sum("sum_pm25") / F.sum("n")).alias("mean_pm25"),
        (F.sum("n_above") * F.lit(100.0) / F.sum("n")).alias("pct_above"),
    )


def health_band_counts(kept: DataFrame) -> DataFrame:
    """Days per health band and their share of the station-year."""
    g = kept.groupBy(STATION, F.year(DATE).alias("year"), classify_band(F.col("pm25_mean")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_days")
    )
    total = F.sum("n_days").over(Window.partitionBy(STATION, "year"))
    return g.withColumn("pct_days", F.col("n_days") * F.lit(100.0) / total)


def daily_composite(kept: DataFrame, stations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Daily PM2.5 over groups of stations: reporting stations, mean, maximum and band of the mean.

    ``by`` names columns of the registry; without any, all stations form one group.
    """
    rows = kept.select(STATION, DATE, "pm25_mean").join(stations.select(STATION, *by), STATION, "inner")
    g = rows.groupBy(*by, DATE).agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("pm25_mean").alias("mean_pm25"),
        F.max("pm25_mean").alias("max_pm25"),
    )
    return g.withColumn("band", classify_band(F.col("mean_pm25")))


def daily_means(kept: DataFrame, stations: DataFrame, by: Sequence[str] = ("city_code",)) -> DataFrame:
    """The daily table of groups of stations: the mean of each measure over the stations that reported, and all their sensors.

    ``by`` names columns of the registry.  Stations missing there are left out.
    """
    rows = kept.select(STATION, DATE, *MEASURES, "sensor_count").join(stations.select(STATION, *by), STATION, "inner")
    return rows.groupBy(*by, DATE).agg(*[F.avg(m).alias(m) for m in MEASURES], F.sum("sensor_count").alias("sensor_count"))


def worst_stations_by_city(kept: DataFrame, stations: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` stations with the highest share of days above the guideline per city-year."""
    parts = _station_year_parts(kept).select(
        STATION, "year", F.col("n").alias("n_days"), (F.col("n_above") * F.lit(100.0) / F.col("n")).alias("pct_above")
    )
    joined = parts.join(stations.select(STATION, "city_code"), STATION, "inner")
    w = Window.partitionBy("city_code", "year").orderBy(F.col("pct_above").desc(), F.col(STATION).asc())
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("city_code", "year", "rank", STATION, "n_days", "pct_above")


def pm25_percentiles_approx(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 98th percentile per delivered city code and year.

    ``percentile_approx`` merges mergeable sketches, so a city with many rows
    is aggregated map-side; the rank error is at most ``n / accuracy``.
    """
    g = kept.groupBy("city_code", F.year(DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm25_mean", [0.5, 0.98], accuracy).alias("_q"),
    )
    return g.select("city_code", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p98"))


def rolling_exceedance_by_city(kept: DataFrame, stations: DataFrame, days: int = 365, guideline: float = GUIDELINE) -> DataFrame:
    """Trailing share of station-days above the guideline per registry city and day.

    Daily counts per city come from a partial aggregate; the trailing sums
    run over one row per city-day (a calendar-day range frame), so a city
    with many stations never puts its rows into one window partition.
    """
    rows = kept.select(STATION, DATE, "pm25_mean").join(stations.select(STATION, "city_code"), STATION, "inner")
    daily = rows.groupBy("city_code", DATE).agg(F.count(F.lit(1)).alias("station_days"), _above(guideline).alias("_above"))
    w = Window.partitionBy("city_code").orderBy(F.unix_date(F.col(DATE))).rangeBetween(-(days - 1), 0)
    trailing_days = F.sum("station_days").over(w)
    trailing_above = F.sum("_above").over(w)
    return daily.select(
        "city_code",
        DATE,
        "station_days",
        trailing_days.alias("trailing_station_days"),
        (trailing_above * F.lit(100.0) / trailing_days).alias("trailing_pct_above"),
    )
