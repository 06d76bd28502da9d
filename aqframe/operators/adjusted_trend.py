"""Yearly PM2.5 with the effects of weather and season taken out.

A station's days are fitted by least squares as the sum of one effect per year, one
per month of year, and linear terms in the weather.  What months and weather
explain is projected out of both the days and the year indicators first, so
the year effects come from a problem as small as the number of years, and its rank says
whether the data determine them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aqframe.executors import python_task_count, ship_package

WEATHER = ["temp_avg", "wind_speed", "pressure", "precipitation"]
SCHEMA = "station_id bigint, year int, n_days bigint, mean_pm25 double, adjusted_mean double, slope double"

#: Singular values below this share of the greatest possible one count as zero.
TOLERANCE = 1e-8


def _span(columns: np.ndarray) -> np.ndarray:
    """Orthonormal columns with the same span."""
    left, values, _ = np.linalg.svd(columns, full_matrices=False)
    return left[:, values > TOLERANCE * values.max()]


def year_effects(pm25: np.ndarray, years: np.ndarray, months: np.ndarray, weather: np.ndarray) -> np.ndarray | None:
    """Each year's effect, years ascending, with the days' mean as their weighted mean.

    None if the data leave a difference between years open.  A weather column that never changes has no influence.
    """
    if not (np.isfinite(weather).all() and np.isfinite(pm25).all()):
        return None
    weather = weather[:, weather.max(axis=0) > weather.min(axis=0)]
    weather = (weather - weather.mean(axis=0)) / weather.std(axis=0)
    by_year = (years[:, None] == np.unique(years)).astype(np.float64)
    by_month = (months[:, None] == np.unique(months)).astype(np.float64)
    other = _span(np.column_stack([by_month, weather]))
    own = by_year - other @ (other.T @ by_year)
    left, values, right = np.linalg.svd(own, full_matrices=False)
    rank = int((values > TOLERANCE * len(years) ** 0.5).sum())
    if rank < by_year.shape[1] - 1:
        return None
    effects = right[:rank].T @ ((left[:, :rank].T @ (pm25 - other @ (other.T @ pm25))) / values[:rank])
    return effects + pm25.mean() - (by_year @ effects).mean()


def _adjust(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    dates = pd.to_datetime(days["date"])
    years, pm25 = dates.dt.year.to_numpy(), days["pm25_mean"].to_numpy()
    found = days.groupby(years)["pm25_mean"].agg(["size", "mean"])
    effects = year_effects(pm25, years, dates.dt.month.to_numpy(), days[WEATHER].to_numpy())
    slope = None
    if effects is not None and len(found) > 1:
        slope = float(np.polyfit(found.index - found.index[0], effects, 1)[0])
    rows = {"station_id": days["station_id"].iloc[0], "year": found.index, "n_days": found["size"].to_numpy()}
    return pd.DataFrame(rows | {"mean_pm25": found["mean"].to_numpy(), "adjusted_mean": effects, "slope": slope})


def weather_adjusted_trend(kept: DataFrame) -> DataFrame:
    """Plain and adjusted yearly means per station, and the slope of the adjusted ones.

    A group is one station's clean days, at most one row per calendar day.
    """
    ship_package(kept.sparkSession)
    days = kept.select("station_id", "date", "pm25_mean", *WEATHER)
    return days.repartition(python_task_count(kept.sparkSession), "station_id").groupBy("station_id").applyInPandas(_adjust, SCHEMA)
