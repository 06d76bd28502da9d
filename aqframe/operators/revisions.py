"""How later revisions changed what was first delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.functions.rounding import round_half_even
from aqframe.operators.cleaning import complete_condition
from aqframe.schema import DATE, LOADED_AT, STATION


def ratification_impact(daily_obs: DataFrame, guideline: float = 5.0, alert_pct: float = 40.0) -> DataFrame:
    """Per station and year, PM2.5 by the first and by the current version of every day.

    Both versions of a station-day come from one aggregate, which carries a
    single value per version: its PM2.5 if the version is complete, else null.  A
    version without complete days has null figures.
    """
    value = F.when(complete_condition(), F.col("pm25_mean"))
    days = daily_obs.groupBy(STATION, DATE).agg(
        F.min_by(value, F.col(LOADED_AT)).alias("first"),
        F.max_by(value, F.col(LOADED_AT)).alias("current"),
        (F.min(LOADED_AT) < F.max(LOADED_AT)).alias("revised"),
    )
    above = {v: F.count_if(F.col(v) > F.lit(guideline)).alias(f"{v}_above") for v in ("first", "current")}
    years = days.groupBy(STATION, F.year(DATE).alias("year")).agg(
        F.count_if("revised").alias("revised_days"),
        F.count("first").alias("first_days"),
        F.count("current").alias("current_days"),
        F.avg("first").alias("first_mean"),
        F.avg("current").alias("current_mean"),
        *above.values(),
    )
    for v in above:
        share = F.when(F.col(f"{v}_days") > 0, F.col(f"{v}_above") / F.col(f"{v}_days") * F.lit(100.0))
        years = years.withColumn(f"{v}_pct", round_half_even(share, 1))
    changed = (F.col("first_pct") > F.lit(alert_pct)) != (F.col("current_pct") > F.lit(alert_pct))
    kept = years.filter((F.col("first_days") > 0) | (F.col("current_days") > 0)).withColumn("alert_changed", changed)
    return kept.drop("first_above", "current_above")
