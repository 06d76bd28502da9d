"""Live weather against the recorded weather of the same station-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.operators.quality import utc_date
from aqframe.schema import DATE, STATION

#: Readings of the live feed and the recorded measures they correspond to.
RECORDED = {"temp": "temp_avg", "wind": "wind_speed", "press": "pressure"}


def live_weather_check(readings: DataFrame, current: DataFrame) -> DataFrame:
    """Mean live and recorded value, bias and ratio per station and measure, over the dates that have both.

    A feed in another unit shows as a constant ratio: 3.6 where wind that is sent in km/h is converted once more.
    ``readings`` are parsed replies without defaults, so a key that a reply lacks counts for nothing; ``current`` has one row per
    station-day.  Recorded values that are null, NaN or infinite are left out.
    """
    live = readings.filter("ok").groupBy(STATION, utc_date(F.col("requested_at")).alias(DATE)).agg(*[F.avg(m).alias(m) for m in RECORDED])
    both = live.join(current.select(STATION, DATE, *RECORDED.values()), [STATION, DATE])
    compared = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("live"), F.col(column).alias("recorded"))
        for m, column in RECORDED.items()
    ]
    days = both.select(STATION, F.inline(F.array(*compared))).filter(F.col("live").isNotNull() & (F.abs("recorded") < float("inf")))
    means = days.groupBy(STATION, "measure").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("live").alias("live_mean"), F.avg("recorded").alias("recorded_mean")
    )
    ratio = F.when(F.col("recorded_mean") != 0, F.col("live_mean") / F.col("recorded_mean"))
    return means.select("*", (F.col("live_mean") - F.col("recorded_mean")).alias("bias"), ratio.alias("ratio"))
