"""Completing the daily table from raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.schema import DATE, MEASURES, STATION

VALUES = [*MEASURES, "sensor_count"]


def match_stations(exported: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Export rows with the ``station_id`` of the one station that has their code, and the rows without such a station."""
    codes = stations.filter("station_code is not null").groupBy("station_code").agg(F.min(STATION).alias(STATION), F.count("*").alias("_n"))
    known = codes.filter("_n = 1").drop("_n")
    return exported.join(known, "station_code"), exported.join(known, "station_code", "left_anti")


def agreed_days(matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per station-day whose export rows all agree, and the station-days whose rows differ."""
    values = F.struct(*VALUES)
    days = matched.groupBy(STATION, DATE).agg(F.min(values).alias("_least"), F.max(values).alias("_most"), F.count("*").alias("n_rows"))
    agree = F.col("_least") == F.col("_most")
    return days.filter(agree).select(STATION, DATE, "_least.*"), days.filter(~agree).select(STATION, DATE, "n_rows")


def backfilled(delivered: DataFrame, usable: DataFrame) -> DataFrame:
    """Delivered rows, and export rows of the station-days that have none."""
    columns = [STATION, DATE, *VALUES]
    missing = usable.join(delivered.select(STATION, DATE), [STATION, DATE], "left_anti")
    return delivered.select(*columns, F.lit("delivered").alias("origin")).unionByName(
        missing.select(*columns, F.lit("export").alias("origin"))
    )
