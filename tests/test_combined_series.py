"""The trend analysis on combined series: by city, by another grouping, and over all stations."""

import os

import pytest
from pyspark.sql import functions as F

from aqframe.plans import reports, summaries
from tests.helpers import assert_same, spark_rows


def _stored(spark, folder, table, keys):
    found = spark.read.parquet(str(folder / "city_series_report" / table))
    return found.withColumnRenamed(keys[0], "station_id") if keys else found


@pytest.fixture(scope="module")
def own_city_each(spark, sf001, tmp_path_factory):
    """The tables with every station in a city of its own, named like the station."""
    folder = tmp_path_factory.mktemp("own_city")
    os.symlink(f"{sf001}/daily_obs.parquet", f"{folder}/daily_obs.parquet")
    stations = spark.read.parquet(f"{sf001}/stations.parquet")
    stations.withColumn("city_code", F.col("station_id").cast("string")).write.parquet(f"{folder}/stations.parquet")
    return str(folder)


def test_other_groupings_and_none(spark, sf0001, tmp_path):
    city = summaries.run_city_daily_composite(spark, sf0001).filter("year(date) between 2017 and 2025")
    by_city = reports.run_city_series_report(spark, sf0001, out_dir=str(tmp_path / "city"))
    assert_same(spark_rows(by_city.select("city_code", "date", "pm25")), spark_rows(city.select("city_code", "date", F.col("mean_pm25").alias("pm25"))))
    two = reports.run_city_series_report(spark, sf0001, by=["site_type", "city_code"], out_dir=str(tmp_path / "two"))
    assert two.columns == ["site_type", "city_code", "date", "pm25", "rolling_pm25", "trend", "seasonal", "resid"]
    assert two.count() >= by_city.count()
    whole = reports.run_city_series_report(spark, sf0001, by=[], out_dir=str(tmp_path / "none"))
    assert whole.columns == ["date", "pm25", "rolling_pm25", "trend", "seasonal", "resid"]
    assert whole.count() == by_city.select("date").distinct().count() == whole.filter("trend is not null").count()
    assert _stored(spark, tmp_path / "none", "mann_kendall_trend", []).count() == 1
    assert _stored(spark, tmp_path / "none", "arima_coefficients", []).count() == 7
