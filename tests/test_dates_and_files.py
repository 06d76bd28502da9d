import datetime as dt

import pytest

from aqframe.operators.cleaning import calendar_parts, chronological_index, drop_incomplete, parse_dates
from aqframe.sources.exports import read_observations


def test_dates_blank_is_null_and_malformed_fails(spark):
    df = spark.createDataFrame([("2020-01-03",), ("",), (None,)], "date string")
    got = [r.date for r in parse_dates(df).collect()]
    assert got == [dt.date(2020, 1, 3), None, None]
    bad = spark.createDataFrame([("not-a-date",)], "date string")
    with pytest.raises(Exception):
        parse_dates(bad).collect()


def test_messy_export_file_cleans_to_expected_rows(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up export: padded header names, a missing-value token, an empty cell in an unread column, a blank date.
    (folder / "a.csv").write_text(
        " date , pm25_mean ,sensor_count,unused,station_code,pm10_mean,no2_mean,so2_mean,co_mean,o3_mean,temp_avg,wind_speed,pressure,precipitation\n"
        "2020-01-03,7.5,2,1,S1,1,1,1,1,1,1,1,1,1\n"
        "2020-01-01,5.0,0,1,S1,1,1,1,1,1,1,1,1,1\n"
        "2020-01-02,NA,1,1,S1,1,1,1,1,1,1,1,1,1\n"
        "2020-01-04,9.0,1,,S1,1,1,1,1,1,1,1,1,1\n"
        ",4.0,1,1,S1,1,1,1,1,1,1,1,1,1\n"
    )
    clean, rejected = read_observations(spark, str(folder))
    rows = sorted((r.date, r.row_index, r.sensor_count) for r in clean.collect())
    assert rows == [(dt.date(2020, 1, 1), 0, 0), (dt.date(2020, 1, 3), 1, 2)]
    assert rejected.count() == 0
    assert [r.date for r in clean.filter("sensor_count > 0").collect()] == [dt.date(2020, 1, 3)]
    with pytest.raises(FileNotFoundError):
        read_observations(spark, str(tmp_path / "missing"))


def test_clean_steps_compose(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2), 1.0), (1, dt.date(2020, 1, 1), float("nan")), (1, dt.date(2020, 1, 3), float("inf"))],
        "station_id long, date date, pm25_mean double",
    )
    kept = drop_incomplete(df, ["pm25_mean"])
    out = chronological_index(calendar_parts(kept)).orderBy("date").collect()
    assert [(r.row_index, r.year, r.month) for r in out] == [(0, 2020, 1), (1, 2020, 1)]
