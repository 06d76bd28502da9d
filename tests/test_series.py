import datetime as dt

import pytest

from aqframe.operators import series as T
from aqframe.plans import series as jobs

SERIES_JOBS = {
    "drop_incomplete_days": jobs.run_drop_incomplete_days,
    "densify_daily_series": jobs.run_densify_daily_series,
    "interpolate_gaps": jobs.run_interpolate_gaps,
    "stl_eligible_series": jobs.run_stl_eligible_series,
    "latest_measured_rows": jobs.run_latest_measured_rows,
    "lookback_windows": jobs.run_lookback_windows,
    "pollution_episodes": jobs.run_pollution_episodes,
    "persistence_baseline_errors": jobs.run_persistence_baseline_errors,
    "publish_clean_daily": jobs.run_publish_clean_daily,
    "upsert_daily_observations": jobs.run_upsert_daily_observations,
    "station_outages": jobs.run_station_outages,
}


def D(day):
    return dt.date(2020, 1, 1) + dt.timedelta(days=day - 1)


def test_rolling_mean_counts_rows_not_days(spark):
    df = spark.createDataFrame([(1, D(1), 2.0), (1, D(2), 4.0), (1, D(5), 9.0), (1, D(6), 11.0)], "station_id long, date date, pm25_mean double")
    got = [r.rolling_pm25 for r in T.rolling_mean(df, n=3).orderBy("date").collect()]
    assert got == [2.0, 3.0, 5.0, 8.0]


def test_interpolation_fills_on_the_line(spark):
    df = spark.createDataFrame([(1, D(1), 1.0), (1, D(4), 7.0), (2, D(3), 5.0)], "station_id long, date date, pm25_mean double")
    got = [(r.station_id, r.value, r.is_filled) for r in T.interpolate_linear(df).orderBy("station_id", "date").collect()]
    assert got == [(1, 1.0, False), (1, 3.0, True), (1, 5.0, True), (1, 7.0, False), (2, 5.0, False)]


def test_history_threshold_is_731_rows(spark):
    rows = [(1, D(1) + dt.timedelta(days=i), 1.0) for i in range(730)] + [(2, D(1) + dt.timedelta(days=i), 1.0) for i in range(731)]
    df = spark.createDataFrame(rows, "station_id long, date date, pm25_mean double")
    assert [r.station_id for r in T.require_history(df, 731).collect()] == [2]


def test_short_history_gives_no_window(spark):
    rows = [(1, D(1) + dt.timedelta(days=i), 1.0, 2.0, 3.0, 4.0) for i in range(59)]
    rows += [(2, D(1) + dt.timedelta(days=2 * i), float(i), 2.0, 3.0, 4.0) for i in range(61)]
    df = spark.createDataFrame(rows, "station_id long, date date, pm25_mean double, temp_avg double, wind_speed double, pressure double")
    out = T.lookback_windows(T.latest_rows(df, 60), 60).collect()
    assert [r.station_id for r in out] == [2]
    window = out[0].window
    assert len(window) == 60 and window[0][0] == 1.0 and window[-1][0] == 60.0


def test_episode_needs_consecutive_days(spark):
    vals = [(1, 20.0), (2, 20.0), (3, 16.0), (4, 15.0), (5, 30.0), (6, 31.0), (8, 40.0), (9, 40.0), (10, 40.0), (11, 50.0)]
    df = spark.createDataFrame([(1, D(d), v) for d, v in vals], "station_id long, date date, pm25_mean double")
    got = sorted((r.start_date, r.n_days, r.peak_pm25) for r in T.high_runs(df).collect())
    assert got == [(D(1), 3, 20.0), (D(8), 4, 50.0)]


def test_calendar_lag_skips_gaps(spark):
    df = spark.createDataFrame([(1, D(1), 1.0), (1, D(2), 2.0), (1, D(4), 4.0)], "station_id long, date date, v double")
    got = [r.lag_1 for r in T.calendar_lag(df, "v", 1).orderBy("date").collect()]
    assert got == [None, 1.0, None]


def test_upsert_is_idempotent_and_order_free(spark, sf0001, tmp_path):
    from aqframe.plans.current_table import merge_batch, read_current
    from aqframe.sources.tables import read_table

    daily = read_table(spark, sf0001, "daily_obs")
    parts = daily.randomSplit([0.3, 0.3, 0.4], seed=7)
    once = str(tmp_path / "once")
    merge_batch(spark, once, daily)
    split = str(tmp_path / "split")
    for part in (parts[2], parts[0], parts[1], parts[0]):
        merge_batch(spark, split, part)
    a = sorted(map(tuple, read_current(spark, once).collect()), key=repr)
    b = sorted(map(tuple, read_current(spark, split).collect()), key=repr)
    assert len(a) == len(b) and repr(a) == repr(b)


def test_gaps_known_answer(spark):
    df = spark.createDataFrame([(1, D(1)), (1, D(2)), (1, D(5)), (1, D(6)), (1, D(20)), (2, D(3))], "station_id long, date date")
    got = sorted((r.station_id, r.start_date, r.end_date, r.n_days) for r in T.gaps(df).collect())
    assert got == [(1, D(3), D(4), 2), (1, D(7), D(19), 13)]
    assert [r.n_days for r in T.gaps(df, min_days=7).collect()] == [13]
