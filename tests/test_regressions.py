"""Cases that once gave lost rows or wrong figures."""

import datetime as dt
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aqframe.operators import drivers
from aqframe.operators.arima import arima_by_series, fit_series
from aqframe.operators.cleaning import current_complete
from aqframe.operators.decompose import stl_by_series
from aqframe.operators.quality import validate_scenarios
from aqframe.operators.series import densify_daily, interpolate_linear
from aqframe.plans import current_table
from aqframe.plans.series import run_upsert_daily_observations
from aqframe.schema import MEASURES
from aqframe.sources.exports import read_observations
from aqframe.sources.weather import parse_replies
from aqframe.streaming import jobs
from tests.helpers import assert_same, spark_rows


def test_exports_with_odd_headers_all_load(spark, tmp_path):
    # Made-up exports: 70 columns, unnamed columns, and quoted names that hold commas.
    names = ["date", *MEASURES, "sensor_count", "station_code"]
    wide = [f"c{i}" for i in range(70 - len(names))]
    (tmp_path / "wide.csv").write_text(",".join(wide + names) + "\n" + ",".join(["1"] * len(wide) + ["2020-01-01", *["2.5"] * 10, "3", "A"]) + "\n")
    (tmp_path / "unnamed.csv").write_text(",".join(["", "", *names]) + "\n" + ",".join(["1", "2", "2020-01-01", *["2.5"] * 10, "3", "B"]) + "\n")
    quoted = ['"unit, place"', *(f'"{n}"' for n in names)]
    (tmp_path / "quoted.csv").write_text(",".join(quoted) + "\n" + ",".join(['"a, ""b"""', "2020-01-01", *["2.5"] * 10, "3", "C"]) + "\n")
    (tmp_path / "text.csv").write_text(",".join(names) + "\n" + ",".join(["2020-01-01", *["high"] * 10, "3", "D"]) + "\n")
    rows, rejected = read_observations(spark, str(tmp_path))
    assert sorted((r.station_code, r.date, r.pm25_mean, r.sensor_count) for r in rows.collect()) == [
        (code, dt.date(2020, 1, 1), 2.5, 3) for code in "ABC"
    ]
    assert rejected.count() == 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.run_stream_daily_loads, "daily_obs"),
        (jobs.run_stream_exceedance_monitor, "daily_obs"),
        (jobs.run_stream_band_alerts, "daily_obs"),
        (jobs.run_stream_weather_conditions, "weather_replies"),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, job, table):
    folder = tmp_path / "tables"
    folder.mkdir()
    for other in {"stations", "cities"}:
        shutil.copyfile(f"{sf0001}/{other}.parquet", folder / f"{other}.parquet")
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    first, second = (rows.where(F.pmod(F.xxhash64("station_id"), F.lit(2)) == half) for half in (0, 1))
    first.repartition(2).write.parquet(f"{folder}/{table}.parquet")
    job(spark, str(folder), out_dir=str(tmp_path / "parts"))
    second.repartition(2).write.mode("append").parquet(f"{folder}/{table}.parquet")
    expected = job(spark, sf0001, out_dir=str(tmp_path / "whole"))
    assert expected.count() > 0
    assert_same(spark_rows(job(spark, str(folder), out_dir=str(tmp_path / "parts"))), spark_rows(expected))


def _halves(spark, tables_dir, tmp_path):
    rows = spark.read.parquet(f"{tables_dir}/daily_obs.parquet")
    for half in (0, 1):
        rows.where(F.pmod(F.xxhash64("date"), F.lit(2)) == half).write.parquet(str(tmp_path / f"in{half}" / "daily_obs.parquet"))
    return [str(tmp_path / f"in{half}") for half in (0, 1)]


def test_a_named_table_gathers_batches_from_all_folders(spark, sf0001, tmp_path):
    for folder in _halves(spark, sf0001, tmp_path):
        gathered = run_upsert_daily_observations(spark, folder, out_dir=str(tmp_path / "out"))
    whole = run_upsert_daily_observations(spark, sf0001, out_dir=str(tmp_path / "whole"))
    assert_same(spark_rows(gathered), spark_rows(whole))


def test_a_merge_stopped_while_swapping_loses_nothing(spark, sf0001, tmp_path, monkeypatch):
    first, second = _halves(spark, sf0001, tmp_path)
    out = str(tmp_path / "out")
    run_upsert_daily_observations(spark, first, out_dir=out)
    path = next(os.path.join(d, "current") for d, names, _ in os.walk(out) if "current" in names)
    write = current_table._write

    def stop(df, target, dynamic):
        if dynamic:  # as if the process died after the first month was removed
            shutil.rmtree(min(p.path for p in os.scandir(path) if p.is_dir()))
            raise KeyboardInterrupt
        write(df, target, dynamic)

    monkeypatch.setattr(current_table, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        run_upsert_daily_observations(spark, second, out_dir=out)
    monkeypatch.setattr(current_table, "_write", write)
    resumed = run_upsert_daily_observations(spark, second, out_dir=out)
    whole = run_upsert_daily_observations(spark, sf0001, out_dir=str(tmp_path / "whole"))
    assert_same(spark_rows(resumed), spark_rows(whole))


def test_a_forecast_after_a_gap_does_not_know_its_day():
    random = np.random.default_rng(1)
    dates = pd.date_range("2024-01-01", periods=200).date
    values = 10 + np.cumsum(random.normal(size=200)) * 0.3

    def forecast(last):
        own = values.copy()
        own[180] = last
        own[150:180] = np.interp(np.arange(150, 180), [149, 180], [own[149], own[180]])  # days 150 to 179 are missing
        frame = pd.DataFrame({"station_id": 1, "date": dates, "value": own, "is_filled": [150 <= i < 180 for i in range(200)]})
        for cutoff in (dates[140], dates[160]):
            rows = fit_series(frame, cutoff)
            yield rows[rows.date == dates[180]].predicted.item()

    assert list(forecast(10.0)) == list(forecast(110.0))


@pytest.mark.parametrize("stuck", [1013.2, 0.1, 1e-7, 98765.4321])
def test_constant_columns_have_no_statistics(spark, stuck):
    random = np.random.default_rng(3)
    rows = [(1, float(a), float(b), stuck, 2 * float(a) + 1) for a, b in random.normal(size=(701, 2))]
    frame = spark.createDataFrame(rows, "station_id long, y double, x double, s double, line double").repartition(7)
    assert {r.r for r in drivers.correlation_matrix(frame, ["y", "s"]).collect() if "s" in (r.var_x, r.var_y)} == {None}
    fits = {r.driver: r for r in drivers.line_fits(frame, ["x", "s"], "y").collect()}
    assert fits["s"].slope is fits["s"].intercept is fits["s"].r is None and fits["x"].slope is not None
    tests = {r.driver: r for r in drivers.driver_significance(frame, ["s", "line"], "y").collect()}
    assert tests["s"].r is None and tests["line"].fisher_z is None and tests["line"].r == pytest.approx(1)
    assert {r.coef for r in drivers.ols_fit(frame, "y", ["x", "s"]).collect()} == {None}
    plain = drivers.partial_correlation(frame, "y", "x", []).first().partial_r
    assert drivers.partial_correlation(frame, "y", "x", ["s"]).first().partial_r == pytest.approx(plain)


def test_unused_measures_do_not_cross_the_shuffle(spark, sf0001):
    kept = current_complete(spark.read.parquet(f"{sf0001}/daily_obs.parquet"), ["pm25_mean"]).select("station_id", "date", "pm25_mean")
    below = kept._jdf.queryExecution().optimizedPlan().toString().partition("Window [")[2]
    shuffled = next(line for line in below.splitlines() if "Project [" in line)
    assert "pm25_mean#" in shuffled.partition("((")[0]
    assert not any(f"{name}#" in shuffled.partition("((")[0] for name in ("pressure", "o3_mean", "temp_avg"))


def test_infinite_values_stop_neither_forecasts_nor_decomposition(spark):
    random = np.random.default_rng(5)
    start = dt.date(2022, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), float(10 + random.normal())) for s in (1, 2) for i in range(900)]
    odd = {(1, 100): float("inf"), (1, 880): float("-inf")}
    rows = [(s, d, odd.get((s, (d - start).days), v)) for s, d, v in rows]
    series = interpolate_linear(spark.createDataFrame(rows, "station_id long, date date, pm25_mean double"))
    found = arima_by_series(series, "2024-05-01").filter("kind = 'forecast'").toPandas()
    assert (found.groupby("station_id").size() == 900 - 852).all() and np.isfinite(found.predicted).all()
    parts = stl_by_series(series).toPandas()
    assert len(parts) == 1800 and np.isfinite(parts.trend).all() and np.isfinite(parts.seasonal).all()
    assert (~np.isfinite(parts.resid)).sum() == 2


@pytest.mark.parametrize(
    ("body", "temp"),
    [
        ('{"current": {"temperature_2m": 3}} trailing', None),
        ('{"current": {"temperature_2m": 3}}}', None),
        ('{"current": {"temperature_2m": 3}}]', None),
        ('{"current": {"temperature_2m": 3}}] }', None),
        ('{"current": {"temperature_2m": 3}}, {}', None),
        ('{"current": {"temperature_2m": 3}}, "x": 1', None),
        ('{"units": 1, "current": {"temperature_2m": 3}, "units": 2}', 3.0),
        ('{"current": {"x": 1, "temperature_2m": 3, "x": {"y": 1, "y": 2}}}', 3.0),
        ('{"x": 1, "x": NaN}', None),
        (' {"current": {"temperature_2m": 3}} \n', 3.0),
        ("{}", 12.0),
        ("", None),
        ("[{}]", None),
    ],
)
def test_weather_bodies_count_as_a_whole(spark, body, temp):
    replies = spark.createDataFrame([(1, 200, body)], "reply_id long, status int, body string")
    found = parse_replies(replies).first()
    assert (found.ok, found.temp) == (temp is not None, temp)
    assert (found.error is None) == found.ok


@pytest.mark.parametrize("fill", [densify_daily, interpolate_linear])
def test_a_repeated_date_stops_the_job_and_names_the_series(spark, fill):
    rows = [(7, dt.date(2024, 1, 1), 1.0), (7, dt.date(2024, 1, 3), 2.0), (7, dt.date(2024, 1, 3), 2.5)]
    frame = spark.createDataFrame(rows, "station_id long, date date, pm25_mean double")
    with pytest.raises(Exception, match="two rows on 2024-01-03 in the series of station_id 7"):
        fill(frame).collect()
