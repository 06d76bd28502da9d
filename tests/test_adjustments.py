"""Backfilled days and yearly means without the effects of weather."""

import datetime as dt

import numpy as np

from aqframe.operators.adjusted_trend import WEATHER, year_effects
from aqframe.operators.backfill import VALUES, agreed_days, match_stations
from aqframe.plans.drivers import run_weather_adjusted_trend
from aqframe.plans.series import run_backfill_from_exports, run_drop_incomplete_days, run_load_observation_files


def test_adjusted_means_equal_a_plain_fit_of_all_effects(spark, sf0001):
    days = run_drop_incomplete_days(spark, sf0001).select("station_id", "date", "pm25_mean", *WEATHER).toPandas()
    got = run_weather_adjusted_trend(spark, sf0001).toPandas()
    assert not got.duplicated(["station_id", "year"]).any()
    assert got["adjusted_mean"].notna().any()
    for station, rows in days.groupby("station_id"):
        mine = got[got["station_id"] == station].sort_values("year")
        years, months = (np.array([getattr(d, part) for d in rows["date"]]) for part in ("year", "month"))
        assert mine["year"].tolist() == sorted(set(years))
        assert mine["n_days"].sum() == len(rows)
        if mine["adjusted_mean"].isna().any():
            continue
        by_year = years[:, None] == np.unique(years)
        design = np.column_stack([by_year, months[:, None] == np.arange(2, 13), rows[WEATHER] - rows[WEATHER].mean()])
        fitted = np.linalg.lstsq(design.astype(float), rows["pm25_mean"], rcond=None)[0][: len(mine)]
        fitted += rows["pm25_mean"].mean() - (by_year @ fitted).mean()
        assert np.allclose(mine["adjusted_mean"], fitted, atol=1e-6)
        if len(mine) > 1:
            assert np.allclose(mine["slope"], np.polyfit(mine["year"] - 2000, fitted, 1)[0], atol=1e-6)
        else:
            assert mine["slope"].isna().all()


def test_planted_year_effects_are_found_or_left_open():
    rng = np.random.default_rng(1)
    years, months = np.repeat([2020, 2021, 2022], 360), np.tile(np.repeat(np.arange(1, 13), 30), 3)
    weather = rng.normal(size=(1080, 4))
    weather[:, 2] = 1013.2  # a stuck sensor has no influence
    pm25 = np.array([10.0, 12.0, 9.0])[years - 2020] + months * 0.5 + weather[:, 0] * 2
    effects = year_effects(pm25, years, months, weather)
    assert np.allclose(np.diff(effects), [2, -3])
    # Each year covers months of its own, so years and months cannot be told apart.
    apart = (months - 1) // 4 == years - 2020
    assert year_effects(pm25[apart], years[apart], months[apart], weather[apart]) is None
    assert np.allclose(year_effects(pm25[:20], years[:20], months[:20], weather[:20]), pm25[:20].mean())


def test_backfill_keeps_every_delivered_row_and_adds_agreed_export_days(spark, sf001, tmp_path):
    got = {(r.station_id, r.date): r for r in run_backfill_from_exports(spark, sf001, str(tmp_path)).collect()}
    delivered = {(r.station_id, r.date): r for r in run_drop_incomplete_days(spark, sf001).collect()}
    stations: dict = {}
    for row in spark.read.parquet(f"{sf001}/stations.parquet").collect():
        stations.setdefault(row.station_code, []).append(row.station_id)
    exported: dict = {}
    for row in run_load_observation_files(spark, sf001, str(tmp_path / "again")).collect():
        if len(stations.get(row.station_code, [])) == 1:
            exported.setdefault((stations[row.station_code][0], row.date), set()).add(tuple(row[v] for v in VALUES))
    added = {key: values for key, values in exported.items() if key not in delivered and len(values) == 1}
    assert set(got) == set(delivered) | set(added)
    for key, row in got.items():
        expected = tuple(delivered[key][v] for v in VALUES) if key in delivered else next(iter(added[key]))
        assert tuple(row[v] for v in VALUES) == expected
        assert row.origin == ("delivered" if key in delivered else "export")


def test_export_rows_without_one_station_or_in_conflict_are_set_aside(spark):
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "station_code string, date date, " + ", ".join(f"{v} double" for v in VALUES)
    rows = [("A", day, *[1.0] * 11), ("A", day, *[1.0] * 11), ("A", other, *[1.0] * 11), ("A", other, *[2.0] * 11)]
    rows += [("twice", day, *[1.0] * 11), ("unknown", day, *[1.0] * 11), (None, day, *[1.0] * 11)]
    stations = spark.createDataFrame([(1, "A"), (2, "twice"), (3, "twice"), (4, None)], "station_id long, station_code string")
    matched, unmatched = match_stations(spark.createDataFrame(rows, schema), stations)
    usable, conflicts = agreed_days(matched)
    assert [(r.station_id, r.date) for r in usable.collect()] == [(1, day)]
    assert [(r.station_id, r.date, r.n_rows) for r in conflicts.collect()] == [(1, other, 2)]
    assert sorted(str(r.station_code) for r in unmatched.collect()) == ["None", "twice", "unknown"]
