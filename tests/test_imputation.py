"""Missing days and measures estimated from all stations."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aqframe.operators import imputation
from aqframe.operators.cleaning import latest_versions
from aqframe.plans.series import run_fill_missing_days
from aqframe.schema import MEASURES

DAY = dt.date(2024, 1, 1)


@pytest.fixture
def store(tmp_path):
    def write(rows, name):
        rows.write.parquet(str(tmp_path / name))
        return rows.sparkSession.read.parquet(str(tmp_path / name))

    return write


def _tables(spark, rows):
    """Made-up days of (station, day number, PM2.5, temperature), all other measures null but for an infinite pressure."""
    schema = "station_id long, date date, " + ", ".join(f"{m} double" for m in MEASURES) + ", sensor_count int"
    full = [(s, DAY + dt.timedelta(d), pm, *[None] * 5, temp, None, math.inf, None, 2) for s, d, pm, temp in rows]
    return spark.createDataFrame(full, schema), spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "station_id long, city_code string")


def test_a_missing_day_follows_the_city(spark, store):
    # Stations 1 and 2 share each day's ups and downs, station 2 at twice the level; station 9 is not registered.
    wave = [10.0 * (1 + (7 * d % 10)) for d in range(60)]
    rows = [(s, d, level * wave[d], wave[d] - 50) for s, level in ((1, 1.0), (2, 2.0)) for d in range(60) if (s, d) != (2, 33)]
    rows += [(3, 0, float("nan"), None), (3, 2, -5.0, 1.0), (9, 5, None, None)]
    current, stations = _tables(spark, rows)
    got = {(r.station_id, (r.date - DAY).days): r for r in imputation.filled(imputation.with_estimates(imputation.all_days(current, stations), store)).collect()}
    assert set(got) == {(s, d) for s in (1, 2) for d in range(60)} | {(3, 0), (3, 1), (3, 2), (9, 5)}
    for s, d, pm, temp in rows:
        row = got[s, d]
        assert (row.pm25_mean == pm) == ("pm25_mean" not in row.filled) and (row.temp_avg == temp) == ("temp_avg" not in row.filled)
    gap = got[2, 33]
    assert gap.filled == ["pm25_mean", "temp_avg"] and gap.sensor_count == 0
    assert gap.pm25_mean == pytest.approx(2 * wave[33], rel=0.25) and gap.temp_avg == pytest.approx(wave[33] - 50, abs=8)
    assert got[3, 0].filled == ["pm25_mean", "temp_avg"] and got[3, 2].pm25_mean == -5.0
    assert all(r.no2_mean is None for r in got.values())
    assert all(math.isfinite(r.pm25_mean) and math.isfinite(r.temp_avg) for r in got.values())
    assert got[1, 0].pressure == math.inf and gap.pressure is None


def test_kept_rows_are_not_moved_again_for_a_trial(spark):
    current, stations = _tables(spark, [(s, d, 1.0 + d, None) for s in (1, 2, 3) for d in range(9)])
    days = imputation.all_days(current, stations).persist()
    try:
        assert days.count() == 27
        plan = imputation.for_trial(days)._jdf.queryExecution().executedPlan().toString()
        above, kept, _ = plan.partition("InMemoryTableScan")
        assert kept and "Window" in above and "Exchange" not in above
    finally:
        days.unpersist()


def test_no_rows(spark, store):
    current, stations = _tables(spark, [])
    assert imputation.filled(imputation.with_estimates(imputation.all_days(current, stations), store)).count() == 0


def test_the_whole_table_is_completed_better_than_by_interpolation(spark, sf001, tmp_path):
    days = run_fill_missing_days(spark, sf001, str(tmp_path))
    current = latest_versions(spark.read.parquet(f"{sf001}/daily_obs.parquet"))
    spans = current.groupBy("station_id").agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("n"))
    assert days.count() == days.select("station_id", "date").distinct().count() == spans.agg(F.sum("n")).first()[0]
    held = days.join(current.select("station_id", "date", *[F.col(m).alias(f"_{m}") for m in MEASURES]), ["station_id", "date"], "left")
    for m in MEASURES:
        given = F.col(f"_{m}").isNotNull() & ~F.isnan(f"_{m}")
        assert held.filter(given & ((F.col(m) != F.col(f"_{m}")) | F.array_contains("filled", m))).count() == 0
        estimated = held.filter(F.coalesce(~given, F.lit(True)))
        sound = F.array_contains("filled", m) & (F.abs(m) < math.inf) & ((F.col(m) >= 0) | F.lit(m == "temp_avg"))
        assert estimated.filter(~F.coalesce(sound, F.lit(False))).count() == 0
    errors = {r.measure: r for r in spark.read.parquet(str(tmp_path / "fill_missing_days" / "trial_errors")).collect()}
    assert set(errors) == set(MEASURES)
    assert errors["pm25_mean"].n > 1000 and errors["pm25_mean"].mae < 0.9 * errors["pm25_mean"].mae_interpolated
