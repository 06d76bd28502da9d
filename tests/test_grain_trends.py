import datetime as dt
import itertools
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from aqframe.operators import grain_trends
from aqframe.operators.grain_trends import median_slope, trend_by_grain
from aqframe.plans.evaluation import run_mann_kendall_trend, run_trend_by_grain


def plain_trends(rows):
    """All pairs compared, in plain Python: grain to (n, S, variance, slope)."""
    months, years = defaultdict(list), defaultdict(list)
    for date, value in rows:
        months[date.year * 12 + date.month - 1].append(value)
        years[date.year].append(value)
    month = [(m, statistics.fmean(v), m % 12) for m, v in months.items()]
    series = {
        "day": [(d.toordinal(), v, 0) for d, v in rows],
        "month": [(t, v, 0) for t, v, _ in month],
        "season": month,
        "year": [(y, statistics.fmean(v), 0) for y, v in years.items()],
    }
    units = {"day": 365.25, "month": 12, "season": 12, "year": 1}
    for grain, values in series.items():
        if len(values) < 3:
            continue
        s, slopes = 0, []
        for (t, x, a), (u, y, b) in itertools.combinations(sorted(values), 2):
            if a == b:
                step = 0 if abs(y - x) < 1e-9 else y - x
                s += (step > 0) - (step < 0)
                slopes.append(step / ((u - t) / units[grain]))
        var = 0
        for part in {a for _, _, a in values}:
            own = [round(v, 7) for _, v, a in values if a == part]
            n = len(own)
            var += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(own).values())) / 18
        yield grain, (len(values), s, var, statistics.median(slopes) if slopes else None)


def test_trends_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(2)
    start = dt.date(2019, 11, 20)
    series = {}
    for station, (days, step) in enumerate([(900, 1), (40, 1), (3, 1), (2, 1), (30, 40), (5, 400)]):
        values = (random.normal(size=days) + np.arange(days) / 300).round(1)
        series[station] = [(start + dt.timedelta(days=i * step), float(v)) for i, v in enumerate(values)]
    rows = [(s, d, v) for s, own in series.items() for d, v in own]
    odd = [(0, start - dt.timedelta(days=1), float("inf")), (1, start - dt.timedelta(days=1), None), (9, start, 1.0)]
    frame = spark.createDataFrame(rows + odd, "station_id long, date date, pm25_mean double").repartition(7)
    found = defaultdict(dict)
    for r in trend_by_grain(frame).collect():
        found[r.station_id][r.grain] = (r.n, r.s, r.var_s, r.sen_slope)
    for station, own in series.items():
        expected = dict(plain_trends(own))
        assert found[station].keys() == expected.keys()
        for grain, values in expected.items():
            assert found[station][grain] == pytest.approx(values, abs=1e-9), (station, grain)


def test_yearly_grain_agrees_with_the_yearly_test(spark, sf001):
    yearly = {r.station_id: (r.n_years, r.s, r.var_s, r.verdict) for r in run_mann_kendall_trend(spark, sf001).collect()}
    found = run_trend_by_grain(spark, sf001).filter("grain = 'year'").collect()
    assert {r.station_id: (r.n, r.s, r.var_s, r.verdict) for r in found} == yearly


def test_median_of_more_slopes_than_are_held(monkeypatch):
    random = np.random.default_rng(1)
    for values in (random.normal(size=700), np.repeat([0.0, 1.0], 350), np.arange(700) % 3.0):
        times = np.cumsum(random.integers(1, 4, size=700))
        parts = [(times, values, 365.25), (times[:9], values[:9], 365.25)]
        whole = median_slope(parts)
        with monkeypatch.context() as patch:
            patch.setattr(grain_trends, "HELD_SLOPES", 5_000)
            assert median_slope(parts) == whole
