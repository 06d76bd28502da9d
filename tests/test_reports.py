import numpy as np
import pytest

from aqframe.operators.decompose import stl
from aqframe.plans import reports as jobs


def test_stl_recovers_planted_parts_and_keeps_spike_out_of_trend():
    n = 3 * 365 + 40
    t = np.arange(n)
    rng = np.random.default_rng(5)
    trend = 30.0 - 0.004 * t
    season = 4.0 * np.sin(2 * np.pi * t / 365)
    y = trend + season + rng.normal(scale=0.3, size=n)
    y[600] += 50.0
    T, S, R = stl(y)
    assert np.allclose(T + S + R, y)
    assert np.abs(T - trend).max() < 0.5
    assert abs(T[600] - trend[600]) < 0.5
    assert np.abs((S - season)[365:-365]).mean() < 0.5


def test_stl_job_covers_eligible_stations(spark, sf001):
    from aqframe.plans.series import run_interpolate_gaps, run_stl_eligible_series

    got = jobs.run_stl_decompose(spark, sf001)
    eligible = {r.station_id for r in run_stl_eligible_series(spark, sf001).collect()}
    rows = got.collect()
    assert {r.station_id for r in rows} == eligible
    assert all(abs(r.trend + r.seasonal + r.resid - r.observed) < 1e-9 for r in rows)
    sid = sorted(eligible)[0]
    filled = {r.date: r.value for r in run_interpolate_gaps(spark, sf001).filter(f"station_id = {sid}").collect()}
    mine = {r.date: r.observed for r in rows if r.station_id == sid}
    assert all(filled[d] == v for d, v in mine.items())
