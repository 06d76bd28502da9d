import math

import numpy as np
import pytest

from aqframe.operators import drivers as D
from aqframe.plans import drivers as jobs
from aqframe.plans.oracles import sql_text
from tests.helpers import check_against_sql


@pytest.mark.parametrize("name", ["drivers_report", "driver_significance"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_driver_job_matches_sql(spark, request, name, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    if name == "drivers_report":
        df = jobs.run_drivers_report(spark, tables_dir, out_dir=str(tmp_path))
    else:
        df = jobs.run_driver_significance(spark, tables_dir)
    check_against_sql(df, tables_dir, sql_text(name), rel=1e-7, abs_=1e-7)


def test_sample_size_and_repeatability(spark, sf001):
    a = jobs.run_sample_driver_rows(spark, sf001)
    b = jobs.run_sample_driver_rows(spark, sf001).repartition(5)
    ra = sorted((r.station_id, r.date) for r in a.collect())
    rb = sorted((r.station_id, r.date) for r in b.collect())
    assert ra == rb
    from aqframe.plans.daily import clean_daily

    counts = {r.station_id: r["count"] for r in clean_daily(spark, sf001, ["pm25_mean"]).groupBy("station_id").count().collect()}
    got = {}
    for s, _ in ra:
        got[s] = got.get(s, 0) + 1
    assert got == {s: min(600, c) for s, c in counts.items()}
    assert len(set(ra)) == len(ra)


@pytest.mark.parametrize("rows", [599, 600, 601])
def test_sample_caps_at_n(spark, rows):
    import datetime as dt

    data = [(1, dt.date(2018, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(rows)]
    df = spark.createDataFrame(data, "station_id long, date date, pm25_mean double")
    assert D.sample_rows(df, 600).count() == min(rows, 600)


def test_line_fit_known_answer(spark):
    import datetime as dt

    pts = [(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)]
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, i + 1), y, x, 7.0) for i, (x, y) in enumerate(pts)], "station_id long, date date, pm25_mean double, no2_mean double, so2_mean double"
    )
    fits = D.line_fits(df, ["no2_mean", "so2_mean"]).collect()
    by = {r.driver: r for r in fits}
    assert by["no2_mean"].slope == pytest.approx(2.0) and by["no2_mean"].intercept == pytest.approx(1.0) and by["no2_mean"].r == pytest.approx(1.0)
    assert by["so2_mean"].slope is None and by["so2_mean"].intercept is None and by["so2_mean"].r is None
    line = D.trendline(D.line_fits(df, ["no2_mean"])).orderBy("point").collect()
    assert len(line) == 100 and (line[0].x, line[0].y) == (0.0, 1.0) and line[-1].x == 2.0 and line[-1].y == pytest.approx(5.0)


def test_line_fit_matches_numpy_on_sample(spark, sf001):
    sample = jobs.run_sample_driver_rows(spark, sf001).toPandas()
    fits = {(r.station_id, r.driver): r for r in jobs.run_driver_line_fit(spark, sf001).collect()}
    for (sid, drv), r in list(fits.items())[:20]:
        g = sample[sample.station_id == sid]
        x, y = g[drv].to_numpy(), g.pm25_mean.to_numpy()
        slope, icept = np.polyfit(x, y, 1)
        assert r.n == len(g)
        assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert r.intercept == pytest.approx(icept, rel=1e-6, abs=1e-9)
        assert r.r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-6)


def _planted(spark, n=400, collinear=False):
    import datetime as dt

    rng = np.random.default_rng(3)
    cols = ["no2_mean", "so2_mean", "co_mean", "pm10_mean", "o3_mean", "temp_avg", "wind_speed", "pressure", "precipitation"]
    X = rng.normal(size=(n, 9)) * [5, 1, 0.1, 8, 10, 6, 4, 9, 2] + [20, 3, 0.4, 25, 40, 10, 12, 1010, 1]
    if collinear:
        X[:, 3] = 2 * X[:, 0] + 1
    beta = np.array([0.3, -0.5, 4.0, 0.2, 0.05, -0.1, -0.3, 0.02, 0.1])
    y = 2.0 + X @ beta + rng.normal(scale=0.01, size=n)
    rows = [(1, dt.date(2017, 1, 1) + dt.timedelta(days=i), float(y[i]), *map(float, X[i])) for i in range(n)]
    schema = "station_id long, date date, pm25_mean double, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema), beta, cols


def test_ols_recovers_planted_relation(spark):
    df, beta, cols = _planted(spark)
    out = {r.term: r for r in D.ols_fit(df, "pm25_mean", cols).collect()}
    assert out["intercept"].coef == pytest.approx(2.0, abs=0.05)
    for c, b in zip(cols, beta):
        assert out[c].coef == pytest.approx(b, abs=0.01)
    assert out["intercept"].r2 > 0.99 and out["intercept"].n == 400


def test_ols_singular_design_gives_null(spark):
    df, _, cols = _planted(spark, collinear=True)
    out = D.ols_fit(df, "pm25_mean", cols).collect()
    assert all(r.coef is None and r.r2 is None for r in out)


def test_partial_correlation_equals_residual_correlation(spark, sf001):
    from aqframe.plans.daily import clean_daily

    got = {r.station_id: r for r in jobs.run_partial_correlation_no2(spark, sf001).collect()}
    pdf = clean_daily(spark, sf001, ["pm25_mean", "no2_mean", "temp_avg", "wind_speed", "pressure"]).toPandas()
    for sid, g in pdf.groupby("station_id"):
        if len(g) <= 5:
            assert got[sid].partial_r is None
            continue
        Z = np.column_stack([np.ones(len(g)), g.temp_avg, g.wind_speed, g.pressure])
        ry = g.pm25_mean - Z @ np.linalg.lstsq(Z, g.pm25_mean, rcond=None)[0]
        rx = g.no2_mean - Z @ np.linalg.lstsq(Z, g.no2_mean, rcond=None)[0]
        expected = np.corrcoef(rx, ry)[0, 1]
        assert got[sid].n == len(g)
        assert got[sid].partial_r == pytest.approx(expected, abs=1e-8)


def test_normal_tail_within_tolerance(spark):
    from pyspark.sql import functions as F

    from aqframe.functions.stats import normal_two_sided_p

    zs = [0.0, 0.5, 1.0, 1.96, 2.5, -3.0, 5.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(normal_two_sided_p(F.col("z")).alias("p")).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_partial_correlation_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    check_against_sql(jobs.run_partial_correlation_no2(spark, tables_dir), tables_dir, sql_text("partial_correlation_no2"), rel=1e-6, abs_=1e-8)
