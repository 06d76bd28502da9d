import pytest

from aqframe.plans import quality as jobs

QUALITY_JOBS = {
    "data_completeness": jobs.run_data_completeness,
    "delivery_audit": jobs.run_delivery_audit,
    "ratification_impact": jobs.run_ratification_impact,
    "station_reference_check": jobs.run_station_reference_check,
    "validate_scenarios": jobs.run_validate_scenarios,
    "parse_weather_replies": jobs.run_parse_weather_replies,
    "weather_reply_health": jobs.run_weather_reply_health,
    "live_conditions": jobs.run_live_conditions,
    "latest_station_status": jobs.run_latest_station_status,
}


def test_failed_replies_carry_a_reason(spark, sf001):
    df = jobs.run_parse_weather_replies(spark, sf001)
    bad = df.filter("NOT ok").collect()
    assert bad and all(r.error for r in bad) and all(r.temp is None for r in bad)
    assert all(r.error is None for r in df.filter("ok").collect())


def test_weather_reply_known_cases(spark):
    from aqframe.sources.weather import parse_replies

    # Replies below are made up for the test.
    cases = [
        (200, '{"current":{"temperature_2m":8.26,"wind_speed_10m":10,"surface_pressure":1001.04}}', (True, 8.3, 36.0, 1001.0)),
        (200, '{"current":{"temperature_2m":3}}', (True, 3.0, 16.2, 1013.0)),
        (200, "{}", (True, 12.0, 16.2, 1013.0)),
        (200, '{"current":{"temperature_2m":null}}', (False, None, None, None)),
        (200, '{"current":{"temperature_2m":"8"}}', (False, None, None, None)),
        (200, '{"current":null}', (False, None, None, None)),
        (200, "not json", (False, None, None, None)),
        (503, "{}", (False, None, None, None)),
        (200, '{"current": {"temperature_2m": 0.15,\n "surface_pressure": 1013}}', (True, 0.1, 16.2, 1013.0)),
        (200, '{"current":{"temperature_2m":1', (False, None, None, None)),
    ]
    df = spark.createDataFrame([(i, 1, s, b) for i, (s, b, _) in enumerate(cases)], "reply_id long, station_id long, status int, body string")
    got = {r.reply_id: (r.ok, r.temp, r.wind, r.press) for r in parse_replies(df).collect()}
    for i, (_, _, want) in enumerate(cases):
        assert got[i] == want, (i, got[i], want)


def test_rounding_by_exact_binary_value(spark):
    from pyspark.sql import functions as F

    from aqframe.functions.rounding import round_half_even, round_like_python

    xs = [0.15, 0.25, 2.45, 15.05, -0.04, 35.05]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_like_python(F.col("x"))).collect()]
    assert got == [round(x, 1) for x in xs]
    pct = spark.createDataFrame([(1, 16), (2, 5)], "a long, n long").select(round_half_even(F.col("a") / F.col("n") * F.lit(100.0), 1)).collect()
    assert [r[0] for r in pct] == [6.2, 40.0]


def test_retry_buckets_match_a_plain_scan(spark):
    import datetime as dt

    from aqframe.operators.quality import weather_reply_health

    t0 = dt.datetime(2024, 1, 31, 23, 58, 30)
    offsets = [0, 59, 60, 60, 121, 180.5, 240.5, 300, 300, 420, 481, 541, 5000]
    rows = [(i, 7, t0 + dt.timedelta(seconds=s), 200, True) for i, s in enumerate(offsets)]
    rows += [(100, 8, t0, 500, False), (101, 8, t0 + dt.timedelta(seconds=61), 200, False)]
    df = spark.createDataFrame(rows, "reply_id long, station_id long, requested_at timestamp, status int, ok boolean")
    got = {(r.station_id, r.month): r for r in weather_reply_health(df).collect()}
    expected = {}
    for sid in (7, 8):
        mine = sorted((r for r in rows if r[1] == sid), key=lambda r: (r[2], r[0]))
        prev = None
        for r in mine:
            month = r[2].date().replace(day=1)
            retry = prev is not None and (r[2] - prev).total_seconds() <= 60
            e = expected.setdefault((sid, month), [0, 0])
            e[0] += 1
            e[1] += int(retry)
            prev = r[2]
    assert {k: (v.replies, v.retries) for k, v in got.items()} == {k: tuple(v) for k, v in expected.items()}
    assert got[(8, dt.date(2024, 1, 1))].http_errors == 1


def test_late_delivery_profile_against_numpy(spark, sf001):
    import math

    import numpy as np

    from aqframe.sources.tables import read_table

    got = {r.source: r for r in jobs.run_late_delivery_profile(spark, sf001).collect()}
    pdf = read_table(spark, sf001, "daily_obs").select("source", "date", "loaded_at").toPandas()
    pdf["hours"] = (pdf.loaded_at - pdf.date.astype("datetime64[ns]")).dt.total_seconds() / 3600.0
    assert set(got) == set(pdf.source)
    for source, g in list(pdf.groupby("source"))[:200]:
        r = got[source]
        h = np.sort(g.hours.to_numpy())
        assert r.rows == len(h)
        assert r.on_time_pct == pytest.approx(100.0 * (h < 72).sum() / len(h))
        assert r.max_delay_hours == pytest.approx(h.max(), abs=1e-6)
        target = math.ceil(0.5 * len(h))
        ranks = [i + 1 for i, x in enumerate(h) if abs(x - r.median_delay_hours) < 1e-6]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(h))
