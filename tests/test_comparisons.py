"""Models compared two by two, and the live feed compared with the recorded weather."""

import datetime as dt
import json

import pytest

from aqframe.operators.evaluation import paired_model_test
from aqframe.operators.live_check import live_weather_check
from aqframe.plans import evaluation, quality
from aqframe.plans.oracles import sql_text
from aqframe.sources.weather import parse_replies
from tests.helpers import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job", [evaluation.run_paired_model_test, quality.run_live_weather_check])
def test_job_matches_sql(spark, request, job, folder):
    tables_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, tables_dir), tables_dir, sql_text(job.__name__.removeprefix("run_")), rel=1e-7, abs_=1e-7)


def _predictions(spark, rows):
    return spark.createDataFrame(rows, "station_id long, model string, date int, actual double, predicted double")


def test_pairs_of_models(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(s, m, d, 10.0, 10.0 + e * (1 + d % 3)) for s in (1, 2) for d in range(30) for m, e in (("good", 0.1), (" BAD\u00a0", 2.0))]
    rows += [(1, "good", 0, 10.0, 10.1)]  # an exact repeat
    rows += [(1, "good", 1, 10.0, 77.0)]  # a second value: the station-day drops out
    rows += [(1, "one day", 2, 10.0, 11.0), (1, "one day", 3, 10.0, inf), (1, "one day", 4, nan, 1.0), (1, "one day", 5, 10.0, None)]
    rows += [(9, "alone", 2, 10.0, 11.0)]
    rows += [(1, "steady", d, 5.1 + d, 6.1 + d) for d in range(40, 60)] + [(1, "steadier", d, 5.1 + d, 5.2 + d) for d in range(40, 60)]
    got = {(r.model_a, r.model_b): r for r in paired_model_test(_predictions(spark, rows)).collect()}
    assert set(got) == {("bad", "good"), ("bad", "one day"), ("good", "one day"), ("steadier", "steady")}
    found = got["bad", "good"]
    assert (found.n, found.n_dates, found.better) == (59, 30, "good") and found.diff > 0 and found.p_value < 1e-6
    for pair in (("good", "one day"), ("steadier", "steady")):  # one date; no spread but rounding
        assert (got[pair].z, got[pair].p_value, got[pair].better) == (None, None, None)
    fewer = paired_model_test(_predictions(spark, [r for r in rows if r[1] != "one day"])).collect()
    assert found in fewer
    assert paired_model_test(_predictions(spark, [])).count() == 0


def test_a_feed_in_kmh_shows_in_its_ratio(spark):
    # Made-up replies: station 1 sends wind in km/h already, station 2 never sends wind.
    def reply(i, station, day, **current):
        return (i, station, dt.datetime(2025, 1, day, 23, 30, tzinfo=dt.timezone.utc), 200, json.dumps({"current": current}))

    replies = [reply(1, 1, 1, wind_speed_10m=10.0), reply(2, 1, 1, wind_speed_10m=20.0), reply(3, 1, 2, wind_speed_10m=5.0)]
    replies += [reply(4, 1, 3, wind_speed_10m=99.0), reply(5, 2, 1, temperature_2m=3.0), reply(6, 2, 2, temperature_2m=None)]
    parsed = parse_replies(spark.createDataFrame(replies, "reply_id long, station_id long, requested_at timestamp, status int, body string"), defaults=False)
    days = [(1, 1, 15.0, 4.0), (1, 2, 5.0, 4.0), (1, 3, float("nan"), 4.0), (2, 1, 7.0, 0.0), (2, 2, 7.0, 4.0)]
    current = spark.createDataFrame(
        [(s, dt.date(2025, 1, d), temp, wind, 1000.0) for s, d, wind, temp in days],
        "station_id long, date date, temp_avg double, wind_speed double, pressure double",
    )
    got = {(r.station_id, r.measure): r for r in live_weather_check(parsed, current).collect()}
    assert set(got) == {(1, "wind"), (2, "temp")}
    assert got[1, "wind"].n_days == 2 and got[1, "wind"].ratio == pytest.approx(3.6)
    assert got[2, "temp"].bias == 3.0 and got[2, "temp"].ratio is None
