import datetime as dt

from aqframe.operators.cleaning import current_complete, latest_versions
from aqframe.schema import DAILY_COLUMNS, MEASURES
from aqframe.sources.tables import TABLE_SCHEMAS


def _row(station, day, loaded_hour, pm25=5.0, sensor=3, other=1.0):
    values = {m: other for m in MEASURES}
    values["pm25_mean"] = pm25
    return (
        station, "AAA", dt.date(2021, 3, day), *[values[m] for m in MEASURES], sensor,
        dt.datetime(2021, 3, day + 1, loaded_hour), "nrt/x", None,
    )


def test_latest_version_wins_whole_and_completeness_is_tested_on_it(spark):
    rows = [
        _row(1, 1, 1, pm25=4.0),
        _row(1, 1, 5, pm25=None),             # newer version with a gap: the day drops out
        _row(1, 2, 1, pm25=float("inf")),     # infinity counts as present
        _row(1, 3, 1, pm25=-2.0),             # negatives are kept
        _row(1, 4, 1, pm25=7.0), _row(1, 4, 1, pm25=7.0),  # exact copies count once
        _row(1, 5, 1, pm25=float("nan")),     # NaN is missing
        _row(2, 1, 1, sensor=None),           # a null sensor count is missing
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["daily_obs"])
    kept = {(r.station_id, r.date.day): r.pm25_mean for r in current_complete(df).collect()}
    assert kept == {(1, 2): float("inf"), (1, 3): -2.0, (1, 4): 7.0}
    latest = latest_versions(df).collect()
    assert len(latest) == 6
    assert [r.pm25_mean for r in latest if r.station_id == 1 and r.date.day == 1] == [None]
    assert latest[0].__fields__ == DAILY_COLUMNS
