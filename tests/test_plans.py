"""The physical plans keep the properties the jobs rely on at scale."""

from aqframe.plans import reports, summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_range_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(summaries.run_station_year_summary(spark, sf001, 2018, 2020))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "daily_obs" in line)
    assert "GreaterThanOrEqual(date,2018-01-01)" in scan and "LessThanOrEqual(date,2020-12-31)" in scan
    assert "qc_note" not in scan and "source" not in scan.split("ReadSchema")[1]


def test_latest_version_is_limited_before_the_shuffle(spark, sf001):
    lines = _plan(summaries.run_annual_mean_pm25(spark, sf001)).splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(station_id" in line and "date" in line)
    assert partial > exchange


def test_registry_side_reads_two_columns(spark, sf001):
    plan = _plan(summaries.run_city_annual_summary(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "stations" in line)
    assert "ReadSchema: struct<station_id:bigint,city_code:string>" in scan


def test_decomposition_tasks_are_not_merged(spark, sf001):
    plan = _plan(reports.run_stl_decompose(spark, sf001))
    assert "REPARTITION_BY_NUM" in plan
