import pytest

from aqframe.plans import evaluation as jobs
from aqframe.plans.oracles import sql_text
from tests.helpers import check_against_sql

EVAL_JOBS = {
    "forecast_errors": jobs.run_forecast_errors,
    "model_leaderboard": jobs.run_model_leaderboard,
    "station_skill_vs_baseline": jobs.run_station_skill_vs_baseline,
    "model_comparison": jobs.run_model_comparison,
    "exceedance_trend": jobs.run_exceedance_trend,
    "mann_kendall_trend": jobs.run_mann_kendall_trend,
}


@pytest.mark.parametrize("name", sorted(EVAL_JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_evaluation_job_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    check_against_sql(EVAL_JOBS[name](spark, tables_dir), tables_dir, sql_text(name), rel=1e-7, abs_=1e-7)


def test_skill_labels_known_answers(spark):
    from pyspark.sql import functions as F

    from aqframe.functions.labels import skill_label
    from aqframe.operators.evaluation import skill_pct

    df = spark.createDataFrame([(3.18,), (7.61,), (7.63,), (9.0,)], "rmse double")
    got = [r.l for r in df.select(skill_label(skill_pct(F.col("rmse"), F.lit(7.61))).alias("l")).collect()]
    assert got == ["−58%", "baseline", "baseline", "+18% (worse)"]


def test_mann_kendall_known_series(spark):
    from aqframe.operators.trend_tests import mann_kendall

    rows = [(1, 2017 + i, float(v)) for i, v in enumerate([5, 6, 7, 8, 9, 10, 11, 12])]
    rows += [(2, 2017 + i, float(v)) for i, v in enumerate([3, 3, 3])]
    got = {r.station_id: r for r in mann_kendall(spark.createDataFrame(rows, "station_id long, year int, m double"), "m").collect()}
    assert got[1].s == 28 and got[1].var_s == pytest.approx(8 * 7 * 21 / 18) and got[1].verdict == "Increasing"
    assert got[2].s == 0 and got[2].verdict == "Inconclusive"
