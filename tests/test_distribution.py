"""Results must not depend on row order, partitioning, or which other stations are present."""

import pytest
from pyspark.sql import functions as F

from aqframe.operators import drivers as D
from aqframe.operators import series as T
from aqframe.operators import summaries as S
from aqframe.operators.cleaning import current_complete
from aqframe.operators.decompose import stl_by_series
from aqframe.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


OPERATORS = {
    "station_year_summary": lambda kept: S.station_year_summary(kept),
    "interpolate": lambda kept: T.interpolate_linear(kept.select("station_id", "date", "pm25_mean")),
    "episodes": lambda kept: T.high_runs(kept.select("station_id", "date", "pm25_mean")),
    "sample": lambda kept: D.sample_rows(kept).select("station_id", "date"),
    "line_fits": lambda kept: D.line_fits(D.sample_rows(kept)),
    "correlations": lambda kept: D.correlation_matrix(kept),
    "gaps": lambda kept: T.gaps(kept.select("station_id", "date")),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_independent_of_order_partitioning_and_other_stations(spark, sf001, name):
    daily = read_table(spark, sf001, "daily_obs")
    whole = OPERATORS[name](current_complete(daily))
    stations = sorted(r.station_id for r in daily.select("station_id").distinct().collect())
    some = stations[::2]
    shuffled = daily.filter(F.col("station_id").isin(some)).orderBy(F.rand(7)).repartition(5)
    part = OPERATORS[name](current_complete(shuffled))
    assert _rows(part) == _rows(whole.filter(F.col("station_id").isin(some)))


def test_decomposition_of_a_station_ignores_the_others(spark, sf001):
    kept = current_complete(read_table(spark, sf001, "daily_obs"), ["pm25_mean"]).select("station_id", "date", "pm25_mean")
    filled = T.interpolate_linear(kept)
    longest = filled.groupBy("station_id").count().orderBy(F.col("count").desc()).first().station_id
    alone = stl_by_series(filled.filter(F.col("station_id") == longest), partitions=3)
    together = stl_by_series(filled, partitions=11).filter(F.col("station_id") == longest)
    a = {r.date: (r.trend, r.seasonal) for r in alone.collect()}
    b = {r.date: (r.trend, r.seasonal) for r in together.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[d][0] - b[d][0]) < 1e-9 and abs(a[d][1] - b[d][1]) < 1e-9 for d in a)
