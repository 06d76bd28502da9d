"""Outlooks under current and given conditions, replayed outlooks and weather sensitivity."""

import numpy as np
import pyarrow as pa
from aqframe.operators.evaluation import on_shared_days
from aqframe.plans.series import run_lookback_windows


def test_models_are_compared_on_the_days_that_all_forecast(spark):
    rows = [(1, m, d, 1.0, p) for m, d, p in [("a", 1, 1.0), ("A", 2, 1.0), ("b", 2, 2.0), ("b", 3, 2.0), ("a", 4, 1.0), ("b", 4, None)]]
    table = spark.createDataFrame(rows, "station_id long, model string, date int, actual double, predicted double")
    assert {(r.model, r.date) for r in on_shared_days(table).collect()} == {("a", 2), ("b", 2)}
