import numpy as np
import pytest
from pyspark.sql import functions as F

from aqframe.operators import arima as A


def _mae(scored):
    return scored.select(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]


def test_arima_recovers_simulated_one_step_values():
    rng = np.random.default_rng(11)
    phi = np.array([0.4, -0.2, 0.1, 0.05, -0.05])
    theta = np.array([0.3, 0.1])
    n = 3000
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(5, n):
        z[t] = phi @ z[t - 5 : t][::-1] + theta @ e[t - 2 : t][::-1] + e[t]
    y = 50 + np.cumsum(z)
    est_phi, est_theta = A.hannan_rissanen(np.diff(y[:2500]), 5, 2)
    got = A.one_step_forecasts(y, est_phi, est_theta)[2600:]
    true = A.one_step_forecasts(y, phi, theta)[2600:]
    assert np.abs(got - true).mean() < 0.1
    assert np.abs(y[2600:] - got).mean() < 1.0
