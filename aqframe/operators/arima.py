"""ARIMA(p, 1, q) baselines fitted per series by two-stage least squares.

Hannan and Rissanen (1982): a long autoregression on the differenced series
gives residuals that stand in for the unobserved shocks; the differenced
series is then regressed on its own p lags and q lagged residuals.  Each
later day gets a one-step forecast from the true history before it, with
shocks updated recursively as the model's one-step errors.  A missing day after the
training period is continued by the model's own forecast, never by a value that
depends on later days.

Each series is one group of ``applyInPandas`` (bounded by its
calendar days); the fit is a pair of small least-squares problems.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.executors import ship_package, spread_by, typed
from aqframe.functions.arrays import without_breaks
from aqframe.schema import DATE, STATION

def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Matrix of x[t−1..t−lags] for t = start..len(x)−1."""
    return np.column_stack([x[start - i : len(x) - i] for i in range(1, lags + 1)])


def hannan_rissanen(z: np.ndarray, p: int, q: int, long_ar: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """AR and MA coefficients of a zero-mean ARMA(p, q) fitted to ``z``."""
    m = long_ar or max(p + q + 5, min(40, len(z) // 10))
    m = min(m, len(z) // 3)
    y = z[m:]
    X = _lagged(z, m, m)
    pi, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = np.zeros_like(z)
    e[m:] = y - X @ pi
    start = m + max(p, q)
    Xz = _lagged(z, p, start)
    Xe = _lagged(e, q, start)
    beta, *_ = np.linalg.lstsq(np.column_stack([Xz, Xe]), z[start:], rcond=None)
    return beta[:p], beta[p:]


def one_step_forecasts(y: np.ndarray, phi: np.ndarray, theta: np.ndarray, missing: np.ndarray | None = None) -> np.ndarray:
    """One-step forecasts of y[t] from y[..t−1] for every t (NaN where history is too short).

    Where ``missing`` is set, the forecast stands in for the value and the shock is zero.
    """
    y = y.copy()
    z = np.diff(y)
    p, q = len(phi), len(theta)
    eps = np.zeros_like(z)
    pred = np.full(len(y), np.nan)
    for t in range(len(z)):
        z[t] = y[t + 1] - y[t]
        if t < max(p, q):
            continue
        zhat = float(phi @ z[t - p : t][::-1]) + float(theta @ eps[t - q : t][::-1])
        pred[t + 1] = y[t] + zhat
        if missing is not None and missing[t + 1]:
            y[t + 1], z[t] = pred[t + 1], zhat
        eps[t] = z[t] - zhat
    return pred


def fit_series(pdf: pd.DataFrame, cutoff, p: int = 5, q: int = 2, min_train: int = 60) -> pd.DataFrame:
    """Forecasts and coefficients of one series, see :func:`arima_by_series`."""
    pdf = pdf.sort_values("date").reset_index(drop=True)
    filled = pdf["is_filled"].to_numpy(dtype=bool)
    kept = np.flatnonzero((pdf["date"] <= cutoff).to_numpy() & ~filled)
    train = np.arange(len(pdf)) <= (kept[-1] if len(kept) else -1)
    actual = pdf["value"].to_numpy(dtype=np.float64)
    if int(train.sum()) < min_train or not np.isfinite(actual[train]).any():
        return pd.DataFrame(columns=["kind", "date", "actual", "predicted", "term", "coef"])
    y = np.where(train, 0.0, actual)
    y[train] = without_breaks(actual[train])
    phi, theta = hannan_rissanen(np.diff(y[train]), p, q)
    pred = one_step_forecasts(y, phi, theta, ~train & (filled | ~np.isfinite(y)))
    scored = ~train & ~filled
    fc = pd.DataFrame(
        {"kind": "forecast", "date": pdf.loc[scored, "date"], "actual": actual[scored], "predicted": pred[scored], "term": None, "coef": np.nan}
    )
    terms = [f"ar{i}" for i in range(1, p + 1)] + [f"ma{j}" for j in range(1, q + 1)]
    coefs = pd.DataFrame({"kind": "coef", "date": None, "actual": np.nan, "predicted": np.nan, "term": terms, "coef": np.r_[phi, theta]})
    return pd.concat([fc, coefs], ignore_index=True)


def arima_by_series(
    series: DataFrame, cutoff: str, p: int = 5, q: int = 2, min_train: int = 60, partitions: int | None = None, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Forecast rows (kind 'forecast') and fitted coefficients (kind 'coef') for every series.

    ``series`` is the gap-filled daily series: the keys, date, value, is_filled.  Without keys, all rows are one
    series.  Non-finite values count as gaps: in training, the line between their neighbours stands in for them, and
    later on the model's own forecast.
    """
    cut = dt.date.fromisoformat(cutoff)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = fit_series(pdf, cut, p, q, min_train)
        for place, key in enumerate(keys):
            found.insert(place, key, pdf[key].iloc[0])
        return found

    ship_package(series.sparkSession)
    data = spread_by(series.select(*keys, DATE, "value", "is_filled"), keys, partitions)
    parts = "kind string, date date, actual double, predicted double, term string, coef double"
    fitted = data.groupBy(*keys).applyInPandas(run, ", ".join(filter(None, [typed(data, keys), parts])))
    return fitted.withColumn("coef", F.when(~F.isnan("coef"), F.col("coef")))
