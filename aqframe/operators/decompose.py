"""Seasonal-trend decomposition by LOESS (STL; Cleveland, Cleveland, McRae and Terpenning, 1990).

Each station's gap-filled daily series is split into trend, seasonal and
residual parts.  The decomposition of one series is a NumPy routine over
its values (a station holds at most one value per calendar day, so a group
is bounded by the days in its span); Spark runs it for all stations at once
with ``groupBy(...).applyInPandas``.

The procedure: an inner loop detrends the series, smooths each
cycle-subseries (all values at the same phase of the period) with LOESS,
removes the low-frequency part of those smoothed subseries (three moving
averages and a LOESS pass) to get the seasonal part, and smooths the
deseasonalised series with LOESS to get the trend.  In robust mode an outer
loop reweights points by a bisquare function of their residual, scaled by
six times the median absolute residual, so single spikes end up in the
residual instead of the trend.  A LOESS pass over a long series computes
its centred interior fits as correlations with one tricube kernel and only
the window-length edges from explicit weights; the cycle-subseries of all
phases are smoothed together as one batch.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.executors import ship_package, spread_by, typed
from aqframe.functions.arrays import without_breaks
from aqframe.schema import DATE, STATION


def _odd(x: int) -> int:
    return x if x % 2 == 1 else x + 1


def default_spans(period: int, seasonal: int = 7) -> tuple[int, int]:
    """Trend and low-pass spans chosen from the period and seasonal span."""
    trend = _odd(math.ceil(1.5 * period / (1.0 - 1.5 / seasonal)))
    low_pass = _odd(period + 1)
    return trend, low_pass


def _loess(y: np.ndarray, span: int, rw: np.ndarray | None, xs: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Local linear fits of a batch of series at positions ``xs``.

    ``y`` and ``rw`` have shape (batch, n) with values at positions 1..n;
    ``left``/``right`` give each evaluation point's window (1-based,
    inclusive).  Returns fitted values (batch, m) and a mask of points where
    all weights were zero.
    """
    n = y.shape[1]
    position = np.arange(1, n + 1)
    d = (position - xs[:, None]).astype(np.float64)
    h = np.maximum(xs - left, right - xs).astype(np.float64)[:, None]
    if span > n:
        h = h + (span - n) // 2
    r = np.abs(d)
    with np.errstate(divide="ignore", invalid="ignore"):
        tri = np.where(r <= 0.001 * h, 1.0, (1.0 - (r / h) ** 3) ** 3)
    inside = (position >= left[:, None]) & (position <= right[:, None])
    k = np.where(inside & (r <= 0.999 * h), tri, 0.0)
    kd = k * d
    a = np.ones_like(y) if rw is None else rw
    ay = a * y
    return _offset_fit(a @ k.T, a @ kd.T, a @ (kd * d).T, ay @ k.T, ay @ kd.T, n)


def _windows(n: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    xs = np.arange(1, n + 1)
    if span >= n:
        return xs, np.ones(n, dtype=np.int64), np.full(n, n, dtype=np.int64)
    half = (span + 1) // 2
    left = np.clip(xs - half + 1, 1, n - span + 1)
    return xs, left, left + span - 1


def _tricube_kernel(half: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a centred window of 2·half − 1 points and their offsets."""
    h = float(half - 1)
    d = np.arange(-(half - 1), half).astype(np.float64)
    r = np.abs(d)
    k = np.where(r <= 0.001 * h, 1.0, np.where(r <= 0.999 * h, (1.0 - (r / h) ** 3) ** 3, 0.0))
    return k, d


def _loess_interior(y: np.ndarray, rw: np.ndarray | None, half: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Local linear fits at points whose window is centred, as correlations with one kernel.

    With weights K(d)·rw(x+d) over offsets d, the fit at x is
    ȳ − ā/b · (Σ w d y − ā ȳ), where ā and b are the weighted mean and
    variance of the offsets; this is the same fit as the explicit form.
    """
    a = np.ones(n) if rw is None else rw
    size, kernels = _kernel_transforms(half, n)
    inputs = np.fft.rfft(np.stack([a, a * y]), size)
    products = np.concatenate([inputs[0] * kernels, inputs[1] * kernels[:2]])
    sums = np.fft.irfft(products, size)[:, 2 * half - 2 : n]
    if sums[0].min() < 1e-3 or np.abs(a * y).max() > 1e8:
        # Rounding errors of the transforms would show in windows with next to no weight, or all over beside huge values.
        k, d = _tricube_kernel(half)
        sums = [np.correlate(v, kernel, "valid") for v, kernel in ((a, k), (a, k * d), (a, k * d * d), (a * y, k), (a * y, k * d))]
    return _offset_fit(*sums, n)


@functools.lru_cache(maxsize=32)
def _kernel_transforms(half: int, n: int) -> tuple[int, np.ndarray]:
    """A length for Fourier transforms of a series, and those of K, K·d and K·d², which turn correlations into products."""
    k, d = _tricube_kernel(half)
    size = min(m for m in (odd << e for odd in (1, 3, 5, 9, 15) for e in range(n.bit_length() + 1)) if m >= n)
    return size, np.fft.rfft(np.stack([k, k * d, k * d * d])[:, ::-1], size)


@functools.lru_cache(maxsize=32)
def _edge_kernels(n: int, span: int, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the points whose window is pinned to one end of the series.

    Returns the window's column offset into the series and matrices K,
    K·d and K·d² over (edge point, window position), with d the offset of a
    window position from the edge point.  They depend only on the length and
    span, so they are built once per length.
    """
    half = (span + 1) // 2
    cols = np.arange(1, span + 1, dtype=np.float64)
    if side == "left":
        xs = np.arange(1, half, dtype=np.float64)
        start = 0
    else:
        xs = np.arange(n - half + 2, n + 1, dtype=np.float64) - (n - span)
        start = n - span
    d = cols[None, :] - xs[:, None]
    h = np.maximum(xs - 1, span - xs)[:, None]
    r = np.abs(d)
    k = np.where(r <= 0.001 * h, 1.0, np.where(r <= 0.999 * h, (1.0 - (r / h) ** 3) ** 3, 0.0))
    return np.array(start), k, k * d, k * d * d


def _edge_fits(y: np.ndarray, rw: np.ndarray | None, span: int, side: str) -> tuple[np.ndarray, np.ndarray]:
    n = len(y)
    start, k, kd, kdd = _edge_kernels(n, span, side)
    seg = slice(int(start), int(start) + span)
    if rw is None:
        fit = _edge_lines(n, span, side) @ y[seg]
        return fit, np.zeros(len(fit), dtype=bool)
    a = rw[seg]
    ay = a * y[seg]
    return _offset_fit(k @ a, kd @ a, kdd @ a, k @ ay, kd @ ay, n)


@functools.lru_cache(maxsize=32)
def _edge_lines(n: int, span: int, side: str) -> np.ndarray:
    """Without robustness weights, the fits at one end are fixed sums of the values: a row of factors per edge point."""
    _, k, kd, kdd = _edge_kernels(n, span, side)
    s0, sd, sdd = (m.sum(axis=1)[:, None] for m in (k, kd, kdd))
    return _offset_fit(s0, sd, sdd, k, kd, n)[0]


def _offset_fit(s0, sd, sdd, sy, sdy, n):
    """Local linear fit from weighted sums over offsets from the evaluation point."""
    failed = s0 <= 0
    s0 = np.where(failed, 1.0, s0)
    ybar = sy / s0
    abar = sd / s0
    var = sdd / s0 - abar * abar
    use = np.sqrt(np.maximum(var, 0.0)) > 0.001 * (n - 1)
    fit = ybar - np.where(use, abar / np.where(use, var, 1.0), 0.0) * (sdy / s0 - abar * ybar)
    return fit, failed


def loess_smooth(y: np.ndarray, span: int, rw: np.ndarray | None = None) -> np.ndarray:
    """LOESS (degree 1) at every position of each series in a batch."""
    batch, n = y.shape
    if batch > 1 or span >= n:
        xs, left, right = _windows(n, span)
        fit, failed = _loess(y, span, rw, xs, left, right)
        return np.where(failed, y, fit)
    half = (span + 1) // 2
    series = y[0]
    weights = None if rw is None else rw[0]
    out = np.empty(n)
    for side, idx in (("left", slice(0, half - 1)), ("right", slice(n - half + 1, n))):
        fit, failed = _edge_fits(series, weights, span, side)
        out[idx] = np.where(failed, series[idx], fit)
    mid = slice(half - 1, n - half + 1)
    fit, failed = _loess_interior(series, weights, half, n)
    out[mid] = np.where(failed, series[mid], fit)
    return out[None, :]


def _cycle_subseries(w: np.ndarray, period: int, span: int, rw: np.ndarray | None) -> np.ndarray:
    """Smoothed cycle-subseries, each extended by one point at both ends (length n + 2·period)."""
    n = len(w)
    cycles, rest = divmod(n, period)
    # One row per cycle, so that a column holds a subseries; the first ``rest`` columns are one value longer.
    tables = [np.append(v, np.zeros(period - rest)).reshape(-1, period) if v is not None else None for v in (w, rw)]
    out = np.empty((cycles + 3, period))
    for k, phases in ((cycles + 1, slice(0, rest)), (cycles, slice(rest, period))):
        if phases.start == phases.stop:
            continue
        y, r = (np.ascontiguousarray(t[:k, phases].T) if t is not None else None for t in tables)
        inner = loess_smooth(y, span, r)
        ends = []
        for x0, lo, hi in ((0, 1, min(span, k)), (k + 1, max(1, k - span + 1), k)):
            fit, failed = _loess(y, span, r, np.array([x0]), np.array([lo]), np.array([hi]))
            fallback = inner[:, :1] if x0 == 0 else inner[:, -1:]
            ends.append(np.where(failed, fallback, fit))
        out[: k + 2, phases] = np.concatenate([ends[0], inner, ends[1]], axis=1).T
    return out.reshape(-1)[: n + 2 * period]


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(x)])
    return (c[length:] - c[:-length]) / length


def stl(
    values: Sequence[float],
    period: int = 365,
    seasonal: int = 7,
    trend: int | None = None,
    low_pass: int | None = None,
    robust: bool = True,
    inner: int | None = None,
    outer: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, seasonal and residual parts of one evenly spaced series."""
    y = np.asarray(values, dtype=np.float64)
    n = len(y)
    if n < 2 * period:
        raise ValueError("STL needs at least two full periods")
    default_trend, default_low = default_spans(period, seasonal)
    trend = trend or default_trend
    low_pass = low_pass or default_low
    inner = inner if inner is not None else (2 if robust else 5)
    outer = outer if outer is not None else (15 if robust else 0)
    t = np.zeros(n)
    s = np.zeros(n)
    rw = None
    for k in range(outer + 1):
        for _ in range(inner):
            c = _cycle_subseries(y - t, period, seasonal, rw)
            low = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            low = loess_smooth(low[None, :], low_pass)[0]
            s = c[period : period + n] - low
            t = loess_smooth((y - s)[None, :], trend, None if rw is None else rw[None, :])[0]
        if k == outer:
            break
        r = np.abs(y - t - s)
        cmad = 6.0 * np.median(r)
        with np.errstate(divide="ignore", invalid="ignore"):
            u = r / cmad
        rw = np.where(r <= 0.001 * cmad, 1.0, np.where(r <= 0.999 * cmad, (1.0 - u * u) ** 2, 0.0))
    return t, s, y - t - s


def stl_by_series(
    series: DataFrame, value: str = "value", period: int = 365, robust: bool = True, partitions: int | None = None, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Decompose every evenly spaced daily series: the keys, date, observed, trend, seasonal and resid.

    ``keys`` name the columns that tell series apart; without any, all rows are one series.
    A series shorter than two full periods gives no rows.  Non-finite values count as gaps: the line between their
    finite neighbours stands in for them, and only their own residual is not finite.

    The series are hash-partitioned by key into ``partitions`` tasks
    (see :func:`aqframe.executors.python_task_count`); each group is one
    series' days.  Callers that build the series from rows should
    repartition those rows by key to the same count, so the one
    exchange feeding the windows also spreads the decompositions.
    """
    columns = [*keys, DATE, "observed", "trend", "seasonal", "resid"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        observed = pdf["observed"].to_numpy(dtype=np.float64)
        if len(pdf) < 2 * period or not np.isfinite(observed).any():
            # Too short to decompose; this series gives no rows and the others go on.
            return pd.DataFrame(columns=columns)
        trend, seasonal, _ = stl(without_breaks(observed), period=period, robust=robust)
        return pdf.assign(trend=trend, seasonal=seasonal, resid=observed - trend - seasonal)[columns]

    ship_package(series.sparkSession)
    data = spread_by(series.select(*keys, DATE, F.col(value).cast("double").alias("observed")), keys, partitions)
    parts = "observed double, trend double, seasonal double, resid double"
    return data.groupBy(*keys).applyInPandas(run, f"{typed(data, [*keys, DATE])}, {parts}")
