"""Local fits of the seasonal decomposition against their plain definition."""

import numpy as np
import pytest

from aqframe.operators import decompose as D


def _plain(y, span, weight):
    """Weighted least squares in each point's window, one point after the other."""
    out = []
    for x, left, right in zip(*D._windows(len(y), span), strict=True):
        at = np.arange(left, right + 1)
        w = np.clip(1 - (np.abs(at - x) / max(x - left, right - x)) ** 3, 0, None) ** 3 * weight[at - 1]
        if w.sum() <= 0:
            out.append(y[x - 1])
            continue
        mean = np.average(at, weights=w)
        spread = np.average((at - mean) ** 2, weights=w)
        slope = np.average((at - mean) * y[at - 1], weights=w) / spread if np.sqrt(spread) > 0.001 * (len(y) - 1) else 0.0
        out.append(np.average(y[at - 1], weights=w) + slope * (x - mean))
    return np.array(out)


@pytest.mark.parametrize("weights", ["none", "some", "none in a stretch"])
def test_local_fits_follow_their_definition(weights):
    rng = np.random.default_rng(11)
    y, weight = rng.gamma(2, 5, 400), np.ones(400) if weights == "none" else rng.random(400)
    if weights == "none in a stretch":
        weight[100:220] = 0
    found = D.loess_smooth(y[None, :], 51, None if weights == "none" else weight[None, :])[0]
    assert np.allclose(found, _plain(y, 51, weight), rtol=0, atol=1e-6)


def test_usual_series_need_no_sum_over_every_window(monkeypatch):
    monkeypatch.setattr(D.np, "correlate", None)
    day = np.arange(1500)
    y = 12 + 5 * np.cos(2 * np.pi * day / 365) + np.random.default_rng(2).gamma(2, 2, 1500)
    trend, seasonal, rest = D.stl(y)
    assert np.allclose(trend + seasonal + rest, y) and abs(trend.mean() - y.mean()) < 1
