"""Trend of each series at several grains: days, months, months of the year, and years.

The Mann-Kendall statistic is counted from ranks in n log n, so that a decade of days costs no more than
sorting it a few times.  Sen's slope is the exact median over all pairs, found without ever holding
them all: a sample brackets the median, and only slopes inside the bracket are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aqframe.executors import ship_package, spread_by, typed
from aqframe.operators.trend_tests import judged
from aqframe.schema import DATE, STATION

GRAINS = ("day", "month", "season", "year")

#: Values closer than this count as equal.
CLOSE = 1e-9

#: Slopes held at once.
HELD_SLOPES = 2_000_000

Part = tuple[np.ndarray, np.ndarray, float]  # whole times, ascending, their values, and units of time per year


def ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value from 0, equal for values with no gap of ``CLOSE`` or more between them."""
    order = np.argsort(values, kind="stable")
    found = np.empty(len(values), dtype=np.int64)
    found[order] = np.concatenate(([0], np.cumsum(np.diff(values[order]) >= CLOSE)))
    return found


def rising_minus_falling(rank: np.ndarray) -> int:
    """Pairs in which the later value is greater, less those in which it is smaller."""
    n, width, total = len(rank), 1, 0
    at = np.arange(n)
    top = int(rank.max(initial=0)) + 1
    while width < n:
        # Blocks of one width are compared with the block before them, for all pairs of blocks at once.
        pair, later = at // (2 * width), (at // width) % 2 == 1
        keys = pair * top + rank
        earlier = np.sort(keys[~later])
        start = np.searchsorted(earlier, pair[later] * top)
        below = np.searchsorted(earlier, keys[later], "left") - start
        up_to = np.searchsorted(earlier, keys[later], "right") - start
        size = np.searchsorted(earlier, (pair[later] + 1) * top) - start
        total += int(below.sum() - (size - up_to).sum())
        width *= 2
    return total


def _variance(rank: np.ndarray) -> float:
    n, ties = float(len(rank)), np.bincount(rank).astype(np.float64)
    return float(n * (n - 1) * (2 * n + 5) - (ties * (ties - 1) * (2 * ties + 5)).sum()) / 18


def _slopes(parts: Sequence[Part]) -> Iterator[np.ndarray]:
    """Slopes of all pairs of each part, in bounded pieces."""
    for times, values, units in parts:
        rows = max(1, HELD_SLOPES // (4 * max(len(times), 1)))
        for start in range(0, len(times) - 1, rows):
            first = np.arange(start, min(start + rows, len(times) - 1))
            i, j = np.nonzero(np.arange(len(times)) > first[:, None])
            i = first[i]
            yield (values[j] - values[i]) * units / (times[j] - times[i])


def median_slope(parts: Sequence[Part]) -> float | None:
    """Median of the yearly slopes of all pairs within the parts, the mean of the middle two if even in number."""
    total = sum(len(times) * (len(times) - 1) // 2 for times, *_ in parts)
    if total == 0:
        return None
    middle = np.array([(total - 1) // 2, total // 2])
    low, high = -np.inf, np.inf
    if total > HELD_SLOPES:
        random = np.random.default_rng(0)
        drawn = np.sort(np.concatenate([random.choice(s, 1 + len(s) * 100_000 // total) for s in _slopes(parts)]))
        low, high = drawn[int(0.48 * len(drawn))], drawn[int(0.52 * len(drawn))]
    while True:
        below, held, inside = 0, [], 0
        for slopes in _slopes(parts):
            below += int((slopes < low).sum())
            held.append(slopes[(slopes >= low) & (slopes <= high)])
            inside += len(held[-1])
        if below <= middle[0] and middle[1] < below + inside:
            return float(np.partition(np.concatenate(held), middle - below)[middle - below].mean())
        low, high = (-np.inf, high) if middle[0] < below else (low, np.inf)


def _means(period: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(period, return_inverse=True)
    return found, np.bincount(place, values) / np.bincount(place)


def series_trends(dates: np.ndarray, values: np.ndarray, grains: Sequence[str] = GRAINS) -> Iterator[tuple]:
    """Grain, number of values, S, its variance and Sen's slope, for each grain with at least three values."""
    fine = np.isfinite(values)
    dates, values = dates[fine].astype("datetime64[D]"), values[fine]
    order = np.argsort(dates, kind="stable")
    dates, values = dates[order], values[order]
    months = _means(dates.astype("datetime64[M]").astype(np.int64), values)
    years = _means(dates.astype("datetime64[Y]").astype(np.int64), values)
    by_grain = {
        "day": [(dates.astype(np.int64), values, 365.25)],
        "month": [(*months, 12.0)],
        "season": [(months[0][own], months[1][own], 12.0) for own in (months[0] % 12 == m for m in range(12))],
        "year": [(*years, 1.0)],
    }
    for grain in grains:
        parts = by_grain[grain]
        n = sum(len(times) for times, *_ in parts)
        if n < 3:
            continue
        ranked = [ranks(own) for _, own, _ in parts if len(own)]
        # Equal values get one value, so that their slope is exactly zero.
        level = [(times, _levelled(own), units) for times, own, units in parts if len(own)]
        yield grain, n, sum(map(rising_minus_falling, ranked)), sum(map(_variance, ranked)), median_slope(level)


def _levelled(values: np.ndarray) -> np.ndarray:
    rank = ranks(values)
    least = np.full(rank.max() + 1, np.inf)
    np.minimum.at(least, rank, values)
    return least[rank]


def trend_by_grain(days: DataFrame, value: str = "pm25_mean", keys: Sequence[str] = (STATION,), grains: Sequence[str] = GRAINS, alpha: float = 0.05) -> DataFrame:
    """Mann-Kendall test and Sen's slope (per year) of each series at every grain.

    ``day`` tests the values themselves, ``month`` and ``year`` their means per calendar month and year, and ``season``
    the monthly means, but only January with January and so on.  Gaps are not filled and non-finite
    values are left out.  A series with fewer than three values at a grain has no row there.
    """
    ship_package(days.sparkSession)
    columns = ["grain", "n", "s", "var_s", "sen_slope"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = series_trends(pdf[DATE].to_numpy(dtype="datetime64[D]"), pdf["_value"].to_numpy(dtype=np.float64), grains)
        table = pd.DataFrame(list(found), columns=columns)
        for place, key in enumerate(keys):
            table.insert(place, key, pdf[key].iloc[0])
        return table

    rows = spread_by(days.selectExpr(*keys, DATE, f"double(`{value}`) as _value"), keys)
    parts = "grain string, n bigint, s bigint, var_s double, sen_slope double"
    tested = rows.groupBy(*keys).applyInPandas(run, ", ".join(filter(None, [typed(rows, keys), parts])))
    return judged(tested, alpha).select(*keys, "grain", "n", "s", "var_s", "z", "p_value", "verdict", "sen_slope")
