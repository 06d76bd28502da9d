"""How PM2.5 relates to co-pollutants and weather, per station.

Statistics are computed as one grouped aggregate per station (partial
aggregation on the map side, so the shuffle carries a few numbers per
station and task, not rows), then unfolded into long form with ``inline``.
Nothing fails on a constant column: a correlation or slope that would
divide by zero is NULL.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.functions.stats import normal_two_sided_p, safe_pearson, safe_slope, varies
from aqframe.schema import CORRELATION_VARIABLES, DATE, DRIVER_LABELS, SAMPLE_DRIVERS, SIGNIFICANCE_DRIVERS, STATION

TARGET = "pm25_mean"

# A correlation this close to 1 or -1 is an exact line up to rounding.
EXACT_LINE = 1e-12


def driver_columns(chosen: Sequence[str] | None = None) -> list[str]:
    """Columns of the drivers chosen by column name or display label, each once and in the order given; all by default."""
    if chosen is None:
        return list(SAMPLE_DRIVERS)
    columns = list(dict.fromkeys(DRIVER_LABELS.get(name, name) for name in chosen))
    unknown = [name for name in columns if name not in SAMPLE_DRIVERS]
    if unknown or not columns:
        raise ValueError(f"no driver {', '.join(unknown) or 'chosen'}: choose from {', '.join([*DRIVER_LABELS, *SAMPLE_DRIVERS])}")
    return columns


def _moment_aggs(variables: Sequence[str], pairs) -> list:
    """Population variances and covariances: one mergeable aggregate per moment."""
    aggs = [F.when(varies(F.col(v)), F.var_pop(F.col(v))).otherwise(F.lit(0.0)).alias(f"_v_{v}") for v in variables]
    aggs += [F.covar_pop(F.col(a), F.col(b)).alias(f"_c_{a}__{b}") for a, b in pairs]
    return aggs


def _pearson(a: str, b: str) -> Column:
    """Pearson r from the moments; NULL when either variable is constant."""
    va, vb = F.col(f"_v_{a}"), F.col(f"_v_{b}")
    return F.when((va > 0) & (vb > 0), F.col(f"_c_{a}__{b}") / F.sqrt(va * vb))


def correlation_matrix(kept: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Pearson r of every ordered pair of variables per series, in long form.

    One aggregate of the variances and the 28 distinct covariances per
    series; the matrix is mirrored from them.  r is NULL for a constant
    variable or fewer than two rows; the diagonal is 1 otherwise.
    """
    pairs = list(itertools.combinations(variables, 2))
    stats = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *_moment_aggs(variables, pairs))
    cell = {}
    for v in variables:
        cell[(v, v)] = F.when((F.col("_n") >= 2) & (F.col(f"_v_{v}") > 0), F.lit(1.0))
    for a, b in pairs:
        cell[(a, b)] = cell[(b, a)] = _pearson(a, b)
    cells = [
        F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), cell[(x, y)].cast("double").alias("r"))
        for x in variables
        for y in variables
    ]
    return stats.select(*keys, F.inline(F.array(*cells)))


def sample_rows(kept: DataFrame, n: int = 600, seed: int = 42, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per series, repeatable and independent of layout.

    Rows are ranked by a seeded hash of their key and date, so the choice
    does not depend on partitioning, row order or the other series.  The
    top-n filter is planned with a map-side partial limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(DATE)), F.col(DATE))
    return kept.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= F.lit(n)).drop("_pick")


def _line_aggs(y: Column, x: Column, i: int):
    slope = safe_slope(y, x)
    return [
        F.count(F.lit(1)).alias(f"_n{i}"),
        slope.alias(f"_s{i}"),
        (F.avg(y) - slope * F.avg(x)).alias(f"_b{i}"),
        safe_pearson(y, x).alias(f"_r{i}"),
        F.min(x).alias(f"_lo{i}"),
        F.max(x).alias(f"_hi{i}"),
    ]


def line_fits(sample: DataFrame, drivers: Sequence[str] = SAMPLE_DRIVERS, target: str = TARGET, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Least-squares line of the target on each driver, Pearson r and the driver range."""
    aggs = []
    for i, d in enumerate(drivers):
        aggs += _line_aggs(F.col(target), F.col(d), i)
    stats = sample.groupBy(*keys).agg(*aggs)
    rows = [
        F.struct(
            F.lit(d).alias("driver"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_s{i}").alias("slope"),
            F.col(f"_b{i}").alias("intercept"),
            F.col(f"_r{i}").alias("r"),
            F.col(f"_lo{i}").alias("lo"),
            F.col(f"_hi{i}").alias("hi"),
        )
        for i, d in enumerate(drivers)
    ]
    return stats.select(*keys, F.inline(F.array(*rows)))


def trendline(fits: DataFrame, points: int = 100, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Evenly spaced points of each fitted line across the driver's sample range."""
    k = F.col("point")
    x = F.when(k == points - 1, F.col("hi")).otherwise(F.col("lo") + k * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    pts = fits.select(*keys, "driver", "slope", "intercept", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return pts.select(
        *keys, "driver", F.col("point").cast("int").alias("point"), x.alias("x"), (F.col("intercept") + F.col("slope") * x).alias("y")
    )


def driver_significance(kept: DataFrame, drivers: Sequence[str] = SIGNIFICANCE_DRIVERS, target: str = TARGET, alpha: float = 0.05, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Signed correlation with each driver and a Fisher z test of it."""
    pairs = [(target, d) for d in drivers]
    stats = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *_moment_aggs([target, *drivers], pairs))
    long = stats.select(
        *keys, "n", F.inline(F.array(*[F.struct(F.lit(d).alias("driver"), _pearson(target, d).alias("r")) for d in drivers]))
    )
    r = F.col("r")
    testable = r.isNotNull() & (F.abs(r) < 1 - EXACT_LINE) & (F.col("n") >= 4)
    z = F.when(testable, F.atanh(r) * F.sqrt(F.col("n") - F.lit(3)))
    p = F.when(testable, normal_two_sided_p(z))
    return long.select(*keys, "driver", "n", "r", z.alias("fisher_z"), p.alias("p_value"), F.when(testable, p < F.lit(alpha)).alias("significant"))


def _partial(corr: dict, i: str, j: str, given: tuple, eps: float) -> Column:
    """Recursive partial correlation of i and j given the control tuple."""
    if not given:
        return corr[frozenset((i, j))]
    *rest, k = given
    rest = tuple(rest)
    rij = _partial(corr, i, j, rest, eps)
    rik = _partial(corr, i, k, rest, eps)
    rjk = _partial(corr, j, k, rest, eps)
    denom = (F.lit(1.0) - rik * rik) * (F.lit(1.0) - rjk * rjk)
    # Without a correlation with i or j, the control is constant given the others and adds nothing.
    return F.when(rik.isNull() | rjk.isNull(), rij).when(denom > F.lit(eps), (rij - rik * rjk) / F.sqrt(denom))


def partial_correlation(kept: DataFrame, x: str, y: str, controls: Sequence[str], min_rows: int = 6, eps: float = 1e-12, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Correlation of x and y after removing a linear fit on the controls.

    Computed by the recursive partial-correlation formula on the pairwise
    correlations, which equals the correlation of the two regression
    residuals.  NULL when a residual is constant or rows are too few.
    """
    variables = [y, x, *controls]
    pairs = list(itertools.combinations(variables, 2))
    stats = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[safe_pearson(F.col(a), F.col(b)).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)]
    )
    corr = {frozenset(p): F.col(f"_c{i}") for i, p in enumerate(pairs)}
    pr = _partial(corr, y, x, tuple(controls), eps)
    return stats.select(*keys, "n", F.when(F.col("n") >= F.lit(min_rows), pr).alias("partial_r"))


def _ols_solve(batches, regressors: list[str], target: str, keys: list[str], min_rows: int):
    terms = ["intercept", *regressors]
    p = len(regressors)
    for pdf in batches:
        out = []
        for rec in pdf.to_dict("records"):
            n = int(rec["n"])
            coefs = [None] * (p + 1)
            r2 = None
            if n > min_rows:
                means = np.array([rec[f"_m{i}"] for i in range(p + 1)], dtype=float)
                cov = np.empty((p + 1, p + 1))
                for i in range(p + 1):
                    for j in range(i, p + 1):
                        cov[i, j] = cov[j, i] = rec[f"_v{i}_{j}"]
                sxx = cov[1:, 1:]
                sxy = cov[1:, 0]
                syy = cov[0, 0]
                sd = np.sqrt(np.diag(sxx))
                if np.all(sd > 0) and syy >= 0:
                    corr = sxx / np.outer(sd, sd)
                    if np.linalg.matrix_rank(corr, tol=1e-10) == p:
                        beta = np.linalg.solve(sxx, sxy)
                        icept = means[0] - beta @ means[1:]
                        rss = syy - beta @ sxy
                        r2 = float(1.0 - rss / syy) if syy > 0 else None
                        coefs = [float(icept), *[float(b) for b in beta]]
            for t, c in zip(terms, coefs):
                out.append({**{k: rec[k] for k in keys}, "term": t, "coef": c, "n": n, "r2": r2 if c is not None else None})
        yield pd.DataFrame(out, columns=[*keys, "term", "coef", "n", "r2"])


def ols_fit(kept: DataFrame, target: str, regressors: Sequence[str], keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Ordinary least squares per series with coefficients and R².

    Means and population covariances of the target and regressors are
    aggregated in Spark (mergeable, so partial aggregation applies); each
    series' small normal-equation solve then runs on its one row of
    statistics.  Coefficients and R² are NULL when the design is singular or
    rows are at most the number of terms.
    """
    cols = [target, *regressors]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i, j in itertools.combinations_with_replacement(range(len(cols)), 2):
        both = varies(F.col(cols[i])) & varies(F.col(cols[j]))
        aggs.append(F.when(both, F.covar_pop(F.col(cols[i]), F.col(cols[j]))).otherwise(F.lit(0.0)).alias(f"_v{i}_{j}"))
    stats = kept.groupBy(*keys).agg(*aggs)
    ship_package(kept.sparkSession)
    key_types = {f.name: f.dataType.simpleString() for f in kept.schema.fields if f.name in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["term string", "coef double", "n bigint", "r2 double"])
    regs, ks, m = list(regressors), list(keys), len(regressors) + 1
    return stats.mapInPandas(lambda it: _ols_solve(it, regs, target, ks, m), schema)
