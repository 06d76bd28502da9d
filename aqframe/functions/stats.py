"""Statistical column expressions that never fail the job.

Spark's ``corr`` raises ``DIVIDE_BY_ZERO`` on a constant column under ANSI
mode; the forms here give NULL instead, so one stuck sensor cannot stop a
run over every station.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(x: Column) -> Column:
    """Whether an aggregated column holds two different values.

    Merging partial sums leaves a constant column with a tiny variance, so
    constancy is tested on the values themselves.
    """
    return F.min(x) < F.max(x)


def safe_pearson(y: Column, x: Column) -> Column:
    """Pearson r as an aggregate; NULL when either side is constant."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(varies(x) & varies(y) & (denom > 0), sxy / denom)


def safe_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x as an aggregate; NULL for a constant x."""
    sxx = F.regr_sxx(y, x)
    return F.when(varies(x) & (sxx > 0), F.regr_sxy(y, x) / sxx)


# Abramowitz and Stegun 7.1.26: erf(x) ≈ 1 − (a1 t + … + a5 t⁵) e^(−x²),
# t = 1 / (1 + p x), for x ≥ 0, with |error| ≤ 1.5e-7.
AS_P = 0.3275911
AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_nonneg(x: Column) -> Column:
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * x)
    poly = F.lit(AS_A[4])
    for a in reversed(AS_A[:4]):
        poly = poly * t + F.lit(a)
    return poly * t * F.exp(-(x * x))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard-normal tail probability at |z|."""
    return erfc_nonneg(F.abs(z) / F.lit(math.sqrt(2.0)))
