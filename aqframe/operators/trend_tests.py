"""Monotonic trend tests on yearly series per station.

A station's yearly series has one value per calendar year, so it is small
and bounded by the data's span in years.  Each series is collected into one
array per station and tested with array functions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqframe.functions.stats import normal_two_sided_p, safe_slope
from aqframe.schema import STATION


def _mann_kendall_s(xs: Column, n: Column) -> Column:
    """S = Σ over pairs i < j of sign(x_j − x_i), with 1-based array positions."""
    def row_sum(acc, i):
        later = F.slice(xs, i + 1, n - i)
        inner = F.aggregate(later, F.lit(0).cast("long"), lambda a, xj: a + F.signum(xj - F.element_at(xs, i)).cast("long"))
        return acc + inner

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0).cast("long"), row_sum)


def _tie_term(xs: Column) -> Column:
    """Σ t(t − 1)(2t + 5) over groups of t equal values."""
    counts = F.transform(F.array_distinct(xs), lambda v: F.size(F.filter(xs, lambda x: x == v)).cast("double"))
    return F.aggregate(counts, F.lit(0.0), lambda acc, t: acc + t * (t - 1) * (t * 2 + 5))


def judged(stats: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add the continuity-corrected z of ``s`` and ``var_s``, its two-sided p-value and the verdict."""
    s, spread = F.col("s"), F.sqrt("var_s")
    varies = F.col("var_s") > 0
    z = F.when((s > 0) & varies, (s - 1) / spread).when((s < 0) & varies, (s + 1) / spread).otherwise(F.lit(0.0))
    sure = F.col("p_value") < alpha
    verdict = F.when(sure & (s > 0), "Increasing").when(sure & (s < 0), "Decreasing").otherwise("Inconclusive")
    return stats.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z"))).withColumn("verdict", verdict)


def mann_kendall(yearly: DataFrame, value: str, alpha: float = 0.05, min_years: int = 3, keys=(STATION,)) -> DataFrame:
    """Mann-Kendall test per series of yearly values ordered by year.

    Variance is tie-corrected, z is continuity-corrected and the p-value is
    two-sided.  Series with fewer than ``min_years`` values give no row.
    """
    packed = yearly.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("year", F.col(value).alias("v")))).alias("_s"))
    xs = F.transform(F.col("_s"), lambda s: s["v"])
    n = F.size(F.col("_s"))
    base = packed.select(*keys, xs.alias("xs"), n.cast("long").alias("n_years")).filter(F.col("n_years") >= min_years)
    nd = F.col("n_years").cast("double")
    s = _mann_kendall_s(F.col("xs"), F.col("n_years").cast("int"))
    var_s = (nd * (nd - 1) * (nd * 2 + 5) - _tie_term(F.col("xs"))) / F.lit(18.0)
    stats = base.select(*keys, "n_years", s.alias("s"), var_s.alias("var_s"))
    return judged(stats, alpha).select(*keys, "n_years", "s", "var_s", "z", "p_value", "verdict")


def exceedance_trend(yearly_pct: DataFrame, keys=(STATION,)) -> DataFrame:
    """Least-squares slope of the yearly exceedance percentage and its direction."""
    g = yearly_pct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_years"), safe_slope(F.col("pct_above"), F.col("year").cast("double")).alias("slope")
    )
    verdict = F.when(F.col("slope") > 0, F.lit("Worsening")).when(F.col("slope") < 0, F.lit("Improving")).otherwise(F.lit("Stable"))
    return g.withColumn("slope", F.when(F.col("n_years") >= 2, F.col("slope"))).withColumn("verdict", verdict)
