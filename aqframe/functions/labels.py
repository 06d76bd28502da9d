"""Health bands, calendar labels, skill labels and feature groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqframe.schema import METEOROLOGICAL

# Upper edges (inclusive) of the daily PM2.5 health bands, in µg/m³.
BAND_EDGES = (5.0, 15.0, 35.0)
BAND_NAMES = ("Good", "Moderate", "Unhealthy", "Very Unhealthy")

# Three-letter English month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Winter runs from October to February.
WINTER_MONTHS = [10, 11, 12, 1, 2]

# Minus sign used in improvement labels (U+2212).
MINUS = "−"


def classify_band(value: Column, edges=BAND_EDGES, names=BAND_NAMES) -> Column:
    """Band of a PM2.5 value; each upper edge belongs to the band below it."""
    expr = F.when(value <= F.lit(edges[0]), F.lit(names[0]))
    for edge, name in zip(edges[1:], names[1:-1]):
        expr = expr.when(value <= F.lit(edge), F.lit(name))
    expr = expr.otherwise(F.lit(names[-1]))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr)


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def is_winter(month: Column) -> Column:
    return month.isin(WINTER_MONTHS)


def skill_label(skill_pct: Column) -> Column:
    """'−N%' for an improvement, 'baseline' for none, '+N% (worse)' otherwise."""
    n = F.abs(skill_pct).cast("string")
    return (
        F.when(skill_pct.isNull(), F.lit(None).cast("string"))
        .when(skill_pct > 0, F.concat(F.lit(MINUS), n, F.lit("%")))
        .when(skill_pct == 0, F.lit("baseline"))
        .otherwise(F.concat(F.lit("+"), n, F.lit("% (worse)")))
    )


def feature_group(feature: Column) -> Column:
    return F.when(feature.isin(METEOROLOGICAL), F.lit("meteorological")).otherwise(F.lit("pollutant"))
