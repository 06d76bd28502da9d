"""Every variable of the CSV exports, known or not, with inferred types.

Files name different variables in different orders.  One pass over all cells, grouped by variable, keeps
mergeable facts: which types still fit, distinct-count and quantile sketches, least and greatest value.  Each
type is then the narrowest that fits every value, and the table gets one column per variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqframe.sources.exports import DATE_PATTERN, is_missing

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

#: Relative standard deviation of distinct counts, and accuracy of medians (greatest rank error: values / accuracy).
DISTINCT_ERROR = 0.01
MEDIAN_ACCURACY = 10_000


def as_type(cell: Column, kind: str) -> Column:
    """A cell's text as a value of an inferred type; null if missing."""
    present = F.when(~is_missing(cell), cell)
    return present if kind == "string" else present.try_cast(kind)


def variable_profile(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Type, spread and gaps of each variable that ``headers`` name, over ``records`` with a ``cells`` map.

    The type is the first of bigint, double, date and string that fits all values, and double without
    values.  Numeric variables have a least and greatest value and an approximate median.
    """
    total = records.count()
    named = headers.select("file_name", F.explode("names").alias("variable")).groupBy("variable").agg(F.count("*").alias("files"))
    cells = records.select(F.explode("cells").alias("variable", "cell")).filter(~is_missing(F.col("cell")))
    cell = F.col("cell")
    whole = F.when(cell.rlike(_WHOLE), cell.try_cast("bigint"))
    # Adding zero makes the negative zero equal to the other.
    number = F.when(cell.rlike(_DECIMAL), cell.try_cast("double") + F.lit(0.0))
    day = F.when(cell.rlike(DATE_PATTERN), F.try_to_date(cell, "yyyy-MM-dd"))
    read = cells.select("variable", "cell", whole.alias("whole"), number.alias("number"), day.alias("day"))
    facts = read.groupBy("variable").agg(
        F.count("*").alias("n"),
        *[F.count(c).alias(f"n_{c}") for c in ("whole", "number", "day")],
        *[F.approx_count_distinct(c, DISTINCT_ERROR).alias(f"d_{c}") for c in ("cell", "whole", "number")],
        F.min("number").alias("low"),
        F.max("number").alias("high"),
        F.percentile_approx("number", 0.5, MEDIAN_ACCURACY).alias("middle"),
    )
    n = F.coalesce("n", F.lit(0))
    kind = (
        F.when(n == 0, "double")
        .when(F.col("n_whole") == n, "bigint")
        .when(F.col("n_number") == n, "double")
        .when(F.col("n_day") == n, "date")
        .otherwise("string")
    )
    distinct = F.when(F.col("data_type") == "bigint", F.col("d_whole")).when(F.col("data_type") == "double", F.col("d_number"))
    numeric = F.col("data_type").isin("bigint", "double")
    return named.join(facts, "variable", "left").withColumn("data_type", kind).select(
        "variable",
        "data_type",
        "files",
        (F.try_divide((F.lit(total) - n) * 100.0, F.lit(total))).alias("missing_pct"),
        F.coalesce(distinct, "d_cell", F.lit(0)).alias("n_distinct"),
        *[F.when(numeric, F.col(c)).alias(name) for c, name in (("low", "min_value"), ("high", "max_value"), ("middle", "median"))],
    )


def column_labels(variables: Sequence[str]) -> dict[str, str]:
    """A column name for each variable: its own, numbered where it is empty or differs from another only in case."""
    labels: dict[str, str] = {}
    taken: set[str] = set()
    for variable in sorted(variables):
        label, number = variable or "unnamed", 1
        while label.lower() in taken:
            number += 1
            label = f"{variable or 'unnamed'} ({number})"
        taken.add(label.lower())
        labels[variable] = label
    return labels


def typed_table(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per record and one column per variable, in the order of their names; a variable that a file lacks is null."""
    labels = column_labels(list(types))
    return records.select(*[as_type(F.element_at("cells", F.lit(v)), types[v]).alias(labels[v]) for v in sorted(types)])
