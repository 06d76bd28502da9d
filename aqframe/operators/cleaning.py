"""From delivered rows to the clean daily table.

Deliveries of a station-day can repeat exactly or be revised later, so the
first step everywhere is *latest version*: per ``(station_id, date)`` the row
with the greatest ``loaded_at``.  A later version replaces an earlier one
whole.  Completeness is tested on that row only, so a current row with a gap
is dropped even if an older version of the day was complete.

Plan shape: the latest-version step is a top-1 per key.  Spark plans it as a
partial ``WindowGroupLimit`` before the exchange (map-side, so exact repeats
and superseded versions are dropped before the shuffle), an exchange on
``(station_id, date)`` and a final top-1.  Keys are station-days, so no key
is hot even when one station or city holds a large share of the rows.
Filters on ``date`` or ``station_id`` commute with the step and Catalyst
pushes them to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.schema import COMPLETENESS_COLUMNS, DATE, LOADED_AT, STATION


def latest_versions(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (STATION, DATE),
    order: str = LOADED_AT,
) -> DataFrame:
    """Per key, the row with the greatest ``order`` value.

    ``columns`` narrows the carried columns (the key columns are always
    kept); leaving out wide text columns the caller does not need keeps them
    out of the shuffle.  Rows tying on the key and ``order`` must be exact
    copies, so the choice among them does not matter.
    """
    keep = list(columns) if columns is not None else list(df.columns)
    keep = [c for c in df.columns if c in set(keep) | set(keys) | {order}]
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.select(*keep).withColumn("_version_rank", F.row_number().over(w))
    return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")


def is_present(c: Column) -> Column:
    """Non-null and, for floating columns, not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def complete_condition(columns: Sequence[str] = COMPLETENESS_COLUMNS) -> Column:
    cond = None
    for name in columns:
        term = is_present(F.col(name))
        cond = term if cond is None else cond & term
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = COMPLETENESS_COLUMNS) -> DataFrame:
    """Keep rows whose listed columns are all non-null and not NaN.

    Infinities count as present and negative values are kept.
    """
    return df.filter(complete_condition(columns))


def current_complete(
    daily_obs: DataFrame,
    columns: Sequence[str] | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Latest version of each station-day, kept when complete.

    ``columns`` lists the columns the caller needs besides the keys.
    Completeness is tested on every delivered row and travels as one flag of the row that wins,
    so measures that the caller does not use never cross the shuffle.  A year
    range becomes a ``date`` range so that it reaches the Parquet scan.
    """
    df = daily_obs
    if start_year is not None or end_year is not None:
        df = filter_years(df, start_year, end_year)
    wanted = None
    if columns is not None:
        wanted = list(dict.fromkeys(list(columns) + COMPLETENESS_COLUMNS))
        wanted.append("_complete")
    flagged = df.withColumn("_complete", complete_condition())
    return latest_versions(flagged, wanted).filter("_complete").drop("_complete")


def filter_years(df: DataFrame, start: int | None = 2017, end: int | None = 2025, date_col: str = DATE) -> DataFrame:
    """Keep a year range, both ends included, as a date range.

    ``year(date) BETWEEN`` would not reach the Parquet scan; a range on the
    date column does.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.make_date(F.lit(start), F.lit(1), F.lit(1)))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.make_date(F.lit(end), F.lit(12), F.lit(31)))
    return df.filter(cond)


def parse_dates(df: DataFrame, column: str = DATE, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse a text date column; malformed text fails the job under ANSI mode, a blank becomes NULL."""
    text = F.col(column)
    blank = text.isNull() | (F.trim(text) == "")
    return df.withColumn(column, F.when(blank, F.lit(None).cast("date")).otherwise(F.to_date(text, fmt)))


def calendar_parts(df: DataFrame, date_col: str = DATE) -> DataFrame:
    """Add ``year`` and ``month`` (1–12) of the date."""
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


def measured_only(df: DataFrame) -> DataFrame:
    """Days measured by at least one sensor; modelled or filled days drop out."""
    return df.filter(F.col("sensor_count") > 0)


def chronological_index(df: DataFrame, keys: Sequence[str] = (STATION,), date_col: str = DATE, name: str = "row_index") -> DataFrame:
    """Number each series' rows from 0 in date order; repeats are kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col))
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
