"""Per-station daily series: gaps, fills, rolling means, lags and windows.

All operators here take clean rows (one per station-day) and use windows
partitioned by ``station_id`` and ordered by ``date``.  After the
latest-version step a station holds at most one row per calendar day, so a
window partition is bounded by the days in the data span (about 3,650 per
decade) however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqframe.schema import DATE, FORECAST_FEATURES, STATION


def _by_date(keys: Sequence[str] = (STATION,)):
    return Window.partitionBy(*keys).orderBy(DATE)


def _gap_spans(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Each kept day with the next kept day of its series and that day's value; a repeated day is an error."""
    w = _by_date(keys)
    series = F.concat_ws(", ", *[F.concat(F.lit(f"{k} "), F.coalesce(F.col(k).cast("string"), F.lit("null"))) for k in keys])
    twice = F.raise_error(F.concat(F.lit("two rows on "), F.col(DATE).cast("string"), F.lit(" in the series of "), series))
    following = F.lead(DATE).over(w)
    return df.select(
        *keys,
        F.col(DATE).alias("_p"),
        F.col(value).alias("_vp"),
        F.when(following == F.col(DATE), twice.cast("date")).otherwise(following).alias("_q"),
        F.lead(value).over(w).alias("_vq"),
    )


def _expand(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per day from each kept day up to (not including) the next one."""
    last = F.coalesce(F.date_sub(F.col("_q"), 1), F.col("_p"))
    return spans.select(*keys, "_p", "_vp", "_q", "_vq", F.explode(F.sequence(F.col("_p"), last)).alias(DATE))


def densify_daily(df: DataFrame, value: str = "pm25_mean", keys: Sequence[str] = (STATION,)) -> DataFrame:
    """One row per calendar day from each series' first to last row.

    Added days carry a null value and ``is_filled`` true.  A series with two
    rows on one date stops the job.
    """
    rows = _expand(_gap_spans(df, value, keys), keys)
    filled = F.col(DATE) != F.col("_p")
    return rows.select(
        *keys, DATE, F.when(filled, F.lit(None).cast("double")).otherwise(F.col("_vp")).alias(value), filled.alias("is_filled")
    )


def interpolate_linear(df: DataFrame, value: str = "pm25_mean", keys: Sequence[str] = (STATION,), out: str = "value") -> DataFrame:
    """Densify and fill each added day on the line between its neighbours in time.

    With p the kept day before an added day d and q the one after,
    ``value = v(p) + (v(q) − v(p)) × (d − p) / (q − p)`` in calendar days.
    """
    rows = _expand(_gap_spans(df, value, keys), keys)
    filled = F.col(DATE) != F.col("_p")
    frac = F.datediff(F.col(DATE), F.col("_p")) / F.datediff(F.col("_q"), F.col("_p"))
    interp = F.col("_vp") + (F.col("_vq") - F.col("_vp")) * frac
    return rows.select(*keys, DATE, F.when(filled, interp).otherwise(F.col("_vp")).alias(out), filled.alias("is_filled"))


def rolling_mean(df: DataFrame, value: str = "pm25_mean", n: int = 30, keys: Sequence[str] = (STATION,), out: str = "rolling_pm25") -> DataFrame:
    """Trailing mean over this row and up to ``n − 1`` earlier rows (rows, not days)."""
    if not 1 <= n:
        raise ValueError("window length must be positive")
    w = _by_date(keys).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


def require_history(df: DataFrame, min_rows: int = 731, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Series with at least ``min_rows`` rows: row count and first and last date."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")
    )
    return g.filter(F.col("n_rows") >= F.lit(min_rows))


def latest_rows(df: DataFrame, n: int = 60, features: Sequence[str] = FORECAST_FEATURES, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """The last ``n`` rows of each series; ``pos`` runs from 1 (oldest) to the count."""
    w = Window.partitionBy(*keys).orderBy(F.col(DATE).desc())
    ranked = df.select(*keys, DATE, *features).withColumn("_rn", F.row_number().over(w))
    top = ranked.filter(F.col("_rn") <= F.lit(n))
    taken = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = top.withColumn("pos", (taken - F.col("_rn") + 1).cast("int"))
    return out.select(*keys, DATE, "pos", *features)


def lookback_windows(rows: DataFrame, lookback: int = 60, features: Sequence[str] = FORECAST_FEATURES, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Pack each series' positioned rows into a time × feature matrix, oldest first.

    Series with fewer than ``lookback`` rows are left out; the others go on.
    Each collected group holds at most ``lookback`` rows.
    """
    packed = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(DATE).alias("last_date"),
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.array(*[F.col(f).cast("double") for f in features]).alias("row")))).alias("_rows"),
    )
    return packed.filter(F.col("_n") == F.lit(lookback)).select(
        *keys, "last_date", F.transform("_rows", lambda r: r["row"]).alias("window")
    )


def trailing_windows(df: DataFrame, features: Sequence[str], lookback: int, since: str, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """For each row dated ``since`` or later, its features and those of the ``lookback - 1`` rows before it, oldest first.

    Rows with a shorter history give none.  Rows too old for any window are dropped before windows are built.
    """
    old = F.col(DATE) < F.lit(since).cast("date")
    age = F.sum(old.cast("int")).over(Window.partitionBy(*keys).orderBy(F.desc(DATE)))
    needed = df.withColumn("_age", age).filter(F.col("_age") < lookback)
    row = F.array(*[F.col(f).cast("double") for f in features])
    window = F.collect_list(row).over(_by_date(keys).rowsBetween(1 - lookback, 0))
    built = needed.select(*keys, DATE, window.alias("window"))
    return built.filter(~old & (F.size("window") == lookback))


def high_runs(df: DataFrame, value: str = "pm25_mean", threshold: float = 15.0, min_days: int = 3, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Maximal runs of consecutive calendar days above a threshold.

    A day without a row ends a run.  Runs are found with the gaps-and-islands
    rule: among high days, ``date − row_number`` is constant within a run.
    """
    high = df.filter(F.col(value) > F.lit(threshold)).select(*keys, DATE, value)
    rn = F.row_number().over(_by_date(keys))
    islands = high.withColumn("_island", F.date_sub(F.col(DATE), rn))
    runs = islands.groupBy(*keys, "_island").agg(
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max(value).alias("peak_pm25"),
        F.avg(value).alias("mean_pm25"),
    )
    return runs.filter(F.col("n_days") >= F.lit(min_days)).drop("_island")


def calendar_lag(df: DataFrame, value: str, days: int, keys: Sequence[str] = (STATION,), out: str | None = None) -> DataFrame:
    """Value of the same series exactly ``days`` calendar days earlier, or null.

    A row-based ``lag`` would reach across gaps, so the lag is taken over a
    date range frame holding at most that one day.
    """
    name = out or f"lag_{days}"
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(DATE))).rangeBetween(-days, -days)
    return df.withColumn(name, F.first(value).over(w))


def persistence_pairs(df: DataFrame, value: str = "pm25_mean", keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Each day whose series also has the previous calendar day, with the error of a persistence forecast."""
    lagged = calendar_lag(df.select(*keys, DATE, value), value, 1, keys, "_prev")
    return lagged.filter(F.col("_prev").isNotNull()).select(*keys, DATE, (F.col(value) - F.col("_prev")).alias("error"))


def gaps(days: DataFrame, min_days: int = 1, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Runs of consecutive calendar days missing between a series' present days.

    ``days`` holds one row per present day.  Each present day is paired with
    the next one; a jump of more than one day is a gap from the day after to
    the day before.  Only gaps of at least ``min_days`` days are kept.
    """
    nxt = F.lead(DATE).over(_by_date(keys))
    pairs = days.select(*keys, F.col(DATE).alias("_d"), nxt.alias("_next"))
    length = F.datediff(F.col("_next"), F.col("_d")) - 1
    found = pairs.filter(F.col("_next").isNotNull() & (length >= F.lit(min_days)))
    return found.select(
        *keys,
        F.date_add(F.col("_d"), 1).alias("start_date"),
        F.date_sub(F.col("_next"), 1).alias("end_date"),
        length.cast("int").alias("n_days"),
    )
