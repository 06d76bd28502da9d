"""Data quality of deliveries, the station registry, scenarios and the weather feed.

Grouped counts use partial aggregation, so a station, day or group of
copies holding a large share of the rows is reduced on the map side before
any shuffle.  Even the retries of the weather feed, which depend on the
order of a station's replies, are counted from per-minute aggregates, so
no task receives all replies of a busy station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.functions.labels import classify_band
from aqframe.operators.cleaning import complete_condition
from aqframe.schema import DATE, LOADED_AT, STATION

MICROS_PER_DAY = 86_400_000_000


def normalize_name(c: Column) -> Column:
    """Trim surrounding white space (any Unicode space) and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros(loaded_at: Column, date: Column) -> Column:
    """Time from midnight UTC at the start of ``date`` to ``loaded_at``."""
    return F.unix_micros(loaded_at) - F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)


def data_completeness(current: DataFrame) -> DataFrame:
    """Per station and year: span, delivered, complete, measured and missing days.

    ``current`` holds the latest version of every station-day, complete or
    not.  The span runs from the station's first to last current date.
    """
    complete = complete_condition()
    measured = complete & (F.col("sensor_count") > 0)
    per_year = current.groupBy(STATION, F.year(DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("delivered_days"),
        F.count_if(complete).alias("complete_days"),
        F.count_if(measured).alias("measured_days"),
        F.min(DATE).alias("_first"),
        F.max(DATE).alias("_last"),
    )
    station = Window.partitionBy(STATION)
    lo = F.min("_first").over(station)
    hi = F.max("_last").over(station)
    start = F.greatest(lo, F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    end = F.least(hi, F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    out = per_year.withColumn("span_days", (F.datediff(end, start) + 1).cast("int"))
    return out.select(
        STATION,
        "year",
        "span_days",
        "delivered_days",
        "complete_days",
        "measured_days",
        (F.col("span_days") - F.col("delivered_days")).cast("long").alias("missing_days"),
        (F.col("complete_days") * F.lit(100.0) / F.col("span_days")).alias("completeness_pct"),
    )


def delivery_audit(daily_obs: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per station: repeated deliveries, revised days and late first deliveries.

    Rows sharing station, date and load time are exact copies, so distinct
    rows are distinct ``(station_id, date, loaded_at)`` triples and the wide
    text columns never enter the shuffle.
    """
    versions = daily_obs.groupBy(STATION, DATE, LOADED_AT).agg(F.count(F.lit(1)).alias("copies"))
    days = versions.groupBy(STATION, DATE).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min(LOADED_AT).alias("first_load"),
    )
    first_delay = delay_micros(F.col("first_load"), F.col(DATE))
    late = first_delay > F.lit(int(late_hours * 3_600_000_000))
    return days.groupBy(STATION).agg(
        F.sum("rows").alias("rows_loaded"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.count(F.lit(1)).alias("station_days"),
        F.count_if(F.col("versions") > 1).alias("revised_days"),
        F.count_if(late).alias("late_days"),
        F.floor(F.max(first_delay) / F.lit(MICROS_PER_DAY)).cast("int").alias("max_first_delay_days"),
    )


def late_delivery_profile(daily_obs: DataFrame, late_hours: float = 72.0, accuracy: int = 10000) -> DataFrame:
    """Per delivery batch (``source``): rows, share on time, approximate median and greatest delay in hours.

    One partial aggregate per batch; the median comes from a mergeable
    sketch (rank error at most rows / ``accuracy``), so a batch holding a
    large share of all rows is reduced map-side and never collected.
    """
    hours = delay_micros(F.col(LOADED_AT), F.col(DATE)) / F.lit(3_600_000_000.0)
    g = daily_obs.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(hours < F.lit(late_hours)).alias("_on_time"),
        F.percentile_approx(hours, 0.5, accuracy).alias("median_delay_hours"),
        F.max(hours).alias("max_delay_hours"),
    )
    return g.select(
        "source",
        "rows",
        (F.col("_on_time") * F.lit(100.0) / F.col("rows")).alias("on_time_pct"),
        "median_delay_hours",
        "max_delay_hours",
    )


def station_reference_check(daily_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct deliveries failing a registry check, with the first failing check."""
    rows = daily_obs.select(STATION, DATE, LOADED_AT, "city_code").dropDuplicates([STATION, DATE, LOADED_AT])
    reg = stations.select(
        STATION, F.col("city_code").alias("_reg_city"), "opened_on", "closed_on", F.lit(True).alias("_known")
    )
    joined = rows.join(reg, STATION, "left")
    outside = (F.col(DATE) < F.col("opened_on")) | (F.col("closed_on").isNotNull() & (F.col(DATE) >= F.col("closed_on")))
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_station"))
        .when(~F.col("city_code").eqNullSafe(F.col("_reg_city")), F.lit("city_mismatch"))
        .when(outside, F.lit("outside_service"))
    )
    checked = joined.select(STATION, DATE, LOADED_AT, problem.alias("problem"))
    return checked.filter(F.col("problem").isNotNull())


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Completeness, accepted ranges and a normalised, de-duplicated identifier."""
    complete = F.col("temp_c").isNotNull() & F.col("wind_kmh").isNotNull() & F.col("pressure_hpa").isNotNull()
    in_range = in_input_ranges(F.col("temp_c"), F.col("wind_kmh"), F.col("pressure_hpa"))
    key = normalize_name(F.col("scenario_id"))
    out = scenarios.select(
        "scenario_id", key.alias("scenario_key"), complete.alias("complete"), in_range.alias("in_range")
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("scenario_key")) > 1
    return out.withColumn("duplicate_key", dup)


def weather_reply_health(parsed: DataFrame, retry_seconds: int = 60) -> DataFrame:
    """Per station and month: replies, usable replies, failures by kind and quick retries.

    A retry is a reply at most ``retry_seconds`` after the station's previous
    reply.  Replies are cut into buckets of that width: every reply after
    the first of its bucket is a retry, and the first is one when the last
    reply of the bucket before is close enough (earlier buckets are too far).
    So retries come from a partial aggregate per (station, bucket) and one
    equi-join of those aggregates with the preceding bucket, with no window
    over a station's replies; a station or minute holding a large share of
    the replies is reduced map-side.  Buckets start on whole minutes, so
    each lies inside one month.
    """
    width = retry_seconds * 1_000_000
    us = F.unix_micros(F.col("requested_at"))
    r = parsed.select(
        STATION,
        F.floor(us / F.lit(width)).alias("_bucket"),
        us.alias("_us"),
        F.col("status"),
        F.col("ok"),
    )
    buckets = r.groupBy(STATION, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.count_if(F.col("ok")).alias("_ok"),
        F.count_if(F.col("status") != 200).alias("_http"),
        F.count_if((F.col("status") == 200) & ~F.col("ok")).alias("_bad"),
    )
    before = buckets.select(STATION, (F.col("_bucket") + 1).alias("_bucket"), F.col("_last").alias("_prev_last"))
    joined = buckets.join(before, [STATION, "_bucket"], "left")
    first_is_retry = F.col("_prev_last").isNotNull() & (F.col("_first") - F.col("_prev_last") <= F.lit(width))
    start_us = F.col("_bucket") * F.lit(width)
    month = F.trunc(F.date_from_unix_date(F.floor(start_us / F.lit(MICROS_PER_DAY)).cast("int")), "month")
    g = joined.groupBy(STATION, month.alias("month")).agg(
        F.sum("_n").alias("replies"),
        F.sum("_ok").alias("ok_replies"),
        F.sum("_http").alias("http_errors"),
        F.sum("_bad").alias("bad_bodies"),
        F.sum(F.col("_n") - 1 + first_is_retry.cast("long")).alias("retries"),
    )
    return g.withColumn("ok_pct", F.col("ok_replies") * F.lit(100.0) / F.col("replies"))


# Manual starting values of the what-if inputs, used when no live reading exists.
MANUAL_TEMP = 12.0
MANUAL_WIND = 15.0
MANUAL_PRESS = 1013.0


def in_input_ranges(temp: Column, wind: Column, press: Column) -> Column:
    """Accepted input ranges: −5..35 °C, 0..80 km/h, 950..1045 hPa, bounds included."""
    return F.coalesce(temp.between(-5.0, 35.0) & wind.between(0.0, 80.0) & press.between(950.0, 1045.0), F.lit(False))


def latest_ok_reply(parsed: DataFrame) -> DataFrame:
    """Per station: counts and the usable reply with the greatest request time (ties to the greater id)."""
    order = F.struct(F.col("requested_at"), F.col("reply_id"))
    pick = F.struct("reply_id", "requested_at", "temp", "wind", "press")
    return parsed.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("ok")).alias("ok_replies"),
        F.max_by(F.when(F.col("ok"), pick), F.when(F.col("ok"), order)).alias("_last"),
    )


def live_conditions(parsed: DataFrame) -> DataFrame:
    """Latest usable live weather per station, else the manual starting values."""
    last = latest_ok_reply(parsed)
    has = F.col("_last").isNotNull()
    temp = F.when(has, F.col("_last.temp")).otherwise(F.lit(MANUAL_TEMP))
    wind = F.when(has, F.col("_last.wind")).otherwise(F.lit(MANUAL_WIND))
    press = F.when(has, F.col("_last.press")).otherwise(F.lit(MANUAL_PRESS))
    return last.select(
        STATION,
        temp.alias("temp"),
        wind.alias("wind"),
        press.alias("press"),
        F.when(has, F.lit("live")).otherwise(F.lit("default")).alias("source"),
        F.col("_last.reply_id").alias("reply_id"),
        in_input_ranges(temp, wind, press).alias("in_range"),
    )


def latest_station_status(daily_obs: DataFrame, current: DataFrame, stations: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Status board of every registered station: last delivery and last measured day."""
    deliveries = daily_obs.groupBy(STATION).agg(F.max(LOADED_AT).alias("last_delivery_at"))
    measured = current.filter(complete_condition() & (F.col("sensor_count") > 0))
    last = measured.groupBy(STATION).agg(F.max_by(F.struct(DATE, "pm25_mean"), F.col(DATE)).alias("_m"))
    board = stations.select(STATION, "station_code", "city_code").join(deliveries, STATION, "left").join(last, STATION, "left")
    last_date = F.col("_m.date")
    return board.select(
        STATION,
        "station_code",
        "city_code",
        "last_delivery_at",
        last_date.alias("last_measured_date"),
        F.col("_m.pm25_mean").alias("last_pm25"),
        classify_band(F.col("_m.pm25_mean")).alias("last_band"),
        F.datediff(F.to_date(F.lit(as_of)), last_date).alias("days_since"),
    )
