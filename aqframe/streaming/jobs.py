"""Streaming jobs: current-table upserts, exceedance monitoring, band alerts and live weather.

Sinks are written per micro-batch in an idempotent way:

* the current table is merged (latest delivery per station-day wins), which
  gives the same table however often a batch is applied;
* other sinks write each batch's output into its own ``batch_id`` partition
  with a dynamic partition overwrite, so a replayed batch replaces its own
  earlier attempt.

Running results (a station-day's latest version, a station's latest weather) are
streaming aggregates: rows are combined before the shuffle, and the
checkpointed state store holds a few numbers per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.functions.labels import classify_band
from aqframe.operators.cleaning import complete_condition
from aqframe.operators.quality import delay_micros, latest_ok_reply
from aqframe.plans import current_table
from aqframe.plans.outputs import input_version, is_folder, job_path, path_exists
from aqframe.sources.tables import TABLE_SCHEMAS, table_path
from aqframe.sources.weather import parse_replies

LATE_AFTER_HOURS = 72


def stream_source(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files in ``folder``.

    ``folder`` holds the table as a folder ``<table>.parquet`` of part files, as a file of
    that name or, for a landing folder of deliveries, as files ``<table>*.parquet``.
    """
    stored = table_path(folder, table)
    if is_folder(spark, stored):
        folder, pattern = stored, "*.parquet"
    else:
        pattern = f"{table}*.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None, mode: str = "append") -> None:
    """Process everything available, batch by batch, resuming from ``checkpoint``."""
    ship_package(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows into its own partition, replacing an earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_per_key(path: str, spark: SparkSession, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*columns)


# ---------------------------------------------------------------- daily loads


def run_stream_daily_loads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert streamed deliveries into the current station-day table; late rows are never cut off."""
    scope = None if out_dir else source_dir or input_version(spark, tables_dir, "daily_obs")
    path = job_path(spark, "stream_daily_loads", "current", out_dir, scope=scope)
    ckpt = job_path(spark, "stream_daily_loads", "_checkpoint", out_dir, scope=scope)
    source = stream_source(spark, source_dir or tables_dir, "daily_obs", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current_table.merge_batch(spark, path, batch)

    run_to_end(source, handle, ckpt)
    return current_table.read_current(spark, path)


# ---------------------------------------------------------- exceedance monitor

def on_time_days(deliveries: DataFrame, guideline: float = 5.0) -> DataFrame:
    """Per station-day: the verdict on its latest on-time version, and the late rows.

    ``verdict`` is 0 for an incomplete version, 1 for a complete one and 2 for a
    complete one above the guideline; it is null where every row was late.
    """
    is_late = delay_micros(F.col("loaded_at"), F.col("date")) >= F.lit(LATE_AFTER_HOURS * 3_600_000_000)
    above = F.coalesce(F.col("pm25_mean") > F.lit(guideline), F.lit(False))
    rows = deliveries.select(
        "station_id",
        "date",
        is_late.alias("late"),
        F.when(~is_late, F.unix_micros("loaded_at")).alias("loaded"),
        F.when(~complete_condition(), 0).when(above, 2).otherwise(1).alias("verdict"),
    )
    return rows.groupBy("station_id", "date").agg(F.max_by("verdict", "loaded").alias("verdict"), F.count_if("late").alias("late_rows"))


def run_stream_exceedance_monitor(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source_dir: str | None = None, max_files_per_trigger: int | None = None, guideline: float = 5.0
) -> DataFrame:
    """Running yearly exceedance per station from on-time deliveries; late rows are counted aside.

    A row is on time when it arrives less than 72 hours after midnight UTC
    at the start of its date.  Per station-day the latest on-time version
    counts if complete.
    """
    scope = None if out_dir else source_dir or input_version(spark, tables_dir, "daily_obs")
    updates = job_path(spark, "stream_exceedance_monitor", "updates", out_dir, scope=scope)
    ckpt = job_path(spark, "stream_exceedance_monitor", "_checkpoint", out_dir, scope=scope)
    source = stream_source(spark, source_dir or tables_dir, "daily_obs", max_files_per_trigger)
    run_to_end(on_time_days(source, guideline), lambda b, i: write_batch(b, updates, i), ckpt, mode="update")
    days = latest_per_key(updates, spark, ["station_id", "date"], ["station_id", "date", "verdict", "late_rows"])
    latest = days.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count_if(F.col("verdict") > 0).alias("n_days"),
        F.count_if(F.col("verdict") == 2).alias("days_above"),
        F.sum("late_rows").alias("late_rows"),
    )
    late = latest.groupBy("station_id").agg(F.sum("late_rows").alias("late_rows"))
    late.write.mode("overwrite").parquet(job_path(spark, "stream_exceedance_monitor", "late_rows", out_dir, scope=scope))
    result = latest.filter(F.col("n_days") > 0).select(
        "station_id", F.col("year").cast("int").alias("year"), "n_days", "days_above", (F.col("days_above") * F.lit(100.0) / F.col("n_days")).alias("pct_above")
    )
    return result


# ---------------------------------------------------------------- band alerts


def run_stream_band_alerts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source_dir: str | None = None, max_files_per_trigger: int | None = None, threshold: float = 15.0
) -> DataFrame:
    """An alert for every distinct delivered station-day in an unhealthy band, exactly once.

    Repeats are dropped by streaming de-duplication on (station, date,
    load time), whose state is checkpointed, so an alert is never emitted
    twice across batches or restarts.
    """
    scope = None if out_dir else source_dir or input_version(spark, tables_dir, "daily_obs")
    alerts = job_path(spark, "stream_band_alerts", "alerts", out_dir, scope=scope)
    ckpt = job_path(spark, "stream_band_alerts", "_checkpoint", out_dir, scope=scope)
    source = stream_source(spark, source_dir or tables_dir, "daily_obs", max_files_per_trigger)
    pm = F.col("pm25_mean")
    high = source.filter(pm.isNotNull() & ~F.isnan(pm) & (pm > F.lit(threshold)))
    distinct = high.select("station_id", "date", "loaded_at", "pm25_mean").dropDuplicates(["station_id", "date", "loaded_at"])
    banded = distinct.withColumn("band", classify_band(pm))
    run_to_end(banded, lambda b, i: write_batch(b, alerts, i), ckpt)
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], "station_id long, date date, loaded_at timestamp, pm25_mean double, band string")
    return spark.read.parquet(alerts).select("station_id", "date", "loaded_at", "pm25_mean", "band")


# ----------------------------------------------------------- weather conditions

def run_stream_weather_conditions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each station's latest usable live weather and feed counts, kept up to date from the reply stream.

    A reply arriving after a newer one never replaces it: the kept reply is
    the greatest by (request time, reply id), whatever the arrival order.
    """
    scope = None if out_dir else source_dir or input_version(spark, tables_dir, "weather_replies")
    updates = job_path(spark, "stream_weather_conditions", "updates", out_dir, scope=scope)
    ckpt = job_path(spark, "stream_weather_conditions", "_checkpoint", out_dir, scope=scope)
    source = stream_source(spark, source_dir or tables_dir, "weather_replies", max_files_per_trigger)
    running = latest_ok_reply(parse_replies(source)).select("station_id", "replies", "ok_replies", "_last.*")
    run_to_end(running, lambda b, i: write_batch(b, updates, i), ckpt, mode="update")
    values = ["replies", "ok_replies", "reply_id", "requested_at", "temp", "wind", "press"]
    latest = latest_per_key(updates, spark, ["station_id"], ["station_id", *values])
    return latest.withColumnsRenamed({"reply_id": "last_ok_reply_id", "requested_at": "last_ok_at"})
