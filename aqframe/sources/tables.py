"""Stored Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  The schemas of the
project's tables are declared here, so reading one needs no footer scan to
infer its schema, and a file whose types drift fails at the scan instead of
deep inside a job.  Reading goes through ``spark.read.parquet`` so filters
and projections applied later reach the scan (``PushedFilters`` and
``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "daily_obs": (
        "station_id bigint, city_code string, date date, pm25_mean double, pm10_mean double, no2_mean double, "
        "so2_mean double, co_mean double, o3_mean double, temp_avg double, wind_speed double, pressure double, "
        "precipitation double, sensor_count int, loaded_at timestamp, source string, qc_note string"
    ),
    "stations": (
        "station_id bigint, station_code string, station_name string, city_code string, site_type string, "
        "latitude double, longitude double, elevation_m double, opened_on date, closed_on date"
    ),
    "cities": "city_code string, city_name string, country_code string, timezone string, latitude double, longitude double",
    "obs_files": "file_name string, line_no int, line string",
    "weather_replies": "reply_id bigint, station_id bigint, requested_at timestamp, status int, body string",
    "predictions": "station_id bigint, model string, date date, actual double, predicted double, scored_at timestamp",
    "model_metrics": "model string, mae double, rmse double, stored_at timestamp",
    "scenarios": "scenario_id string, city_code string, temp_c double, wind_kmh double, pressure_hpa double",
    "scaler_stats": "position int, feature string, data_min double, data_range double",
    "model_weights": "tensor string, shape array<int>, values array<float>",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name, with its declared schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
