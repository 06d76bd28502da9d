"""Column names shared by the operators."""

STATION = "station_id"
DATE = "date"
LOADED_AT = "loaded_at"

# The ten daily measures of an observation row, in table order.
MEASURES = [
    "pm25_mean",
    "pm10_mean",
    "no2_mean",
    "so2_mean",
    "co_mean",
    "o3_mean",
    "temp_avg",
    "wind_speed",
    "pressure",
    "precipitation",
]

# A row is complete when these are all present (non-null and not NaN).
COMPLETENESS_COLUMNS = MEASURES + ["sensor_count"]

# All columns of a delivered observation row, in table order.
DAILY_COLUMNS = ["station_id", "city_code", "date"] + MEASURES + [
    "sensor_count",
    "loaded_at",
    "source",
    "qc_note",
]

# Forecast features by position: 0 target, 1 temperature, 2 wind, 3 pressure.
FORECAST_FEATURES = ["pm25_mean", "temp_avg", "wind_speed", "pressure"]

# Variables of the correlation matrix, in display order.
CORRELATION_VARIABLES = [
    "pm25_mean",
    "no2_mean",
    "so2_mean",
    "co_mean",
    "pm10_mean",
    "temp_avg",
    "wind_speed",
    "pressure",
]

# Drivers of the sampled scatter fits (every correlation variable but the target).
SAMPLE_DRIVERS = CORRELATION_VARIABLES[1:]

# Names under which a driver can also be chosen.
DRIVER_LABELS = {
    "NO₂": "no2_mean",
    "SO₂": "so2_mean",
    "CO": "co_mean",
    "PM10": "pm10_mean",
    "Temperature": "temp_avg",
    "Wind speed": "wind_speed",
    "Pressure": "pressure",
}

# Drivers tested for significance: all nine measures other than the target.
SIGNIFICANCE_DRIVERS = [
    "no2_mean",
    "so2_mean",
    "co_mean",
    "pm10_mean",
    "o3_mean",
    "temp_avg",
    "wind_speed",
    "pressure",
    "precipitation",
]

# Raw variables of the importance model, and which of them are weather.
IMPORTANCE_FEATURES = [
    "temp_avg",
    "pressure",
    "wind_speed",
    "o3_mean",
    "no2_mean",
    "pm10_mean",
    "so2_mean",
    "co_mean",
]
METEOROLOGICAL = ["temp_avg", "pressure", "wind_speed"]
