"""One daily table per city, with the driver statistics and the outlook computed on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqframe.operators import drivers as D
from aqframe.operators import outlook
from aqframe.operators import scenarios as SC
from aqframe.operators import series as T
from aqframe.operators.cleaning import measured_only
from aqframe.operators.summaries import daily_means
from aqframe.plans.daily import clean_daily
from aqframe.plans.forecast import valid_scenarios
from aqframe.plans.forecaster import load_forecaster
from aqframe.plans.outputs import job_path, write_csv_per, write_table
from aqframe.schema import FORECAST_FEATURES, MEASURES
from aqframe.sources.tables import read_table

CITY = ["city_code"]


def run_city_dashboard_data(
    spark: SparkSession,
    tables_dir: str,
    drivers: Sequence[str] | None = None,
    horizon: int = 7,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Each city's stations combined into one daily table, as a CSV file per city for tools that read a single city.

    Written alongside from the same rows: the correlations and sampled line fits of PM2.5 and the ``drivers``, chosen by column
    name or display label, and the what-if outlook per city and scenario.  A city with fewer measured days
    than the forecaster's window has no outlook.
    """
    columns = D.driver_columns(drivers)
    variables = [D.TARGET, *columns]

    def path(table: str) -> str:
        return job_path(spark, "city_dashboard_data", table, out_dir, None if out_dir else tables_dir)

    means = daily_means(clean_daily(spark, tables_dir), read_table(spark, tables_dir, "stations"), CITY)
    days = write_table(means.select(*CITY, "date", *MEASURES, "sensor_count"), path("daily"))
    write_csv_per(days, path("csv"), "city_code", "date")

    write_table(D.correlation_matrix(days, variables, CITY), path("drivers_report"))
    fits = D.line_fits(D.sample_rows(days, keys=CITY), columns, keys=CITY)
    write_table(fits.select(*CITY, "driver", "n", "slope", "intercept", "r"), path("driver_line_fit"))

    model = load_forecaster(spark, tables_dir, model_dir)
    recent = T.latest_rows(measured_only(days), model.lookback, FORECAST_FEATURES, CITY)
    paired = SC.city_scenarios(T.lookback_windows(recent, model.lookback, FORECAST_FEATURES, CITY), valid_scenarios(spark, tables_dir))
    window = SC.overwrite_recent_weather(F.col("window"), *map(F.col, SC.WEATHER))
    histories = paired.select(*CITY, "scenario_id", window.alias("window"))
    write_table(outlook.outlook(histories, model.scorer, model.mins, model.ranges, horizon, [*CITY, "scenario_id"]), path("outlook"))
    return days
