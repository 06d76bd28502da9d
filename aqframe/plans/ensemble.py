"""What-if outlooks of the stacked ensemble, fitted once and stored."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqframe.executors import spread_by
from aqframe.functions.labels import classify_band
from aqframe.functions.rounding import round_like_python
from aqframe.operators import learning as L
from aqframe.operators import scenarios as SC
from aqframe.operators import series as T
from aqframe.plans.daily import clean_daily
from aqframe.plans.forecast import valid_scenarios
from aqframe.plans.models import run_supervised_frame
from aqframe.plans.outputs import input_version, job_path, path_exists
from aqframe.sources.tables import read_table

#: Days of history that the features of the next day reach back.
HISTORY = 7


def fit_ensemble(spark: SparkSession, tables_dir: str, model_dir: str, cutoff: str = L.CUTOFF) -> PipelineModel:
    """Fit the stacked ensemble on the days up to a cutoff and store it, replacing an earlier one in the folder."""
    rows = L.training_rows(run_supervised_frame(spark, tables_dir, cutoff)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.fit_stacked(rows, cutoff).write().overwrite().save(model_dir)
    finally:
        rows.unpersist()
    return PipelineModel.load(model_dir)


def ensemble_outlook(histories: DataFrame, model: PipelineModel, horizon: int = 7) -> DataFrame:
    """Recursive forecasts, one row per input row and step.

    ``histories`` has ``last_date``, the ``history`` of the last seven daily values, oldest first, and the weather
    of the first day; weather then drifts day by day.  The rounded forecast is what feeds back.
    """
    keys = [name for name in histories.columns if name not in ("last_date", "history", *SC.WEATHER)]
    state = histories.withColumn("forecasts", F.array().cast("array<double>"))
    for step in range(1, horizon + 1):
        # Dealt out anew, the rows of a step wait for those before it, so that a task runs one Python worker, not one per step.
        state, known = spread_by(state, keys), F.concat("history", "forecasts")
        rows = state.select(
            "*",
            *[F.element_at(known, -lag).alias(f"lag_{lag}") for lag in (1, 2, 7)],
            *[F.col(name).alias(feature) for name, feature in zip(SC.WEATHER, ("temp_avg", "wind_speed", "pressure"), strict=True)],
            F.month(F.date_add("last_date", step)).alias("month"),
        )
        rounded = round_like_python(F.col("prediction"))
        weather = dict(zip(SC.WEATHER, SC.drift_step(*map(F.col, SC.WEATHER)), strict=True))
        scored = model.transform(L.assemble(rows)).withColumn("forecasts", F.concat("forecasts", F.array(rounded)))
        state = scored.withColumns(weather).select(*state.columns)
    steps = state.select(*keys, "last_date", F.posexplode("forecasts").alias("place", "pm25_pred"))
    step = (F.col("place") + 1).cast("int")
    return steps.select(*keys, step.alias("step"), F.date_add("last_date", step).alias("date"), "pm25_pred", classify_band(F.col("pm25_pred")).alias("band"))


def run_ensemble_outlook(spark: SparkSession, tables_dir: str, horizon: int = 7, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Seven-day what-if outlook of every station and valid scenario with a stored stacked ensemble.

    ``model_dir`` names a stored ensemble, and its absence is an error.  Without it, the ensemble of this input is
    used, which the first run fits and stores.  Stations need a gap-filled series of at least seven days.
    """
    if model_dir:
        if not path_exists(spark, f"{model_dir.rstrip('/')}/metadata"):
            raise FileNotFoundError(f"no stored ensemble at {model_dir}")
        model = PipelineModel.load(model_dir)
    else:
        path = job_path(spark, "ensemble_outlook", "model", out_dir, None if out_dir else input_version(spark, tables_dir, "daily_obs"))
        model = PipelineModel.load(path) if path_exists(spark, f"{path}/metadata") else fit_ensemble(spark, tables_dir, path)
    series = T.interpolate_linear(clean_daily(spark, tables_dir, ["pm25_mean"]), "pm25_mean")
    latest = T.lookback_windows(T.latest_rows(series, HISTORY, ["value"]), HISTORY, ["value"])
    paired = SC.applicable_scenarios(latest, valid_scenarios(spark, tables_dir), read_table(spark, tables_dir, "stations"))
    history = F.flatten("window").alias("history")
    return ensemble_outlook(paired.select("station_id", "scenario_id", "last_date", history, *SC.WEATHER), model, horizon)
