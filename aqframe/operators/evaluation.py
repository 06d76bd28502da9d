"""Scoring forecasts: errors per station and model, pooled leaderboards and skill labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqframe.functions.labels import skill_label
from aqframe.functions.rounding import round_half_even_int
from aqframe.functions.stats import normal_two_sided_p
from aqframe.operators.quality import normalize_name
from aqframe.schema import STATION

BASELINE_MODEL = "arima"

# Scores shown when no stored score overrides them (MAE, RMSE in µg/m³).
DEFAULT_SCORES = [
    ("arima", 5.28, 7.61),
    ("sarima", 5.02, 7.63),
    ("lstm", 4.62, 6.96),
    ("xgboost", 3.24, 5.46),
    ("xgboost_tuned", 3.19, 5.42),
    ("random_forest", 3.07, 5.22),
    ("rf_ensemble_run", 4.36, 6.77),
    ("stacked_ensemble", 4.69, 7.26),
    ("bilstm_attention", 2.34, 3.18),
]


def skill_pct(rmse: Column, baseline_rmse: Column) -> Column:
    """RMSE improvement over the baseline in percent, rounded half to even."""
    ok = rmse.isNotNull() & baseline_rmse.isNotNull() & (baseline_rmse != 0)
    return F.when(ok, round_half_even_int((F.lit(1.0) - rmse / baseline_rmse) * F.lit(100.0)))


def scored_rows(predictions: DataFrame) -> DataFrame:
    """Forecast rows with the model name normalised and exact repeats dropped."""
    distinct = predictions.dropDuplicates()
    return distinct.withColumn("model", normalize_name(F.col("model")))


def _error_aggs():
    e = F.col("predicted") - F.col("actual")
    scored = F.col("predicted").isNotNull()
    return [
        F.count_if(scored).alias("n"),
        F.count_if(~scored).alias("missing"),
        F.avg(F.when(scored, F.abs(e))).alias("mae"),
        F.sqrt(F.avg(F.when(scored, e * e))).alias("rmse"),
    ]


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """MAE and RMSE per station and model; rows without a prediction count as missing."""
    return scored_rows(predictions).groupBy(STATION, "model").agg(*_error_aggs())


def on_shared_days(predictions: DataFrame) -> DataFrame:
    """The rows of the station-days that every model forecast, so that errors compare like with like."""
    scored = scored_rows(predictions).filter("predicted is not null and actual is not null")
    models = scored.select("model").distinct().count()
    shared = scored.groupBy(STATION, "date").agg(F.size(F.collect_set("model")).alias("_models")).filter(F.col("_models") == models)
    return scored.join(shared.drop("_models"), [STATION, "date"], "left_semi")


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Models ranked by pooled RMSE, with skill against the baseline and labels.

    Errors are pooled over all stations per model: a partial aggregate per
    model, so a model with most of the rows is reduced map-side.  The ranked
    table has one row per model.
    """
    pooled = scored_rows(predictions).groupBy("model").agg(*_error_aggs()).filter(F.col("n") > 0).drop("missing")
    # One row per model from here on, so a window over the whole table is small.
    ranked = pooled.withColumn("_base", F.max(F.when(F.col("model") == BASELINE_MODEL, F.col("rmse"))).over(Window.partitionBy()))
    sk = skill_pct(F.col("rmse"), F.col("_base"))
    rank = F.row_number().over(Window.orderBy(F.col("rmse").asc(), F.col("model").asc()))
    out = ranked.withColumn("skill_pct", sk).withColumn("rank", rank.cast("int"))
    return out.select(
        "model",
        "n",
        "mae",
        "rmse",
        "skill_pct",
        skill_label(F.col("skill_pct")).alias("label"),
        "rank",
        (F.col("rank") == 1).alias("is_best"),
        (F.col("model") == BASELINE_MODEL).alias("is_baseline"),
    )


def station_skill(errors: DataFrame) -> DataFrame:
    """Each station-model RMSE against the same station's baseline RMSE."""
    scored = errors.filter(F.col("n") > 0)
    base = F.max(F.when(F.col("model") == BASELINE_MODEL, F.col("rmse"))).over(Window.partitionBy(STATION))
    with_base = scored.select(STATION, "model", "rmse", base.alias("baseline_rmse"))
    sk = skill_pct(F.col("rmse"), F.col("baseline_rmse"))
    return with_base.select(STATION, "model", "rmse", "baseline_rmse", sk.alias("skill_pct"), skill_label(sk).alias("label"))


def model_comparison(spark: SparkSession, stored: DataFrame, defaults=DEFAULT_SCORES) -> DataFrame:
    """Default scores overridden by the latest stored ones, with skill and the best model marked."""
    base = spark.createDataFrame(defaults, "model string, mae double, rmse double")
    latest = (
        stored.withColumn("model", normalize_name(F.col("model")))
        .groupBy("model")
        .agg(F.max_by(F.struct("mae", "rmse"), F.col("stored_at")).alias("_s"))
        .select("model", F.col("_s.mae").alias("_mae"), F.col("_s.rmse").alias("_rmse"))
    )
    merged = base.join(latest, "model", "full_outer").select(
        "model", F.coalesce("_mae", "mae").alias("mae"), F.coalesce("_rmse", "rmse").alias("rmse")
    )
    whole = Window.partitionBy()
    with_base = merged.withColumn("_base", F.max(F.when(F.col("model") == BASELINE_MODEL, F.col("rmse"))).over(whole))
    sk = skill_pct(F.col("rmse"), F.col("_base"))
    best = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("model")))
    out = with_base.withColumn("skill_pct", sk).withColumn("_best", best)
    return out.select(
        "model",
        "mae",
        "rmse",
        "skill_pct",
        skill_label(F.col("skill_pct")).alias("label"),
        (F.col("model") == BASELINE_MODEL).alias("is_baseline"),
        ((F.col("_best") == 1) & F.col("rmse").isNotNull()).alias("is_best"),
    )


# Daily differences that spread less than this share of the squared errors are equal up to rounding.
EQUAL_UP_TO = 1e-10


def paired_model_test(predictions: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Every two models on the station-days that both forecast, with a test of the difference in squared error.

    Stations share the weather of a day, so their errors are not independent: the difference is averaged per date
    first, and the dates are the sample.  Rows with a null, NaN or infinite value are left out, repeats count once, and a model
    with different values for one station-day is not compared on it.  ``better`` names a model only where
    the difference is significant; without a spread over dates there is no test.

    The models of a station-day are paired within its row, so rows are shuffled once and only sums per pair and date after that.
    """
    finite = [F.abs(c) < F.lit(float("inf")) for c in ("actual", "predicted")]
    scores = F.struct("actual", "predicted")
    rows = predictions.filter(finite[0] & finite[1]).withColumn("model", normalize_name(F.col("model")))
    agreed = rows.groupBy(STATION, "date", "model").agg(F.min(scores).alias("_s"), F.max(scores).alias("_t")).filter("_s = _t")
    error = F.col("_s.predicted") - F.col("_s.actual")
    days = agreed.groupBy(STATION, "date").agg(F.array_sort(F.collect_list(F.struct("model", (error * error).alias("e2")))).alias("_m"))

    def with_later(a, i):
        return F.transform(F.slice("_m", i + 2, F.size("_m")), lambda b: F.struct(a.alias("a"), b.alias("b")))

    pairs = days.select("date", F.explode(F.flatten(F.transform("_m", with_later))).alias("_p"))
    a, b = F.col("_p.a.e2"), F.col("_p.b.e2")
    daily = pairs.groupBy(F.col("_p.a.model").alias("model_a"), F.col("_p.b.model").alias("model_b"), "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(a).alias("_a"), F.sum(b).alias("_b"), F.avg(a - b).alias("_d")
    )
    found = daily.groupBy("model_a", "model_b").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_dates"),
        F.sqrt(F.sum("_a") / F.sum("n")).alias("rmse_a"),
        F.sqrt(F.sum("_b") / F.sum("n")).alias("rmse_b"),
        F.avg("_d").alias("diff"),
        F.stddev_samp("_d").alias("_sd"),
        (F.max("_d") - F.min("_d") > F.lit(EQUAL_UP_TO) * (F.sum("_a") + F.sum("_b")) / F.sum("n")).alias("_spread"),
    )
    tested = found.withColumn("z", F.when(F.col("_spread"), F.col("diff") * F.sqrt("n_dates") / F.col("_sd")))
    tested = tested.withColumn("p_value", normal_two_sided_p(F.col("z")))
    winner = F.when(F.col("diff") < 0, F.col("model_a")).otherwise(F.col("model_b"))
    better = F.when(F.col("p_value") < F.lit(alpha), winner)
    return tested.select("model_a", "model_b", "n", "n_dates", "rmse_a", "rmse_b", "diff", "z", "p_value", better.alias("better"))
