"""Missing days and measures estimated from all stations.

A measure is taken apart into effects: of the month of the year, the station, the station's own season, the date, and the city on that
date.  Each is the mean of what the earlier ones leave over, drawn towards zero the more, the fewer values it rests on and the
less the members of its groups have in common.  Both are measured on the data, so a measure that stations of a
city share closely (weather) follows the neighbours, and one that they don't (a local pollutant) stays near the station's season.
Measures that cannot be negative are treated on a log scale, where effects are ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.operators.cleaning import complete_condition, is_present
from aqframe.schema import DATE, MEASURES, STATION

#: Columns that rows are kept together by: stations, and those of a city next to each other.
TOGETHER = ["area", STATION]

#: Measures with additive effects; all others are modelled on a log scale.
ADDITIVE = ("temp_avg", "pressure")

#: Writes a table under a name and reads it back.
Store = Callable[[DataFrame, str], DataFrame]


def _finite(measure: str) -> Column:
    return F.when(F.abs(measure) < F.lit(float("inf")), F.col(measure))


def _not_negative(value: Column) -> Column:
    """A negative value as 0; ``greatest`` alone would also turn a null into 0."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def _lacking() -> Column:
    """Whether a row lacks a measure."""
    return ~complete_condition(MEASURES)


def _scaled(measure: str) -> Column:
    """A finite value on the scale of its effects, else null."""
    return _finite(measure) if measure in ADDITIVE else F.log1p(_not_negative(_finite(measure)))


def _unscaled(measure: str, value: Column) -> Column:
    if measure == "temp_avg":
        return value
    return _not_negative(value if measure in ADDITIVE else F.expm1(value))


def all_days(current: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last row; added days hold nulls.

    Rows are laid out by city and station, so that a caller who persists them moves them only once: sums per station
    need no further shuffle, and those per city and date shrink before theirs.
    """
    listed = stations.groupBy(STATION).agg(F.min("city_code").alias("area"), F.collect_list(F.struct("city_code")).alias("_listed"))
    together = current.select(STATION, DATE, *MEASURES, "sensor_count").join(listed, STATION, "left").repartitionByRange(*TOGETHER)
    following = F.lead(DATE).over(Window.partitionBy(*TOGETHER).orderBy(DATE))
    last = F.coalesce(F.date_sub(following, 1), F.col(DATE))
    days = together.withColumn("_to", last).withColumnRenamed(DATE, "_from")
    days = days.select("*", F.explode(F.sequence("_from", "_to")).alias(DATE))
    held = [F.when(F.col(DATE) == F.col("_from"), F.col(c)).alias(c) for c in [*MEASURES, "sensor_count"]]
    days = days.select(*TOGETHER, DATE, F.month(DATE).alias("month"), *held, F.inline_outer("_listed"))
    return days.sortWithinPartitions(*TOGETHER, "month", DATE)


def _left(measure: str) -> Column:
    """What the effects so far leave over of a value."""
    return _scaled(measure) - F.col(f"_e_{measure}")


def _sums(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number, sum and sum of squares per group of what is left over of each measure."""
    sums = [f(_left(m)).alias(f"_{c}_{m}") for m in MEASURES for c, f in (("n", F.count), ("s", F.sum))]
    return days.groupBy(*keys).agg(*sums, *[F.sum(_left(m) * _left(m)).alias(f"_q_{m}") for m in MEASURES])


def _effects(groups: DataFrame) -> dict[str, Callable[[Column, Column], Column]]:
    """Per measure, how the effect of a group follows from its number and sum of values."""
    # What two members of a group have in common is the mean product over all such pairs.
    moments = []
    for m in MEASURES:
        n, s, q = (F.col(f"_{c}_{m}") for c in "nsq")
        moments += [F.sum(s * s - q).alias(f"c_{m}"), F.sum(n * (n - F.lit(1.0))).alias(f"p_{m}"), F.sum(q).alias(f"q_{m}"), F.sum(n).alias(f"n_{m}")]
    found = groups.agg(*moments).first()

    def effect(m: str) -> Callable[[Column, Column], Column]:
        common = found[f"c_{m}"] / found[f"p_{m}"] if found[f"p_{m}"] else 0.0
        if not common > 0:
            return lambda n, s: F.lit(0.0)
        own = max(found[f"q_{m}"] / found[f"n_{m}"] - common, 0.0)
        return lambda n, s: F.when(n > 0, s / (n + F.lit(own / common))).otherwise(F.lit(0.0))

    return {m: effect(m) for m in MEASURES}


def estimates(days: DataFrame, store: Store) -> DataFrame:
    """The rows of :func:`all_days` that lack a measure, with an estimate ``_e_<measure>`` of every measure.

    A measure without a finite value anywhere has none.  The driver sees a few numbers per measure and level only.
    """
    means = days.agg(*[F.avg(_scaled(m)).alias(m) for m in MEASURES]).first()
    out = days.select("*", *[F.lit(means[m]).cast("double").alias(f"_e_{m}") for m in MEASURES])
    n, s, q, f = ({m: F.col(f"_{c}_{m}") for m in MEASURES} for c in "nsqf")

    months = store(_sums(out, ["month"]), "effects_month")
    effects = _effects(months)
    out = out.join(months.select("month", *[effects[m](n[m], s[m]).alias(f"_f_{m}") for m in MEASURES]), "month")
    out = out.withColumns({f"_e_{m}": F.col(f"_e_{m}") + f[m] for m in MEASURES}).drop(*[f"_f_{m}" for m in MEASURES])

    for keys in (TOGETHER, [*TOGETHER, "month"]):
        effects, group = _effects(_sums(out, keys)), Window.partitionBy(*keys)
        # Named first, since a window expression is computed again wherever it is used.
        sums = {f"_{c}_{m}": g(_left(m)).over(group) for m in MEASURES for c, g in (("n", F.count), ("s", F.sum))}
        out = out.withColumns(sums).withColumns({f"_e_{m}": F.col(f"_e_{m}") + effects[m](n[m], s[m]) for m in MEASURES}).drop(*sums)

    # Sums per city and date also tell those per date, and what the effects of dates leave over of them.
    cities = store(_sums(out, ["city_code", DATE]), "effects_city_code_date")
    dates = cities.groupBy(DATE).agg(*[F.sum(c).alias(c) for c in cities.columns if c.startswith("_")])
    effects = _effects(dates)
    cities = cities.join(dates.select(DATE, *[effects[m](n[m], s[m]).alias(f"_f_{m}") for m in MEASURES]), DATE)
    less = {f"_s_{m}": s[m] - n[m] * f[m] for m in MEASURES} | {f"_q_{m}": q[m] - f[m] * (s[m] * F.lit(2.0) - n[m] * f[m]) for m in MEASURES}
    cities = cities.withColumns(less)
    effects = _effects(cities)
    # Stations outside the registry are of no common city.
    both = [(f[m] + F.when(F.col("city_code").isNotNull(), effects[m](n[m], s[m])).otherwise(F.lit(0.0))).alias(f"_f_{m}") for m in MEASURES]
    found = cities.select(F.col("city_code").alias("_city"), F.col(DATE).alias("_date"), *both)
    # These groups can be many, so only rows in need of an estimate are moved to them.
    out = out.filter(_lacking()).join(found, F.col("city_code").eqNullSafe(F.col("_city")) & (F.col(DATE) == F.col("_date")))
    out = out.withColumns({f"_e_{m}": F.col(f"_e_{m}") + f[m] for m in MEASURES}).drop("_city", "_date", *[f"_f_{m}" for m in MEASURES])
    return out.withColumns({f"_e_{m}": _unscaled(m, F.col(f"_e_{m}")) for m in MEASURES})


def with_estimates(days: DataFrame, store: Store) -> DataFrame:
    """All rows of :func:`all_days`, those that lack a measure with their :func:`estimates`."""
    return estimates(days, store).unionByName(days.filter(~_lacking()), allowMissingColumns=True)


def filled(estimated: DataFrame) -> DataFrame:
    """Held values unchanged, the others estimated and listed in ``filled``."""
    missing = {m: ~F.coalesce(is_present(F.col(m)), F.lit(False)) for m in MEASURES}
    values = [F.when(missing[m], F.col(f"_e_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES]
    names = F.array_compact(F.array(*[F.when(missing[m] & F.col(f"_e_{m}").isNotNull(), F.lit(m)) for m in MEASURES]))
    return estimated.select(STATION, DATE, *values, F.coalesce("sensor_count", F.lit(0)).alias("sensor_count"), names.alias("filled"))


def withheld(run_days: int = 30, one_in: int = 10) -> Column:
    """Whether a station-day falls in a run of days chosen for a trial, the same ones on every call."""
    run = F.floor(F.unix_date(DATE) / F.lit(run_days))
    return F.pmod(F.xxhash64(STATION, run), F.lit(one_in)) == 0


def for_trial(days: DataFrame) -> DataFrame:
    """The rows of :func:`all_days` without the measures of withheld days.

    Those are kept as ``_v_<measure>``.  Beside them, ``_i_<measure>`` is the value on the line between the nearest days before
    and after that hold a finite one.
    """
    hidden = days.withColumns({f"_v_{m}": F.when(withheld(), _finite(m)) for m in MEASURES})
    out = hidden.withColumns({m: F.when(~withheld(), F.col(m)) for m in MEASURES})
    # Two growing frames; one that shrinks towards the end would be gone through anew for every row.
    for name, order in (("before", F.asc(DATE)), ("after", F.desc(DATE))):
        series = Window.partitionBy(*TOGETHER).orderBy(order)
        values = {f"_{name}_{m}": F.last(_finite(m), True).over(series) for m in MEASURES}
        dates = {f"_{name}_on_{m}": F.last(F.when(_finite(m).isNotNull(), F.col(DATE)), True).over(series) for m in MEASURES}
        out = out.withColumns(values | dates)

    def line(m: str) -> Column:
        span = F.datediff(f"_after_on_{m}", f"_before_on_{m}")
        share = F.when(span > 0, F.datediff(DATE, f"_before_on_{m}") / span).otherwise(F.lit(0.0))
        return F.col(f"_before_{m}") + (F.col(f"_after_{m}") - F.col(f"_before_{m}")) * share

    return out.select(*hidden.columns, *[line(m).alias(f"_i_{m}") for m in MEASURES])


def trial_errors(estimated: DataFrame) -> DataFrame:
    """Mean absolute error of the estimates per measure on withheld days, beside linear interpolation on the same days."""
    each = [F.struct(F.lit(m).alias("measure"), *[F.col(f"_{c}_{m}").alias(c) for c in "vei"]) for m in MEASURES]
    long = estimated.filter(withheld()).select(F.inline(F.array(*each))).dropna()
    return long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("e") - F.col("v"))).alias("mae"), F.avg(F.abs(F.col("i") - F.col("v"))).alias("mae_interpolated")
    )
