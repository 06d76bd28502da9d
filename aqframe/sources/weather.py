"""Landed replies of a current-weather service, parsed into readings.

A reply is usable (``ok``) only when its status is 200, its body is JSON
with an object at the top, and its ``current`` key is absent or an object in
which ``temperature_2m``, ``wind_speed_10m`` and ``surface_pressure`` are
each absent or a JSON number.  Absent readings take defaults; an explicit
null, a quoted number or a non-object ``current`` makes the reply unusable.
Parsing goes through ``try_parse_json`` into a VARIANT, so an absent key, a
JSON null and a string are told apart and bad text never fails the job.

Spark's parser stops after the first value and refuses repeated keys.  So a body is parsed
inside brackets, where text after it shows, and the few bodies that fail are
read once more in Python, which keeps the last of repeated keys.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqframe.executors import ship_package

from aqframe.functions.rounding import round_like_python

# Readings taken from the ``current`` object, with their defaults when absent.
TEMPERATURE_DEFAULT = 12.0
WIND_DEFAULT_MS = 4.5
PRESSURE_DEFAULT = 1013.0
# The service reports wind in m/s; readings are kept in km/h.
WIND_FACTOR = 3.6

FIELDS = ("temperature_2m", "wind_speed_10m", "surface_pressure")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def without_repeated_keys(text: str | None) -> str | None:
    """A valid JSON text with only the last of equal keys in each object; null for any other text."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        return None if text is None else json.dumps(json.loads(text, parse_constant=refuse))
    except (ValueError, RecursionError):
        return None


def parsed_body(body: Column) -> Column:
    """A whole text as a VARIANT, or null where it is not valid JSON."""
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    # In brackets alone a closing bracket could hide what follows it, in braces alone a closing brace.
    whole = listed.isNotNull() & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()

    @F.pandas_udf("string")
    def repaired(texts: pd.Series) -> pd.Series:
        return texts.map(without_repeated_keys)

    return F.when(whole, F.variant_get(listed, "$[0]", "variant")).otherwise(F.try_parse_json(repaired(F.when(~whole, body))))


def parse_replies(replies: DataFrame, wind_factor: float = WIND_FACTOR, defaults: bool = True) -> DataFrame:
    """Add ``ok``, ``temp``, ``wind`` (km/h), ``press`` and ``error`` to each reply.

    Without ``defaults``, a reading absent from a usable reply is null.

    Readings are rounded to one decimal by the exact binary value of the
    double.  A failed reply is a row with ``ok`` false and a reason, never an
    error of the job.
    """
    ship_package(replies.sparkSession)
    read = replies.withColumn("_body", parsed_body(F.col("body")))
    v = F.col("_body")
    cur = F.variant_get(v, "$.current", "variant")
    field_vals = {f: F.variant_get(v, f"$.current.{f}", "variant") for f in FIELDS}
    top_is_object = v.isNotNull() & _kind(v).startswith("OBJECT")
    current_ok = cur.isNull() | _kind(cur).startswith("OBJECT")
    bad_field = None
    for f in FIELDS:
        fv = field_vals[f]
        bad = F.when(fv.isNotNull() & ~_is_number(_kind(fv)), F.lit(f))
        bad_field = bad if bad_field is None else F.coalesce(bad_field, bad)
    error = (
        F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
        .when(v.isNull(), F.lit("body is not valid JSON"))
        .when(~top_is_object, F.lit("body is not a JSON object"))
        .when(~current_ok, F.lit("current is not an object"))
        .when(bad_field.isNotNull(), F.concat(F.lit("reading is not a number: "), bad_field))
    )

    def reading(f: str, default: float) -> Column:
        sent = F.variant_get(v, f"$.current.{f}", "double")
        return F.coalesce(sent, F.lit(default)) if defaults else sent

    parsed = read.withColumn("error", error)
    ok = F.col("error").isNull()
    temp = round_like_python(reading("temperature_2m", TEMPERATURE_DEFAULT))
    wind = round_like_python(reading("wind_speed_10m", WIND_DEFAULT_MS) * F.lit(wind_factor))
    press = round_like_python(reading("surface_pressure", PRESSURE_DEFAULT))
    return parsed.select(
        *replies.columns,
        ok.alias("ok"),
        F.when(ok, temp).alias("temp"),
        F.when(ok, wind).alias("wind"),
        F.when(ok, press).alias("press"),
        "error",
    )
