"""Rounding rules.

Three rules are in use, and Spark's ``round`` (half up on the decimal text)
matches none of them:

* ``round_half_even(x, 1)`` scales, rounds half to even on the double and
  scales back, as array libraries do.  1 of 16 days (6.25 %) gives 6.2.
* ``round_like_python(x)`` rounds a double to one decimal by its exact binary
  value: 15.05 is stored a little above 15.05 and gives 15.1, 0.15 a little
  below and gives 0.1.  ``format_number`` uses the exact value and half-even
  ties, which is that rule.
* ``round_half_even_int(x)`` rounds half to even to an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 1) -> Column:
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_even_int(x: Column) -> Column:
    return F.rint(x).cast("int")


def round_like_python(x: Column) -> Column:
    """One-decimal rounding by the exact binary value of the double."""
    text = F.call_function("format_number", x, F.lit("0.0"))
    passthrough = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(passthrough, x).otherwise(text.cast("double"))
