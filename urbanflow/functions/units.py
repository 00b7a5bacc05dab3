"""Unit conversions and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric to imperial: degrees C to F, millimetres to inches, km/h to mph (factor as used by the weather library).
MM_PER_INCH = 25.4
MPH_PER_KMH = 0.6214


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def celsius_to_fahrenheit(c) -> Column:
    return F.round(_col(c).cast("double") * 9 / 5 + 32, 1)


def mm_to_inches(c) -> Column:
    return F.round(_col(c).cast("double") / MM_PER_INCH, 3)


def kmh_to_mph(c) -> Column:
    return F.round(_col(c).cast("double") * MPH_PER_KMH, 1)


def cents(c) -> Column:
    """A FLOAT amount rounded half away from zero to cents, as DECIMAL(38,2).

    The FLOAT is widened exactly to DOUBLE before rounding; NaN and
    infinities give NULL.  Summing these decimals is exact, unlike summing
    the 32-bit floats the files carry.
    """
    return F.round(_col(c).cast("double"), 2).try_cast("decimal(38,2)")


def money_total(c) -> Column:
    """Sum of amounts rounded to cents, 0 when every value is NULL, as DECIMAL(18,2)."""
    return F.coalesce(F.sum(cents(c)), F.lit(0)).cast("decimal(18,2)")
