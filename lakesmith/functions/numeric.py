"""Numeric guards: NaN handling, valid amounts and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def valid_amount(c: Column) -> Column:
    """True when the amount is present, not NaN and at least zero.

    Spark orders NaN above every number, so ``NaN >= 0`` is true; the NaN test
    is explicit.  NULL gives false, never NULL.
    """
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c >= 0), F.lit(False))


def percent_half_up(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to two decimals on the exact quotient.

    The quotient is computed in integers: hundredths = floor((2 * part * 10000 +
    whole) / (2 * whole)).  NULL when ``whole`` is zero or NULL.
    """
    p = part.cast("long")
    w = whole.cast("long")
    num = p * F.lit(20000) + w
    den = w * F.lit(2)
    exact = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(w > 0, exact.cast("long") / F.lit(100.0))
