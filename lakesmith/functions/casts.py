"""Casts with SQL-engine semantics and sorts with NULLs last.

A projection of raw fields casts them strictly: fractional numbers round to
the nearest integer (2.7 becomes 3; a double halfway goes to the even one, a
decimal or text halfway away from zero) instead of truncating, and text that is
not a number fails the job (ANSI mode).  Feeds that deliver text are converted
tolerantly instead: a value that states no number of the declared type becomes
NULL, and contracts count it as a violation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.text import python_strip

_NUMBER_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGRAL = ("tinyint", "smallint", "int", "integer", "bigint", "long")


def strict_cast(c: Column, source: T.DataType, target: str) -> Column:
    """Cast ``c`` (of type ``source``) to ``target``, rounding fractional
    numbers to integers; invalid text raises."""
    if target in _INTEGRAL and isinstance(source, T.FloatType | T.DoubleType):
        return F.bround(c).cast(target)
    if target in _INTEGRAL and isinstance(source, T.DecimalType):
        return F.round(c).cast(target)
    if target in _INTEGRAL and isinstance(source, T.StringType):
        return c.cast("decimal(38,18)").cast("decimal(38,0)").cast(target)
    return c.cast(target)


def stated_text(text: Column, target: str) -> Column:
    """What ``text`` states for a field of type ``target``.  Outer spaces of numbers
    do not count, and blank text and ``NaN`` state no number, which gives NULL."""
    if not _is_number(target):
        return text
    stripped = python_strip(text)
    return F.when((stripped != "") & (stripped != "NaN"), stripped)


def tolerant_cast(c: Column, source: T.DataType, target: str) -> Column:
    """Cast ``c`` to ``target``, or to NULL where that cannot be done.

    Number texts are digits with an optional sign, fraction after a point and
    exponent.  Fractions round to the nearest integer, halves away from zero."""
    if isinstance(source, T.StringType) and _is_number(target):
        text = stated_text(c, target)
        c = F.when(text.rlike(_NUMBER_TEXT), text)
        if target in _INTEGRAL:
            c = F.round(c.try_cast("decimal(38,18)"))
    elif isinstance(source, T.FloatType | T.DoubleType | T.DecimalType) and target in _INTEGRAL:
        c = F.round(c)
    return c.try_cast(target)


def _is_number(target: str) -> bool:
    return target in (*_INTEGRAL, "float", "double") or target.startswith("decimal")


def project_cast(df: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select ``(source column, target type, alias)`` triples with strict casts."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[strict_cast(F.col(src), types[src], target).alias(alias) for src, target, alias in columns])


def sort_nulls_last(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending sort on ``cols`` with NULLs after all values."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
