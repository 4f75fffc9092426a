"""Calendar expressions for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"


def iso_date(c: Column) -> Column:
    """Parse ISO date text.  With ANSI mode on, other text fails the job."""
    return F.to_date(c, ISO_DATE_FORMAT)


def weekday_sunday0(d: Column) -> Column:
    """Day of week with Sunday 0, Monday 1, up to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("long")
