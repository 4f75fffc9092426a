"""Column expressions: text clean-up, numeric guards and calendar parts."""

from lakesmith.functions.dates import iso_date, weekday_sunday0
from lakesmith.functions.numeric import nan_to_null, percent_half_up, valid_amount

__all__ = [
    "iso_date",
    "nan_to_null",
    "percent_half_up",
    "valid_amount",
    "weekday_sunday0",
]
