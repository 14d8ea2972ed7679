"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_divide(F.unix_micros(timestamp), _MICROS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_label(date: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return F.date_format(date, "yyyy-MM")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, rounding down."""
    return _floor_divide(micros, _MICROS_PER_SECOND)


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
