"""Calendar arithmetic that is independent of the session time zone and locale.

Tables identify a month by `date_id`, an integer in yyyymm format. Offsets and differences use
`month_number`, a sequential month index that is contiguous across year boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    lower,
    make_date,
    month,
    nullif,
    substring,
    trunc,
    year,
)

MONTH_ABBREVIATIONS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def day_of(date_col: Column | str) -> Column:
    return _to_column(date_col).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(date_col), "week")


def month_start(date_col: Column | str) -> Column:
    return trunc(day_of(date_col), "month")


def date_id_of(date_col: Column | str) -> Column:
    day = day_of(date_col)
    return year(day) * 100 + month(day)


def year_of(date_id: Column | str = "date_id") -> Column:
    return (_to_column(date_id) / 100).cast("int")


def month_of_year(date_id: Column | str = "date_id") -> Column:
    return _to_column(date_id) % 100


def first_day(date_id: Column | str = "date_id") -> Column:
    return make_date(year_of(date_id), month_of_year(date_id), lit(1))


def month_number(date_id: Column | str = "date_id") -> Column:
    return year_of(date_id) * 12 + month_of_year(date_id) - 1


def month_number_to_date_id(month_num: Column | str) -> Column:
    """Convert a `month_number` back to a `date_id`."""
    month_num = _to_column(month_num)
    return (month_num / 12).cast("int") * 100 + month_num % 12 + 1


def shift_date_id(date_id: Column | str, months: Column | int) -> Column:
    """Add `months` to a `date_id`. Negative values shift it backwards."""
    return month_number_to_date_id(month_number(date_id) + months)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_from_name(name: Column) -> Column:
    """Map a case-insensitive three-letter English month prefix to 1-12, or null if unmatched."""
    abbreviations = array(*map(lit, MONTH_ABBREVIATIONS))
    position = array_position(abbreviations, lower(substring(name, 1, 3))).cast("int")
    return nullif(position, lit(0))
