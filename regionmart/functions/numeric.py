"""Safe division, rounding and basic statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, rint, when

# A few ULPs of a double, enough to cover the floating-point error of dividing two decimal values.
_DIVISION_EPSILON = 1e-15
# Above this scaled magnitude, a double lacks the precision for the epsilon correction.
_MAX_CORRECTED_VALUE = 1e13


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def percent_change(previous: Column, current: Column) -> Column:
    """Return the percentage change, or null if `previous` is not positive."""
    return 100 * (ratio(current, previous) - 1)


def positive_or_null(value: Column | str) -> Column:
    """Replace non-positive values with null so that aggregates ignore them."""
    value = col(value) if isinstance(value, str) else value
    return when(value > 0, value)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return `ratio` rounded to `decimals` places, with ties rounded away from zero.

    1126.3 / 5.6 is exactly 201.125, but floating-point division can land just below such a tie.
    Scaling the quotient up by the error bound first ensures that exact ties round correctly.
    """
    scale_factor = 10.0**decimals
    quotient = numerator / denominator
    rounded = (
        rint(quotient * (scale_factor * (1 + _DIVISION_EPSILON))) / scale_factor + 0.0
    )
    can_correct = F.abs(quotient) < _MAX_CORRECTED_VALUE / scale_factor
    return when(
        denominator > 0,
        when(can_correct, rounded).otherwise(F.round(quotient, decimals)),
    )


def array_median(values: Column) -> Column:
    """Return the exact median of a small, sorted array without nulls, or null if it is empty."""
    size = F.size(values)
    lower_idx = ((size - 1) / 2).cast("int")
    upper_idx = (size / 2).cast("int")
    return (get(values, lower_idx) + get(values, upper_idx)) / 2
