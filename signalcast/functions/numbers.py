"""Number parsing and null-safe statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats used by the source feeds.
INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"
LOTS_PATTERN = r"^[+-]?(\d+\.?|\d*\.\d{1,5}0*)\z"
INTEREST_PATTERN = r"^\d{1,3}(\.0)?\z"
INTEREST_BELOW_ONE = "<1"

# Relative floating-point error that can accumulate when summing many years of hourly values.
ROUNDING_TOLERANCE = 1e-11


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Parse a number, returning null if the text does not match ``pattern`` or the value does not fit the type."""
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_search_interest(text: Column) -> Column:
    """Parse search interest as an integer: ``<1`` is 0, ``12`` and ``12.0`` are 12, and other formats are null."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text == INTEREST_BELOW_ONE, 0).when(
        text.rlike(INTEREST_PATTERN), integer_part
    )


def sum_squared_deviations(values: Column, n: Column) -> Column:
    """Sum the squared deviations from the mean of ``n`` values, treating missing and null values as zero.

    Returns null for constant values, where the difference of sums is only floating-point error.
    """
    sum_squares = F.sum(values * values)
    deviations = sum_squares - F.try_divide(F.sum(values) * F.sum(values), n)
    return F.when(deviations > sum_squares * ROUNDING_TOLERANCE, deviations)
