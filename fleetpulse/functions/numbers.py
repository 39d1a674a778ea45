"""Helpers for parsing numbers from device and user input and rounding them for display."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "3d", "NaN", hexadecimal floats and leading or trailing control characters.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_ID_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0)? *+\z"


def read_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if invalid."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def read_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def read_id(text: Column) -> Column:
    """Parse an id like :func:`read_integer`, also accepting the ".0" suffix that spreadsheets add."""
    return F.when(
        text.rlike(_ID_PATTERN), F.regexp_extract(text, _ID_PATTERN, 1).try_cast("long")
    )


def truncating_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)


def round_half_even(value: Column, places: int) -> Column:
    """Round the scaled floating-point value half to even, so 1.015 gives 1.01 where ``bround`` gives 1.02."""
    scale = 10.0**places
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * scale) / scale + 0.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
