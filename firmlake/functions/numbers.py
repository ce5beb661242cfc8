"""Parse numeric codes and amounts from text. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.datasets import MONEY

_INTEGER = r"\A[+-]?[0-9]+\z"
_PADDED_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def strict_integer(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and digits. Whitespace is not allowed."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_padded_integer(text: Column) -> Column:
    """Parse an integer like :func:`strict_integer`, ignoring leading and trailing ASCII whitespace."""
    return F.when(text.rlike(_PADDED_INTEGER), text.try_cast("int"))


def comma_to_point(text: Column) -> Column:
    """Replace every decimal comma with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def comma_float(text: Column) -> Column:
    """Parse a decimal-comma amount as the nearest 32-bit float. Thousands separators are not supported."""
    return F.when(text.rlike(_NUMBER), comma_to_point(text).try_cast("float"))


def comma_money(text: Column) -> Column:
    """Parse a decimal-comma amount as a decimal rounded to cents, with ties rounded away from zero."""
    number = comma_to_point(text)
    # Check the magnitude first because the decimal cast would try to expand extreme exponents.
    magnitude = F.abs(number.try_cast("double"))
    amount = F.when(magnitude < 1e-3, F.lit(0).cast(MONEY)).when(
        magnitude < 1e17, number.try_cast(MONEY)
    )
    return F.when(text.rlike(_NUMBER), amount)


def is_finite(value: Column) -> Column:
    """Return whether a floating-point value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")
