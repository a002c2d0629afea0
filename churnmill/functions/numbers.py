"""Safe conversion of untrusted strings and doubles to finite numbers. Invalid input becomes null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, try_divide, when

# A plain cast would also accept "12d", "NaN", hexadecimal floats and control characters as padding.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def is_blank(text: Column) -> Column:
    """Return true where the string is empty or contains only spaces."""
    return trim(text) == ""


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces, or return null."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse an ASCII integer that fits ``dtype``, with optional sign and surrounding spaces, or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def parse_outcome(text: Column) -> Column:
    """Return the ``parse_decimal`` status: ``number``, ``absent`` (null), ``blank`` or ``junk`` (unparseable)."""
    return (
        when(text.isNull(), "absent")
        .when(is_blank(text), "blank")
        .when(parse_decimal(text).isNull(), "junk")
        .otherwise("number")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
