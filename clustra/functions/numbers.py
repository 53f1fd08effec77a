"""Column expressions that validate and convert numbers written as text.

Everything here is a built-in Spark expression, so parsing stays inside whole-stage
code generation. Each pattern is anchored at both ends and tested before any cast,
which makes the result independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "trim" removes in the text exports
# (spaces, tabs, carriage returns and other control characters).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. NaN, Infinity, "1,25" and empty strings do not match.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A base-10 integer: optional sign and digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def trim_controls(col: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def is_decimal(field: Column) -> Column:
    """True when ``field`` is written as a decimal number (finite or not)."""
    return field.rlike(DECIMAL_PATTERN)


def is_integer(field: Column) -> Column:
    """True when ``field`` is written as a base-10 integer (of any size)."""
    return field.rlike(INTEGER_PATTERN)


def is_finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite (and not null)."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def decimal_to_double(field: Column) -> Column:
    """The double nearest to a validated decimal string (null when it is not one)."""
    return F.when(is_decimal(field), field.try_cast("double"))


def integer_to_long(field: Column) -> Column:
    """A validated integer string as a signed 64-bit value; null when out of range."""
    return F.when(is_integer(field), field.try_cast("bigint"))
