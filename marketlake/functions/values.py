"""Column expressions for cleaning, parsing and validating strings and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, isnan, lit, regexp_extract, when

# Unicode whitespace and the four ASCII separators. SQL's trim removes only the space character.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"


def strip(text: Column) -> Column:
    """Trim all leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null, matching CSV semantics."""
    return when(text != "", text)


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation matches null inputs."""
    return condition.eqNullSafe(True)


def is_positive(value: Column) -> Column:
    """Check ``value > 0``, excluding NaN, which Spark orders above every number."""
    return (value > 0) & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding whitespace; null if invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding whitespace; null if invalid."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")
