"""Strict parsers for raw string columns: malformed values become null instead of raising errors.

Spark's casts alone are too permissive: they accept ``NaN``, ``1e5``, padded text and ``2016-2``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, substring, trim, when

from milepost.functions import ColumnOrName, as_column
from milepost.functions.clock import to_epoch_seconds

SEVERITIES = ("1", "2", "3", "4")
SEVERE_LEVELS = ("3", "4")

PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_WHOLE_DECIMAL = r"\A-?[0-9]++(?:\.0++)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_AND_TIME = _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the entire string is a number like ``-12`` or ``0.50``, without spaces or an exponent."""
    return as_column(text).rlike(PLAIN_DECIMAL)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double."""
    return when(is_plain_decimal(text), as_column(text).try_cast("double"))


def parse_double_in_range(
    text: ColumnOrName, low: int, high: int | None = None
) -> Column:
    """Parse a plain decimal as a double, or return null if it is outside the inclusive bounds.

    The comparison is exact: a value that rounds to a bound when cast to double, such as
    ``100.00000000000000000001``, is compared using its decimal digits.
    """
    text = as_column(text)
    value = text.try_cast("double")
    is_integer = text.rlike(_WHOLE_DECIMAL)
    # Among values that round to an integer as doubles, 5.00...1 and -4.99...9 are greater than that integer.
    just_above = text.startswith("-") == text.contains(".9")
    in_range = (value > low) | ((value == low) & (is_integer | just_above))
    if high is not None:
        in_range &= (value < high) | ((value == high) & (is_integer | ~just_above))
    return when(is_plain_decimal(text) & in_range, value)


def parse_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if invalid."""
    return when(as_column(text).rlike(_DATE), substring(text, 1, 10).try_cast("date"))


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    text = as_column(text)
    return when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse a timestamp with `parse_timestamp_ntz` and convert it to epoch seconds."""
    return to_epoch_seconds(parse_timestamp_ntz(text))


def parse_severity(text: ColumnOrName = "severity") -> Column:
    """Parse the severity as an integer from 1 (least severe) to 4 (most severe)."""
    text = as_column(text)
    return when(text.isin(*SEVERITIES), text.try_cast("int"))


def is_severe(text: ColumnOrName = "severity") -> Column:
    """Check whether the severity is 3 or 4. Return false for missing or malformed values."""
    return coalesce(as_column(text).isin(*SEVERE_LEVELS), lit(False))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))
