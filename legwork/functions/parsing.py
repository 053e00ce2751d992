"""Strict string parsers that return null for invalid input instead of failing the job.

Spark's built-in casts are more lenient than the feeds allow: they accept ``1d`` and ``0x1p3`` as
numbers and ``2023`` as a date. Each parser therefore validates the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nanvl,
    replace,
    timestamp_seconds,
    upper,
    when,
)

ASCII_WHITE_SPACE = " \t\n\v\f\r"

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DATETIME_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d?\1\d\d? \d\d?:\d\d(?::\d\d)?\z"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(text != "", text)


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def airport_code(text: Column) -> Column:
    """Trim and uppercase a user-entered airport code."""
    return upper(strip(text))


def to_number(text: Column) -> Column:
    """Parse a finite decimal literal as a double, allowing a sign, exponent and padding."""
    # The regex costs several times as much as the cast, and most values look like -3.00. Unpadded
    # text with that suffix is either a decimal literal or rejected by the cast itself.
    is_fast_path = (text >= "+") & text.endswith(".00")
    value = when(is_fast_path | text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN. Unlike
    # a comparison, it references the value only once, so filters do not parse the text twice.
    return nanvl(value % math.inf, lit(None))


def to_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null on 32-bit overflow."""
    parsed = (
        _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double").try_cast("int")
    )
    # Fast path: nearly every cancellation and diversion flag is "0.00".
    return when(text == "0.00", 0).otherwise(parsed)


def to_whole_number(text: Column) -> Column:
    """Parse like :func:`to_integer`, but return null for fractions (``6.5``, not ``6.0``)."""
    return when(to_number(text) % 1 == 0, to_integer(text))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def to_utc_instant(text: Column) -> Column:
    """A UTC time such as ``2019/1/1 0:51`` or ``2019-01-01 00:51:00``, in any session zone."""
    normalised = replace(
        _null_unless_matches(text, _DATETIME_PATTERN), lit("/"), lit("-")
    )
    since_epoch = normalised.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("long"))


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)
