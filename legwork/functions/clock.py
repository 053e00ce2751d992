"""Column expressions for HHMM times, UTC date parts and calendar labels.

Spark's ``to_date`` and ``hour`` interpret timestamps in the session time zone. The UTC parts here
are derived from epoch time instead, so they do not depend on that setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    get,
    lit,
    make_timestamp,
    pmod,
    unix_date,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def hour_from_hhmm(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time by truncation; 2400 returns 24."""
    return (hhmm / 100).cast("int")


def minute_of_day(hhmm: Column) -> Column:
    """Return minutes since midnight (0-1440), or null unless ``hhmm`` is a time in 0000-2400."""
    return when(
        hhmm.between(0, 2400) & (hhmm % 100 <= 59),
        hour_from_hhmm(hhmm) * 60 + hhmm % 100,
    )


def local_to_utc_timestamp(date: Column, hhmm: Column, timezone: Column) -> Column:
    """Convert a local ``date`` and ``hhmm`` time in ``timezone`` to a UTC timestamp.

    Hours of 24 or more roll over to hour 0 of the next day. Times in a DST gap or overlap use the
    offset in effect before the transition. Negative times and minutes above 59 return null.
    """
    hour, minute = hour_from_hhmm(hhmm), hhmm % 100
    rolls_over = hour >= 24
    local_date = date_add(date, rolls_over.cast("int"))
    timestamp = make_timestamp(
        year(local_date),
        F.month(local_date),
        dayofmonth(local_date),
        when(rolls_over, 0).otherwise(hour),
        minute,
        lit(0),
        timezone,
    )
    return when((hhmm >= 0) & (minute <= 59), timestamp)


def epoch_hour(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, a unique key for each UTC hour."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_hour_from_date(date: Column, hour: Column) -> Column:
    """Return the :func:`epoch_hour` of a UTC date and hour."""
    return unix_date(date).cast("long") * 24 + hour


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def month_partition_columns(date: Column) -> dict[str, Column]:
    """Return the ``Year`` and ``Month`` partition columns used by stored tables."""
    return {"Year": year(date), "Month": F.month(date)}


def month_label(month: Column) -> Column:
    """Map a month number to its abbreviation (1 = ``Jan``, 12 = ``Dec``)."""
    return get(lit(list(MONTH_LABELS)), month - 1)


def weekday_label(weekday: Column) -> Column:
    """Map a weekday number to its abbreviation (1 = ``Sun``, 7 = ``Sat``)."""
    return get(lit(list(WEEKDAY_LABELS)), weekday - 1)


def hour_label(hour: Column) -> Column:
    """Format an hour as a label, e.g. ``07:00`` for 7."""
    return format_string("%02d:00", hour)
