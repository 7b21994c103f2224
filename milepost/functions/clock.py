"""Arithmetic on timestamps without time zone.

Spark's ``timestamp_seconds``, ``timestampdiff`` and ``date_trunc`` depend on the session time zone
and shift times around its DST transitions. These expressions give the same result in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    to_date,
    trunc,
    unix_timestamp,
    when,
)

from milepost.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Time zones in which providers report local times.
REPORTING_ZONES = ("US/Eastern", "US/Central", "US/Mountain", "US/Pacific")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch seconds, without time zone adjustment."""
    return unix_timestamp(time)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `to_epoch_seconds`."""
    return expr(_EPOCH) + as_column(seconds).cast("interval second")


def to_epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds, without time zone adjustment."""
    return (
        (as_column(time) - expr(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_epoch_micros`."""
    return from_epoch_seconds(
        as_column(micros).cast("decimal(18,0)") / MICROS_PER_SECOND
    )


def seconds_to_interval(seconds: int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return lit(seconds).cast("interval second")


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a sort key whose ascending order puts the latest time first, for use inside a sort struct."""
    return expr(_EPOCH) - as_column(time)


def slot(seconds: ColumnOrName, width: int) -> Column:
    """Return the index of the `width`-second time bucket that contains the given epoch time."""
    return floor(as_column(seconds) / width)


def to_utc(local_time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a local time to UTC, or return null if the zone is not in `REPORTING_ZONES`.

    Nonexistent or ambiguous times at a DST transition use the offset in effect just before the transition.
    """
    zone = as_column(zone)
    return convert_timezone(
        when(zone.isin(*REPORTING_ZONES), zone), lit("UTC"), local_time
    )


def trunc_to_week(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(time), "week")


def trunc_to_month(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(time), "month")
