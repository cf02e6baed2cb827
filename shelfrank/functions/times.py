"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC first."""
    if value.utcoffset() is not None:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    return timestamp_literal(datetime.now(UTC))


def interval_seconds(seconds: int | Column) -> Column:
    """Convert a whole number of seconds to an interval."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null outside the years 1970 to 9999."""
    in_range = millis.between(0, _MAX_EPOCH_MILLIS)
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * F.when(
        in_range, millis
    )


def period_number(
    timestamp: Column, period_seconds: int, origin: datetime = _EPOCH
) -> Column:
    """Return the number of periods from ``origin`` to ``timestamp``, rounded down."""
    return F.floor(
        (timestamp - timestamp_literal(origin)).cast("decimal(20, 6)") / period_seconds
    ).cast("bigint")


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period. Periods are aligned to the Unix epoch."""
    return timestamp_literal(_EPOCH) + interval_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )
