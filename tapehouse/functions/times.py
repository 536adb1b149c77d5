"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` cast a ``timestamp_ntz`` through the session
time zone, which shifts times that fall in a DST gap. These functions use intervals instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.schema import BAR_SECONDS

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# A Monday midnight before any data, so that periods counted from it align with days and weeks.
_FIRST_MONDAY = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr("INTERVAL '1' SECOND") * count


def microseconds(count: Column | int) -> Column:
    """Return an interval of ``count`` microseconds."""
    return F.expr("INTERVAL '0.000001' SECOND") * count


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    elapsed = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return (elapsed * MICROS_PER_SECOND).cast("bigint")


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01, with no time zone conversion."""
    return micros_between(F.expr(_EPOCH), time)


def period_number(time: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the clock-aligned period that contains ``time``."""
    elapsed = (_to_column(time) - F.expr(_FIRST_MONDAY)).cast("bigint")
    return F.floor(elapsed / period_seconds)


def period_start(time: Column | str, period_seconds: Column | int) -> Column:
    """Truncate ``time`` to the start of its clock-aligned period."""
    return period_start_from_number(period_number(time, period_seconds), period_seconds)


def period_start_from_number(
    number: Column | int, period_seconds: Column | int
) -> Column:
    """Return the start of the clock-aligned period with index ``number``."""
    return F.expr(_FIRST_MONDAY) + seconds(number * period_seconds)


def minute_number(time: datetime) -> int:
    """Return the ``period_number`` of the minute that contains a wall-clock time."""
    return (time - datetime.min) // timedelta(minutes=1)


def bar_length_seconds(interval: Column | str) -> Column:
    """Return the bar length in seconds for an interval code, or null if the code is unknown."""
    interval_col = _to_column(interval)
    return F.coalesce(
        *(F.when(interval_col == code, length) for code, length in BAR_SECONDS.items())
    )


def to_storage_time(instant: Column | str, zone: Column | str) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    return F.expr(_EPOCH) + microseconds(
        F.unix_micros(F.from_utc_timestamp(instant, zone))
    )


def from_storage_time(time: Column | str, zone: Column | str) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant.

    Ambiguous or nonexistent times, such as at a DST transition, use the pre-transition offset.
    """
    return F.to_utc_timestamp(F.timestamp_micros(to_epoch_micros(time)), zone)


def convert_time_zone(
    time: Column | str, source_zone: Column | str, target_zone: Column | str
) -> Column:
    """Convert a wall-clock time from ``source_zone`` to ``target_zone``."""
    return to_storage_time(from_storage_time(time, source_zone), target_zone)


def from_utc_offset(
    time: Column | str, offset_minutes: Column | str, zone: str
) -> Column:
    """Convert a time at a UTC offset to ``zone``. A null offset means it is already in ``zone``."""
    offset = _to_column(offset_minutes).cast("bigint")
    instant = F.timestamp_micros(
        to_epoch_micros(time) - offset * (MINUTE * MICROS_PER_SECOND)
    )
    return F.when(offset.isNull(), _to_column(time)).otherwise(
        to_storage_time(instant, zone)
    )


def storage_time_literal(time: datetime, zone: str) -> Column:
    """Build a storage-time literal, converting aware datetimes to ``zone`` and keeping naive ones."""
    iso_literal = F.lit(time.isoformat())
    if time.utcoffset() is None:
        return iso_literal.cast("timestamp_ntz")
    return to_storage_time(iso_literal.cast("timestamp"), zone)
