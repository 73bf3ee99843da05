"""Event-time parsing and UTC calendar buckets.

All results are independent of ``spark.sql.session.timeZone``: text without a
zone is read as UTC, and hours and days are cut on the UTC clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or a space, hh:mm:ss (hours 00-23), optional fraction,
# optional Z or +hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; other text or NULL gives NULL."""
    with_zone = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone))


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, _MICROS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date((_floor_micros(ts, _MICROS_PER_DAY) / F.lit(_MICROS_PER_DAY)).cast("int"))


def format_utc(ts: Column) -> Column:
    """ISO-8601 text of the UTC wall time, microseconds included, no zone."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
