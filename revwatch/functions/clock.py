"""Arithmetic on UTC times stored as `timestamp_ntz`.

Casting `timestamp_ntz` to `timestamp`, as `unix_micros` and `date_trunc` would, uses the session
time zone and shifts values around daylight-saving transitions. These functions use interval
arithmetic instead, so their results are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)

# Payload event_time format: yyyy-MM-dd HH:mm:ss with up to six fractional digits.
_PAYLOAD_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def micros_of(moment: datetime) -> int:
    """Convert a naive Python datetime to microseconds since the Unix epoch."""
    return (moment - EPOCH) // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch, without precision loss."""
    elapsed = timestamp - timestamp_ntz_literal(EPOCH)
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * SECOND + (fraction * SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz`. Inverse of `epoch_micros`."""
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def ntz_to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(timestamp))


def instant_to_ntz(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. Inverse of `ntz_to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))


def parse_payload_timestamp(text: Column) -> Column:
    """Parse a payload timestamp, returning null if it is invalid or not in the wire format."""
    return F.when(
        text.rlike(_PAYLOAD_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
