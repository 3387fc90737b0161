"""Arithmetic on UTC timestamps stored as `timestamp_ntz`, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def window_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    offset_micros = F.pmod(
        epoch_micros(timestamp), F.lit(window_seconds * MICROS_PER_SECOND)
    )
    return timestamp - offset_micros * F.expr(_MICROSECOND)


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr(_MICROSECOND)


def utc_now() -> Column:
    """Return the query time in UTC. In a stream this is the micro-batch time, even on replay."""
    return to_utc(F.current_timestamp())
