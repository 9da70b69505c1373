"""Time expressions: epoch milliseconds, epoch-aligned windows and arrival order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "millisecond": 1, "milliseconds": 1, "ms": 1,
    "second": 1000, "seconds": 1000, "sec": 1000, "s": 1000,
    "minute": 60_000, "minutes": 60_000, "min": 60_000,
    "hour": 3_600_000, "hours": 3_600_000, "h": 3_600_000,
    "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(size: str | int) -> int:
    """``"30 seconds"`` -> 30000. Integers are taken as milliseconds."""
    if isinstance(size, int):
        return size
    amount, unit = size.strip().split()
    return int(float(amount) * _UNITS_MS[unit.lower()])


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds (BIGINT)."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def window_start_ms(ms: Column, size: str | int) -> Column:
    """Start of the epoch-aligned, half-open window ``[start, start + size)`` holding ``ms``."""
    size_ms = duration_ms(size)
    return ms - F.pmod(ms, F.lit(size_ms))


def window_start(ts: Column, size: str | int) -> Column:
    """Timestamp of the epoch-aligned window start holding timestamp ``ts``."""
    return from_epoch_ms(window_start_ms(epoch_ms(ts), size))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return window_start(ts, "1 hour")


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return window_start(ts, "1 minute")


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / 3_600_000_000), F.lit(24)).cast("int")


def arrival_order() -> list[Column]:
    """Arrival order of topic rows: broker time, then landing id."""
    return [F.col("arrival_ts"), F.col("msg_offset")]
