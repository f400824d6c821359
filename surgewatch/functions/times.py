"""Epoch arithmetic that is independent of the session time zone.

Arguments are column names or SQL expressions. Timestamps are TIMESTAMP_NTZ values in UTC.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def window_start(time: str, size: int | str) -> Column:
    """Return the start of the epoch-aligned window containing `time`."""
    return F.expr(f"({time}) - pmod({time}, {size})")


def window_end(time: str, size: int | str) -> Column:
    """Return the exclusive end of the epoch-aligned window containing `time`."""
    return F.expr(f"({time}) - pmod({time}, {size}) + {size}")


def round_up(time: str, size: int) -> Column:
    """Round `time` up to the nearest multiple of `size`."""
    return F.expr(f"({time}) + pmod(-({time}), {size})")


def millis_between(start: str, end: str) -> Column:
    """Return the milliseconds from timestamp `start` to `end`, rounded down."""
    return F.expr(f"CAST(floor({_exact_millis(start, end)}) AS bigint)")


def epoch_millis(timestamp: str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounded down."""
    return millis_between(_EPOCH, timestamp)


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.expr(f"CAST({_exact_millis(_EPOCH, timestamp)} * 1000 AS bigint)")


def next_reload(timestamp: str, refresh_ms: int) -> Column:
    """Return the time, in epoch milliseconds, of the first reload that picks up a row written at `timestamp`.

    Reloads occur at multiples of `refresh_ms`.
    """
    return round_up(
        f"CAST(ceil({_exact_millis(_EPOCH, timestamp)}) AS bigint)", refresh_ms
    )


def utc_day(time_ms: str) -> Column:
    """Convert positive epoch milliseconds to a UTC date."""
    return F.expr(f"date_from_unix_date(CAST(({time_ms}) div {DAY_MS} AS int))")


def as_utc(instant: str) -> Column:
    """Convert a time-zone-aware TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.expr(f"{_EPOCH} + unix_micros({instant}) * INTERVAL '0.000001' SECOND")


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return as_utc("current_timestamp()")


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def _exact_millis(start: str, end: str) -> str:
    # Subtract directly, because timestampdiff and unix_micros depend on the session time zone.
    return f"CAST({end} - {start} AS decimal(18, 6)) * 1000"
