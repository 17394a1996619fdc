"""Timestamp parsing and truncation on wall-clock times without zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO-8601 local timestamp: date, then T or a space, then time, optional fraction.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# Date only, or an ISO-8601 local timestamp.
ISO_DATE_OR_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(text: Column | str, date_only_ok: bool = False) -> Column:
    """Read ISO-8601 text as ``timestamp_ntz``; null when null or not ISO text.

    The shape is checked first so that only true ISO text is accepted (Spark's
    own cast would also take, for example, a bare year), then cast without
    any zone conversion.
    """
    c = _col(text)
    pattern = ISO_DATE_OR_TIMESTAMP if date_only_ok else ISO_TIMESTAMP
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column | str, fmt: str | None = None) -> Column:
    """Parse a timestamp strictly: null stays null, malformed text raises.

    Without a format, ISO text is cast under ANSI rules (date only means
    midnight). With a format, ``to_timestamp_ntz`` applies it.
    """
    c = _col(text)
    if fmt is None:
        return c.cast("timestamp_ntz")
    return F.to_timestamp_ntz(c, F.lit(fmt))


def to_day(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_start(day: Column | str) -> Column:
    """Midnight of a day, as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")


def hour_of(ts: Column | str) -> Column:
    """Timestamp truncated to the hour, staying ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp, so the hour is rebuilt from the
    day and the hour number instead.
    """
    c = _col(ts)
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))
