"""Time formatting and parsing pinned to UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format an instant in UTC with a datetime pattern such as ``yyyyMMdd_HHmmss``."""
    return F.date_format(utc_wall_clock(ts), pattern)


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC without a zone suffix, microseconds when present."""
    wall = utc_wall_clock(ts)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(wall, "SSSSSS")
    return F.when(micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), micros))


def parse_utc(text: Column | str) -> Column:
    """Read ISO text without a zone as a UTC instant; null when it does not parse."""
    c = F.col(text) if isinstance(text, str) else text
    wall = F.try_to_timestamp(c.cast("string")).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
