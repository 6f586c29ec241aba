"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def _whole(ts: str | Column, seconds: int) -> Column:
    """The number of whole spans of ``seconds`` between 1970 and a timestamp."""
    micros = F.unix_micros(ts)
    return (micros - F.pmod(micros, F.lit(seconds * 1_000_000))) / F.lit(seconds * 1_000_000)


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(_whole(ts, DAY_SECONDS).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC clock hour that holds a timestamp."""
    return F.timestamp_seconds(_whole(ts, HOUR_SECONDS).cast("bigint") * HOUR_SECONDS)
