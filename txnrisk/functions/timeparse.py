"""Strict parsing of the payment time text.

A time is valid when its text, trimmed of spaces, has exactly the layout
``yyyy-MM-dd HH:mm:ss`` and names a real calendar time (no 2024-02-30, no
hour 24, no second 60).  The result is a zone-less timestamp, so no session
time zone or daylight-saving gap can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAYOUT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]\z"


def parse_event_time(raw: Column | str) -> Column:
    """timestamp_ntz of a ``yyyy-MM-dd HH:mm:ss`` text, null when invalid."""
    text = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(text.rlike(LAYOUT_PATTERN), text.try_cast("timestamp_ntz"))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a zone-less time, built without any time-zone conversion."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time, free of any session time zone.

    Built from the calendar date and the clock fields, so a daylight-saving
    change in the session's zone can never shift a difference of two times.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    whole = days * 86400 + F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60
    seconds = F.extract(F.lit("SECOND"), t)  # seconds with their microsecond fraction
    return whole * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less time (time-zone free)."""
    return F.floor(epoch_micros(ts) / 1_000_000).cast("bigint")
