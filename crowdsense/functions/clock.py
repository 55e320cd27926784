"""Drone clock text to instants and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdsense.config import ISO_TIME_PATTERN, WIRE_TIME_PATTERN


def event_time(text: Column | str) -> Column:
    """Clock text to a whole-second instant, read as UTC.

    The wire form ``dd/MM/yy HH:mm:ss`` must match in full (two digits each,
    hour 00 to 23, a real date, year 2000 + yy). Otherwise ISO-8601 with a
    zone is accepted and cut to the second. Anything else gives null. The
    session time zone must be UTC (see ``config.use_utc``).
    """
    text = F.col(text) if isinstance(text, str) else text
    wire = F.try_to_timestamp(text, F.lit(WIRE_TIME_PATTERN))
    iso = F.date_trunc("second", F.try_to_timestamp(text, F.lit(ISO_TIME_PATTERN)))
    return F.coalesce(wire, iso)


def epoch_millis(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def wire_clock(ts: Column | str) -> Column:
    """An instant as the drones write it: ``dd/MM/yy HH:mm:ss``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, WIRE_TIME_PATTERN)
