"""Zone-free time arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock every job uses unless told otherwise; jobs never read the real clock.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


def to_ntz_literal(value: str | dt.datetime | None) -> str:
    """Normalise a clock value to the text form of a TIMESTAMP_NTZ literal."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("as_of must be a wall-clock time without a zone")
        return value.isoformat(sep=" ")
    return str(value)


def ntz(value: str | dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal (a Python datetime would become a zoned timestamp)."""
    return F.lit(to_ntz_literal(value)).cast("timestamp_ntz")


def plus_minutes(ts: Column | str, minutes: Column | str | int) -> Column:
    """``ts`` + ``minutes`` minutes; NULL when either side is NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(minutes, int):
        minutes = F.lit(minutes)
    elif isinstance(minutes, str):
        minutes = F.col(minutes)
    return F.timestamp_add("MINUTE", minutes, ts)


def month_start(ts: Column | str) -> Column:
    """00:00:00 on day 1 of the calendar month of ``ts``, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, without passing through a time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_instant(ts: Column | str) -> Column:
    """The instant at which a wall-clock ``ts`` occurs in UTC, as a zoned
    TIMESTAMP (what watermarks need), computed without the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    whole = (F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600
             + F.minute(ts) * 60)
    micros = whole * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.timestamp_micros(micros)


def utc_wall_clock(instant: Column | str) -> Column:
    """Inverse of ``utc_instant``: the UTC wall-clock time of a zoned instant."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ)
                           .cast("timestamp_ntz"))
