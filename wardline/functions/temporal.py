"""Date and time expressions used by the wide table and the period queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_of_day(ts: Column) -> Column:
    """Time-of-day part of a timestamp as ``HH:MM:SS.ffffff``; null stays null.

    Built from the fields of a timestamp without zone (seconds with their
    six fractional digits), so no session time zone and no daylight-saving
    gap is involved.
    """
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("int")

    def digits(c: Column, width: int) -> Column:
        return F.lpad(c.cast("string"), width, "0")

    return F.concat(
        digits(F.hour(ts), 2),
        F.lit(":"),
        digits(F.minute(ts), 2),
        F.lit(":"),
        digits(F.floor(micros / 1_000_000), 2),
        F.lit("."),
        digits(micros % 1_000_000, 6),
    )


def split_timestamp(ts_col: str, prefix: str) -> list[Column]:
    """``<prefix>_date``, ``<prefix>_time`` and ``<prefix>_ts`` from one timestamp column."""
    ts = F.col(ts_col)
    return [
        F.to_date(ts).alias(f"{prefix}_date"),
        time_of_day(ts).alias(f"{prefix}_time"),
        ts.alias(f"{prefix}_ts"),
    ]


def timestamp_in_days(ts: Column, first_day: dt.date, last_day: dt.date) -> Column:
    """True when the calendar date of ``ts`` lies in [first_day, last_day].

    Expressed as a half-open timestamp range so that it reaches the Parquet
    scan as a pushed filter and every time on ``last_day`` is included.
    """
    upper = last_day + dt.timedelta(days=1)
    lo = F.lit(dt.datetime.combine(first_day, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(upper, dt.time())).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def date_in_days(d: Column, first_day: dt.date, last_day: dt.date) -> Column:
    """True when date ``d`` lies in [first_day, last_day], both ends included."""
    return d.between(F.lit(first_day), F.lit(last_day))


def timestamp_from_year(ts: Column, year: int) -> Column:
    """True when ``ts`` falls in calendar year ``year`` or later (null is false)."""
    return ts >= F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
