"""Column expressions shared by the jobs.

Time expressions here do not depend on the session time zone: log timestamps are
converted through epoch microseconds, so a job gives the same UTC dates wherever it runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = _dt.datetime(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_string(*parts: str | Column) -> Column:
    """Key parts joined by ``|``; null when any part is null, so null keys group together."""
    joined = F.concat_ws("|", *[col(p).cast("string") for p in parts])
    any_null = None
    for p in parts:
        cond = col(p).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return F.when(any_null, F.lit(None).cast("string")).otherwise(joined)


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds (bigint) to a zone-less UTC wall-clock timestamp."""
    epoch = F.lit(EPOCH_NTZ.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def ntz_micros(ts: str | Column) -> Column:
    """Epoch microseconds of a zone-less UTC wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ.isoformat(sep=" ")).cast("timestamp_ntz"), col(ts))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a ``timestamp`` (instant) column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def instant_micros(moment: _dt.datetime) -> int:
    """Epoch microseconds of a UTC wall-clock moment given without zone."""
    delta = moment - EPOCH_NTZ
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def before_instant(ts: Column, moment: _dt.datetime) -> Column:
    """``ts < moment`` for a ``timestamp`` column and a UTC moment, zone-independent."""
    return F.unix_micros(ts) < F.lit(instant_micros(moment))


def nulls_last(c: str | Column) -> Column:
    """A sortable struct that orders nulls after every value in ascending order."""
    c = col(c)
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def month_string(ts: str | Column) -> Column:
    """``yyyy-MM`` of a zone-less timestamp."""
    return F.date_format(col(ts), "yyyy-MM")
