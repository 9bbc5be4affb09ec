"""Time expressions that do not depend on the session time zone.

Instants are UTC.  Calendar dates are always taken in an explicit zone: UTC for
statement periods and the agenda clock, the instrument's own zone for events.
Raw date texts are accepted only in ISO form ``yyyy-MM-dd``, optionally
followed by a space and ``HH:mm:ss``; the wall-clock time is read as UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ``yyyy-MM-dd`` at the start of the text, optionally followed by `` HH:mm:ss``.
ISO_PREFIX = r"^(\d{4}-\d{2}-\d{2})( ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of an instant in zone ``tz`` (NULL zone read as UTC)."""
    return utc_date(F.from_utc_timestamp(ts, F.coalesce(tz, F.lit("UTC"))))


def parse_iso_utc(text: Column) -> Column:
    """Instant of an ISO date text read as UTC wall-clock time, else NULL.

    ``2024-06-30`` and ``2024-06-30 16:30:00`` parse; ``TTM``, ``n/a``, numbers
    such as ``2024`` or ``1.25``, ``2024/06/30``, ``30/06/2024``, empty text and
    impossible dates such as ``2024-02-30`` give NULL.  One regular-expression
    match per value; the parts are cut from the matched prefix.
    """
    m = F.regexp_extract(text, ISO_PREFIX, 0)
    day = F.try_to_date(F.substring(m, 1, 10), "yyyy-MM-dd")
    secs = F.when(
        F.length(m) == 19,
        F.substring(m, 12, 2).cast("bigint") * 3600
        + F.substring(m, 15, 2).cast("bigint") * 60
        + F.substring(m, 18, 2).cast("bigint"),
    ).otherwise(F.lit(0).cast("bigint"))
    micros = (F.unix_date(day).cast("bigint") * 86400 + secs) * 1_000_000
    return F.when((F.length(m) > 0) & day.isNotNull(), F.timestamp_micros(micros))


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime, independent of session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_midnight(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    value = value.astimezone(dt.timezone.utc)
    return value.replace(hour=0, minute=0, second=0, microsecond=0)


# Partition column of merged bar tables: the bar's UTC month as yyyymm.
BAR_MONTH = "bar_month"


def utc_month(ts: Column) -> Column:
    """``yyyymm`` of an instant's UTC date; independent of the session time zone."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")
