"""Dates and times written by people: strict forms, real calendar values."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """A real date written ``yyyy-mm-dd`` or ``mm/dd/yyyy``; NULL for anything else."""
    return (F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
             .when(text.rlike(US_DATE), F.try_to_date(text, "MM/dd/yyyy")))


def parse_date_prefix(text: Column) -> Column:
    """As :func:`parse_date`, but a time part after the date is dropped."""
    head = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})([ T].*)?\z", 1)
    return parse_date(head)


def parse_clock(text: Column) -> Column:
    """``H:MM`` or ``H:MM:SS`` on a 24-hour clock → ``HH:mm:ss``; NULL otherwise."""
    m = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"
    h = F.regexp_extract(text, m, 1).try_cast("int")
    mi = F.regexp_extract(text, m, 2).try_cast("int")
    s = F.when(F.regexp_extract(text, m, 4) == "", F.lit(0)).otherwise(F.regexp_extract(text, m, 4).try_cast("int"))
    ok = text.rlike(m) & (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(ok, F.format_string("%02d:%02d:%02d", h, mi, s))


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-mm-dd``, ``T`` or space, ``HH:MM[:SS]``, optional ``Z``, read as UTC."""
    m = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?Z?\z"

    def part(i: int) -> Column:
        return F.regexp_extract(text, m, i).try_cast("int")

    sec = F.when(F.regexp_extract(text, m, 7) == "", F.lit(0)).otherwise(part(7))
    return F.when(text.rlike(m), F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), sec,
                                                        F.lit("UTC")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def instant_lit(value: str | _dt.datetime) -> Column:
    """A UTC instant, e.g. ``'2026-01-05 12:00:00'``."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    y, mo, d = (int(x) for x in value[:10].split("-"))
    hh, mm, ss = (int(x) for x in (value[11:19] or "00:00:00").split(":"))
    return F.make_timestamp(F.lit(y), F.lit(mo), F.lit(d), F.lit(hh), F.lit(mm), F.lit(ss), F.lit("UTC"))
