"""Lenient parsing of dates typed by hand into the campaign sheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts: ISO, US month/day/year, year/month/day and day-month
# name-year with an English month abbreviation in any case.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy/MM/dd", "dd-MMM-yyyy")

# A date optionally followed by one space and a time of day, which is ignored.
_DATE_WITH_TIME = r"^(\S+)(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?$"


def lenient_date(text: Column, formats=DATE_FORMATS) -> Column:
    """Parse trimmed ``text`` as a date in one of ``formats``; null if none fits."""
    date_part = F.regexp_extract(F.trim(text), _DATE_WITH_TIME, 1)
    return F.coalesce(*[F.try_to_date(date_part, f) for f in formats])
