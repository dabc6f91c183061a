"""Instants and local dates from the ISO-8601 text the API returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time that names its offset: 'Z' or a numeric +hh:mm / +hhmm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_instant(col) -> Column:
    """The UTC instant of an ISO date-time with 'Z' or an offset; null otherwise."""
    text = _c(col)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def utc_date(col) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_c(col)) / 86_400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def local_date(col) -> Column:
    """The calendar date written in the first ten characters, null if not a date."""
    text = _c(col)
    return F.when(text.rlike(DATE_PREFIX_PATTERN),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def local_hour(col) -> Column:
    """Hour 0-23 from characters 12-13 of 'YYYY-MM-DDTHH...', null when not two such digits."""
    hh = F.substring(_c(col), 12, 2)
    return F.when(hh.rlike(r"^([01][0-9]|2[0-3])$"), hh.cast("int"))
