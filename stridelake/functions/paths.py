"""Landing-area paths: dataset of a path and activity ids in file names.

Layout of the landing area, one folder per athlete:

    {folder}/athlete.json                 profile object
    {folder}/activities.json              array of activity summaries
    {folder}/ids.json                     array of activity ids, listing order
    {folder}/activity/{id}_activity.json  detail object per activity
    {folder}/streams/{id}_streams.json    sensor-series object per activity
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits right before '_streams.json' at the very end of a path (case-sensitive).
SERIES_ID_PATTERN = r"([0-9]+)_streams\.json$"
DETAIL_ID_PATTERN = r"([0-9]+)_activity\.json$"

PER_ID_PATTERNS = {
    "activity": r"^[^/]*/activity/([0-9]+)_activity\.json$",
    "streams": r"^[^/]*/streams/([0-9]+)_streams\.json$",
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def series_id_text(path) -> Column:
    """Activity id of a series file as written (leading zeros kept), '' when absent."""
    return F.regexp_extract(_c(path), SERIES_ID_PATTERN, 1)


def id_from_text(text: Column) -> Column:
    """Decimal text to BIGINT; null for '' or out-of-range values."""
    return F.when(text != "", text.try_cast("bigint"))


def series_id(path) -> Column:
    return id_from_text(series_id_text(path))


def folder(path) -> Column:
    """Text before the first '/' of a landing path."""
    return F.substring_index(_c(path), "/", 1)


def _data_file(path: Column, sub: str) -> Column:
    name = F.regexp_extract(path, rf"^[^/]*/{sub}/([^/]+)$", 1)
    return (name != "") & name.endswith(".json") & ~name.startswith("_") & ~name.startswith(".")


def dataset(path) -> Column:
    """Dataset a landed path belongs to: athlete, activities, ids, activity, streams or other."""
    p = _c(path)
    return (F.when(p.rlike(r"^[^/]*/athlete\.json$"), "athlete")
            .when(p.rlike(r"^[^/]*/activities\.json$"), "activities")
            .when(p.rlike(r"^[^/]*/ids\.json$"), "ids")
            .when(_data_file(p, "activity"), "activity")
            .when(_data_file(p, "streams"), "streams")
            .otherwise("other"))
