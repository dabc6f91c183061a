"""Per-file sensor-series metrics as higher-order array expressions.

A series file holds one activity's channels as parallel arrays (element k of
every channel is sample k).  Metrics that only look at one file are computed
inside that row with ``transform``/``filter``/``aggregate`` over positions, so
samples are never exploded or shuffled; they stay in the JVM and scale with
the number of files.  Indexing uses ``get`` (null when out of range) so
channels shorter than ``time`` are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions.geo import valid_point_sql

# Channel name -> element type, in the order the API is asked for them.
CHANNEL_TYPES = {
    "time": "bigint",
    "distance": "double",
    "latlng": "array<double>",
    "altitude": "double",
    "heartrate": "bigint",
    "cadence": "bigint",
    "moving": "boolean",
    "velocity_smooth": "double",
    "grade_smooth": "double",
}


def data(channel: str) -> str:
    """SQL for a channel's data array (null when the channel is absent)."""
    return f"`{channel}`.data"


def positions(first: int, last_sql: str) -> str:
    """SQL array of positions first..last, empty when last < first."""
    return f"IF({last_sql} >= {first}, sequence({first}, {last_sql}), CAST(array() AS array<int>))"


def expr(sql: str) -> Column:
    return F.expr(sql)


def valid_points_sql(arr: str) -> str:
    return f"filter({arr}, p -> {valid_point_sql('p')})"
