"""Find athletes who trained together: tracks at the same place at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.geo import EARTH_RADIUS_M, haversine_m, valid_point_sql
from stridelake.functions.paths import series_id
from stridelake.functions.timefn import iso_instant
from stridelake.operators.versions import current_versions

NEAR_M = 50.0
LEAST_MINUTES = 10


def owned_tracks(streams: DataFrame, activities: DataFrame) -> DataFrame:
    """(``file_path``, ``athlete_id``, ``start_ts``, ``time``, ``latlng``) of series whose activity names owner and start."""
    known = (current_versions(activities, ["athlete_id", "start_date"])
             .select("id", "athlete_id", iso_instant("start_date").alias("start_ts"))
             .where("athlete_id is not null and start_ts is not null"))
    return (streams.select("file_path", series_id("file_path").alias("id"), F.col("time.data").alias("time"),
                           F.col("latlng.data").alias("latlng")).join(known, "id").drop("id"))


def minute_positions(tracks: DataFrame) -> DataFrame:
    """The first valid point of each track in every UTC minute; found inside the row, so samples are never shuffled."""
    samples = F.expr(f"""filter(transform(time, (t, k) -> named_struct(
        'minute', CAST(floor((unix_micros(start_ts) / 1000000 + t) / 60) AS BIGINT), 'k', k, 'p', get(latlng, k))),
        s -> s.minute IS NOT NULL AND {valid_point_sql('s.p')})""")
    firsts = F.transform(F.array(F.array_sort(samples)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (x["minute"] != F.get(s, i - 1)["minute"])))[0]
    return (tracks.select("file_path", "athlete_id", F.explode(firsts).alias("s"))
            .select("file_path", "athlete_id", "s.minute", F.col("s.p")[0].alias("lat"), F.col("s.p")[1].alias("lng")))


def _cells(reach: float) -> list[Column]:
    """Cells, two reaches wide, of the earth-centred coordinates moved by ``reach``."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.floor((axis * EARTH_RADIUS_M + reach) / (2 * NEAR_M))
            for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def trained_together(tracks: DataFrame) -> DataFrame:
    """Pairs of tracks of different athletes within 50 m of each other in at least ten minutes.

    A point meets only points in its minute and in the (at most eight) cells that its surroundings touch.
    """
    points = minute_positions(tracks)
    cell = ["x", "y", "z"]
    here = points.select("*", *[c.alias(n) for n, c in zip(cell, _cells(0.0))])
    around = points.select(F.struct("*").alias("a"), "minute", *[F.array_distinct(F.array(low, high)).alias(n) for n, low, high
                                                                 in zip(cell, _cells(-NEAR_M), _cells(NEAR_M))])
    for name in cell:
        around = around.withColumn(name, F.explode(name))
    met = (here.join(around, ["minute", *cell])
           .where((F.col("a.file_path") < F.col("file_path")) & (F.col("a.athlete_id") != F.col("athlete_id"))
                  & (haversine_m(F.col("a.lat"), F.col("a.lng"), F.col("lat"), F.col("lng")) <= NEAR_M)))
    return (met.groupBy(F.col("a.file_path").alias("file_a"), F.col("file_path").alias("file_b"))
            .agg(F.count_distinct("minute").alias("n_minutes"), F.timestamp_seconds(F.min("minute") * 60).alias("first_minute"))
            .where(F.col("n_minutes") >= LEAST_MINUTES))
