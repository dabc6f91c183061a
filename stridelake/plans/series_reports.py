"""Reports over landed sensor series (one row per series file).

Single-file metrics run as array expressions inside each row (no shuffle).
Where a metric needs an ordered scan with state across samples (kilometre
splits) the samples of one file are exploded and windowed by file, a group
bounded by one activity's length.  Athlete-level figures join the file's
activity id to the current activity version and the athlete registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.geo import MERCATOR_MAX_LAT, haversine_sql, tile_xy, valid_point_sql
from stridelake.functions.paths import series_id, series_id_text
from stridelake.operators.series import CHANNEL_TYPES, expr, positions, valid_points_sql
from stridelake.operators.versions import current_versions
from stridelake.sinks.tables import publish_table
from stridelake.sources.tables import read_table

DEFAULT_MAX_HR = 190
REST_HR = 60
GAP_THRESHOLD_S = 60
SPIKE_MIN_JUMP_M = 500.0
SPIKE_MAX_SPEED_MPS = 60.0
EFFORTS_M = [400, 1000, 5000, 10000]
ZONE_BOUNDS = [0.6, 0.7, 0.8, 0.9]


def _streams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_streams")


# --- file keys and channel shape --------------------------------------------------

def filename_key_of(streams: DataFrame) -> DataFrame:
    """Activity id of every series file from its name: text as written and as an integer."""
    return streams.select("file_path", series_id_text("file_path").alias("id_text"),
                          series_id("file_path").alias("id"))


def filename_key(spark: SparkSession, root: str) -> DataFrame:
    return filename_key_of(_streams(spark, root))


def channel_projection_of(streams: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """The listed channels' data arrays as typed columns; typed nulls for absent channels."""
    channels = channels or list(CHANNEL_TYPES)
    present = set(streams.columns)
    cols = []
    for ch in channels:
        kind = CHANNEL_TYPES.get(ch, "string")
        c = F.col(f"`{ch}`.data") if ch in present else F.lit(None)
        cols.append(c.cast(f"array<{kind}>").alias(ch))
    return streams.select("file_path", *cols)


def channel_projection(spark: SparkSession, root: str) -> DataFrame:
    return channel_projection_of(_streams(spark, root))


def stream_channel_lengths_of(streams: DataFrame) -> DataFrame:
    """Channels whose sample count differs from the time channel, and whether the file is valid."""
    others = sorted(c for c in CHANNEL_TYPES if c != "time" and c in streams.columns)
    n_time = F.when(F.col("time").isNotNull(), F.size("time.data")).cast("bigint")
    flags = [F.when(F.col(f"`{c}`").isNotNull() & ~F.size(f"`{c}`.data").cast("bigint").eqNullSafe(n_time), F.lit(c))
             for c in others]
    mismatched = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return (streams.select("file_path", n_time.alias("n_time"), mismatched.alias("mismatched"))
            .withColumn("valid", F.col("n_time").isNotNull() & (F.size("mismatched") == 0)))


def valid_series(streams: DataFrame, lengths: DataFrame) -> DataFrame:
    """Series files whose channels all match the time channel's length (for sample-level tables)."""
    return streams.join(lengths.where("valid").select("file_path"), "file_path", "left_semi")


def stream_channel_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Validate channel lengths and write the invalid files to a quarantine table."""
    out = stream_channel_lengths_of(_streams(spark, root)).cache()
    publish_table(out.where(~F.col("valid")), "quarantine", "series_lengths")
    return out


def stream_samples_of(streams: DataFrame) -> DataFrame:
    """One row per sample position of the time channel, every channel aligned by position."""
    cols = [F.try_element_at(F.col(f"`{c}`.data"), F.col("pos") + 1).alias(c)
            for c in CHANNEL_TYPES if c not in ("time", "latlng")]
    point = F.try_element_at(F.col("latlng.data"), F.col("pos") + 1)
    return (streams.where(F.col("time").isNotNull())
            .select("file_path", "distance", "latlng", "altitude", "heartrate", "cadence", "moving",
                    "velocity_smooth", "grade_smooth", F.posexplode("time.data").alias("pos", "time"))
            .select("file_path", F.col("pos").cast("bigint").alias("pos"), series_id("file_path").alias("activity_id"),
                    "time", cols[0], F.try_element_at(point, F.lit(1)).alias("lat"),
                    F.try_element_at(point, F.lit(2)).alias("lng"), *cols[1:]))


def stream_samples(spark: SparkSession, root: str) -> DataFrame:
    """Publish the silver sample table and return it."""
    samples = stream_samples_of(_streams(spark, root))
    return publish_table(samples, "silver", "stream_samples")


# --- single-file metrics ------------------------------------------------------------

def hr_dropout_report_of(streams: DataFrame) -> DataFrame:
    """Zero heart-rate readings (sensor dropouts): count, share and longest run per file."""
    hr = "heartrate.data"
    return (streams.where(F.col("heartrate").isNotNull() & (F.size("heartrate.data") > 0))
            .select("file_path",
                    F.size(hr).cast("bigint").alias("n"),
                    expr(f"CAST(size(filter({hr}, x -> x = 0)) AS BIGINT)").alias("n_zero"),
                    expr(f"aggregate({hr}, named_struct('cur', 0L, 'best', 0L), "
                         "(a, x) -> IF(x = 0, named_struct('cur', a.cur + 1, 'best', greatest(a.best, a.cur + 1)), "
                         "named_struct('cur', 0L, 'best', a.best)), a -> a.best)").alias("longest_zero_run"))
            .select("file_path", "n", "n_zero", (F.col("n_zero") / F.col("n")).alias("zero_share"),
                    "longest_zero_run"))


def hr_dropout_report(spark: SparkSession, root: str) -> DataFrame:
    return hr_dropout_report_of(_streams(spark, root))


def stream_gap_report_of(streams: DataFrame, threshold_s: int = GAP_THRESHOLD_S) -> DataFrame:
    """Recording gaps: consecutive time samples more than ``threshold_s`` apart."""
    t = "time.data"
    gaps = (f"filter(transform({positions(1, f'size({t}) - 1')}, "
            f"k -> named_struct('pos', CAST(k AS BIGINT), 'gap_s', get({t}, k) - get({t}, k - 1))), "
            f"g -> g.gap_s > {threshold_s})")
    return (streams.where(F.col("time").isNotNull())
            .select("file_path", F.inline(expr(gaps))))


def stream_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return stream_gap_report_of(_streams(spark, root))


def moving_time_from_stream_of(streams: DataFrame) -> DataFrame:
    """Elapsed, moving and stopped seconds per file from the time and moving channels."""
    t, mv = "time.data", "moving.data"
    moving = (f"aggregate({positions(1, f'least(size({t}), size({mv})) - 1')}, 0L, "
              f"(acc, k) -> acc + IF(get({mv}, k), coalesce(get({t}, k) - get({t}, k - 1), 0L), 0L))")
    return (streams.where(F.col("time").isNotNull() & F.col("moving").isNotNull() & (F.size("time.data") > 0))
            .select("file_path", expr(f"element_at({t}, -1) - element_at({t}, 1)").alias("elapsed_s"),
                    expr(moving).alias("moving_s"))
            .withColumn("stopped_s", F.col("elapsed_s") - F.col("moving_s")))


def moving_time_from_stream(spark: SparkSession, root: str) -> DataFrame:
    return moving_time_from_stream_of(_streams(spark, root))


def elevation_from_stream_of(streams: DataFrame) -> DataFrame:
    """Climbing, descent and altitude range per file from its non-null altitude samples."""
    alt = "filter(altitude.data, x -> x IS NOT NULL)"
    diffs = f"transform({positions(1, f'size({alt}) - 1')}, k -> get({alt}, k) - get({alt}, k - 1))"
    return (streams.where(F.col("altitude").isNotNull())
            .select("file_path", expr(alt).alias("alt"))
            .where(F.size("alt") > 0)
            .select("file_path",
                    expr(f"aggregate({diffs.replace(alt, 'alt')}, 0D, (a, d) -> a + greatest(d, 0D))").alias("gain_m"),
                    expr(f"aggregate({diffs.replace(alt, 'alt')}, 0D, (a, d) -> a + greatest(-d, 0D))").alias("loss_m"),
                    F.array_min("alt").alias("min_alt"), F.array_max("alt").alias("max_alt")))


def elevation_from_stream(spark: SparkSession, root: str) -> DataFrame:
    return elevation_from_stream_of(_streams(spark, root))


def gps_track_length_of(streams: DataFrame) -> DataFrame:
    """Haversine length of every GPS track against the distance the series reports."""
    pts = valid_points_sql("latlng.data")
    step = haversine_sql("get(p, k - 1)[0]", "get(p, k - 1)[1]", "get(p, k)[0]", "get(p, k)[1]")
    length = f"aggregate({positions(1, 'size(p) - 1')}, 0D, (acc, k) -> acc + {step})"
    reported = F.when(F.col("distance").isNotNull() & (F.size("distance.data") > 0),
                      F.element_at("distance.data", -1))
    return (streams.where(F.col("latlng").isNotNull())
            .select("file_path", expr(pts).alias("p"), reported.alias("reported_m"))
            .where(F.size("p") > 0)
            .select("file_path", expr(length).alias("length_m"), "reported_m")
            .withColumn("ratio", F.when(F.col("reported_m") != 0, F.try_divide("length_m", "reported_m"))))


def gps_track_length(spark: SparkSession, root: str) -> DataFrame:
    return gps_track_length_of(_streams(spark, root))


def activity_bounding_box_of(streams: DataFrame) -> DataFrame:
    """Bounding box and first/last valid point of every GPS track."""
    return (streams.where(F.col("latlng").isNotNull())
            .select("file_path", expr(valid_points_sql("latlng.data")).alias("p"))
            .where(F.size("p") > 0)
            .select("file_path",
                    expr("array_min(transform(p, x -> x[0]))").alias("min_lat"),
                    expr("array_max(transform(p, x -> x[0]))").alias("max_lat"),
                    expr("array_min(transform(p, x -> x[1]))").alias("min_lng"),
                    expr("array_max(transform(p, x -> x[1]))").alias("max_lng"),
                    expr("p[0][0]").alias("start_lat"), expr("p[0][1]").alias("start_lng"),
                    expr("element_at(p, -1)[0]").alias("end_lat"), expr("element_at(p, -1)[1]").alias("end_lng")))


def activity_bounding_box(spark: SparkSession, root: str) -> DataFrame:
    return activity_bounding_box_of(_streams(spark, root))


def gps_spike_samples_of(streams: DataFrame, min_jump_m: float = SPIKE_MIN_JUMP_M,
                         max_speed_mps: float = SPIKE_MAX_SPEED_MPS) -> DataFrame:
    """GPS samples that jump implausibly far from the previous sample."""
    ll, t = "latlng.data", "time.data"
    a, b = "get(latlng.data, k - 1)", "get(latlng.data, k)"
    jump = haversine_sql(f"{a}[0]", f"{a}[1]", f"{b}[0]", f"{b}[1]")
    cands = (f"filter(transform(filter({positions(1, f'least(size({ll}), size({t})) - 1')}, "
             f"k -> {valid_point_sql(a)} AND {valid_point_sql(b)}), "
             f"k -> named_struct('pos', CAST(k AS BIGINT), 'jump_m', {jump}, 'dt', get({t}, k) - get({t}, k - 1))), "
             f"s -> s.jump_m > {min_jump_m} AND (s.dt <= 0 OR s.jump_m / s.dt > {max_speed_mps}))")
    return (streams.where(F.col("latlng").isNotNull() & F.col("time").isNotNull())
            .select("file_path", F.inline(expr(cands))))


def gps_spike_samples(spark: SparkSession, root: str) -> DataFrame:
    return gps_spike_samples_of(_streams(spark, root))


def aerobic_decoupling_of(streams: DataFrame) -> DataFrame:
    """Drop of the speed-to-heart-rate ratio from the first to the second half of each series."""
    t, v, h = "time.data", "velocity_smooth.data", "heartrate.data"
    m = f"least(size({t}), size({v}), size({h}))"
    acc0 = "named_struct('v1', 0D, 'nv1', 0L, 'h1', 0D, 'nh1', 0L, 'v2', 0D, 'nv2', 0L, 'h2', 0D, 'nh2', 0L)"
    first = f"coalesce(get({t}, k) < mid, false)"

    def field(half: str) -> str:
        cond = first if half == "1" else f"NOT {first}"
        return (f"'v{half}', a.v{half} + IF({cond}, coalesce(get({v}, k), 0D), 0D), "
                f"'nv{half}', a.nv{half} + IF({cond} AND get({v}, k) IS NOT NULL, 1L, 0L), "
                f"'h{half}', a.h{half} + IF({cond}, get({h}, k), 0D), "
                f"'nh{half}', a.nh{half} + IF({cond}, 1L, 0L)")

    halves = (f"aggregate(filter({positions(0, f'{m} - 1')}, k -> get({h}, k) > 0), {acc0}, "
              f"(a, k) -> named_struct({field('1')}, {field('2')}))")
    base = (streams.where(F.col("time").isNotNull() & F.col("velocity_smooth").isNotNull()
                          & F.col("heartrate").isNotNull())
            .withColumn("mid", expr(f"(get({t}, 0) + get({t}, {m} - 1)) / 2.0D")))
    sums = base.select("file_path", expr(halves).alias("s"))
    ef1 = F.try_divide(F.col("s.v1") / F.col("s.nv1"), F.col("s.h1") / F.col("s.nh1"))
    ef2 = F.try_divide(F.col("s.v2") / F.col("s.nv2"), F.col("s.h2") / F.col("s.nh2"))
    return (sums.where((F.col("s.nh1") > 0) & (F.col("s.nh2") > 0))
            .select("file_path", ef1.alias("ef1"), ef2.alias("ef2"))
            .where(F.col("ef1") > 0)
            .withColumn("decoupling_pct", (F.col("ef1") - F.col("ef2")) / F.col("ef1") * 100))


def aerobic_decoupling(spark: SparkSession, root: str) -> DataFrame:
    return aerobic_decoupling_of(_streams(spark, root))


# --- maps -------------------------------------------------------------------------

def heatmap_tiles_of(streams: DataFrame, zoom: int = 12) -> DataFrame:
    """GPS samples and contributing files per web-map tile at ``zoom``."""
    pts = (streams.where(F.col("latlng").isNotNull())
           .select("file_path", F.explode(expr(valid_points_sql("latlng.data"))).alias("p"))
           .select("file_path", F.col("p")[0].alias("lat"), F.col("p")[1].alias("lng"))
           .where((F.abs("lat") <= MERCATOR_MAX_LAT) & (F.abs("lng") <= 180)))
    x, y = tile_xy(F.col("lat"), F.col("lng"), zoom)
    per_file = pts.groupBy(x.alias("tile_x"), y.alias("tile_y"), "file_path").agg(F.count("*").alias("n"))
    return per_file.groupBy("tile_x", "tile_y").agg(F.sum("n").cast("bigint").alias("n_points"),
                                                    F.count("*").alias("n_files"))


def heatmap_tiles(spark: SparkSession, root: str) -> DataFrame:
    return heatmap_tiles_of(_streams(spark, root))


# --- ordered scans --------------------------------------------------------------

def km_splits_of(streams: DataFrame) -> DataFrame:
    """Time for each whole kilometre: first sample reaching n km minus first reaching n-1 km."""
    t, d = "time.data", "distance.data"
    samples = (streams.where(F.col("time").isNotNull() & F.col("distance").isNotNull())
               .select("file_path", expr(f"get({t}, 0)").alias("t0"),
                       F.inline(expr(f"transform({positions(0, f'least(size({t}), size({d})) - 1')}, "
                                     f"k -> named_struct('k', k, 't', get({t}, k), "
                                     f"'km', CAST(floor(get({d}, k) / 1000) AS BIGINT)))"))))
    w = Window.partitionBy("file_path").orderBy("k")
    reached = (samples.withColumn("r", F.max("km").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("prev", F.greatest(F.coalesce(F.lag("r").over(w), F.lit(0)), F.lit(0)))
               .where(F.col("r") > F.col("prev"))
               .select("file_path", "t0", "t", F.explode(F.sequence(F.col("prev") + 1, F.col("r"))).alias("split")))
    ws = Window.partitionBy("file_path").orderBy("split")
    return reached.select("file_path", F.col("split").cast("int").alias("split"),
                          (F.col("t") - F.coalesce(F.lag("t").over(ws), F.col("t0"))).alias("split_s"))


def km_splits(spark: SparkSession, root: str) -> DataFrame:
    return km_splits_of(_streams(spark, root))


def _best_efforts_batches(batches):
    import numpy as np
    import pandas as pd

    for pdf in batches:
        out_path, out_effort, out_best = [], [], []
        for path, t, d in zip(pdf["file_path"], pdf["t"], pdf["d"]):
            m = min(len(t), len(d))
            if m < 2:
                continue
            tt = np.asarray(t[:m], dtype="float64")
            dd = np.asarray(d[:m], dtype="float64")
            for effort in EFFORTS_M:
                best = best_effort_seconds(tt, dd, effort)
                if best is not None:
                    out_path.append(path)
                    out_effort.append(effort)
                    out_best.append(best)
        yield pd.DataFrame({"file_path": out_path, "effort_m": np.asarray(out_effort, dtype="int32"),
                            "best_s": np.asarray(out_best, dtype="int64")})


def best_effort_seconds(t, d, effort: float):
    """Least t[j] - t[i] over i < j with d[j] - d[i] >= effort, or None.

    Monotone distance (the normal case) is solved with one binary search per
    sample over a prefix maximum of time; otherwise a Fenwick tree over the
    distance ranks answers "latest time among earlier samples with distance
    at most d[j] - effort" in O(log n) per sample.
    """
    import numpy as np

    ok = ~(np.isnan(t) | np.isnan(d))
    n = len(t)
    if ok.all() and np.all(np.diff(d) >= 0):
        pref = np.maximum.accumulate(t)
        k = np.searchsorted(d, d - effort, side="right") - 1
        k = np.minimum(k, np.arange(n) - 1)
        valid = k >= 0
        if not valid.any():
            return None
        return int(np.min(t[valid] - pref[k[valid]]))
    order = np.unique(d[ok])
    tree = np.full(len(order) + 1, -np.inf)
    best = None
    for j in range(n):
        if ok[j]:
            r = np.searchsorted(order, d[j] - effort, side="right")
            q, i = -np.inf, r
            while i > 0:
                q = max(q, tree[i])
                i -= i & -i
            if q != -np.inf:
                cand = t[j] - q
                best = cand if best is None or cand < best else best
            i = np.searchsorted(order, d[j], side="left") + 1
            while i <= len(order):
                tree[i] = max(tree[i], t[j])
                i += i & -i
    return None if best is None else int(best)


def best_efforts_of(streams: DataFrame) -> DataFrame:
    """Fastest time each series took to cover 400 m, 1 km, 5 km and 10 km."""
    files = (streams.where(F.col("time").isNotNull() & F.col("distance").isNotNull())
             .select("file_path", F.col("time.data").cast("array<double>").alias("t"),
                     F.col("distance.data").alias("d")))
    return files.mapInPandas(_best_efforts_batches, "file_path string, effort_m int, best_s bigint")


def best_efforts(spark: SparkSession, root: str) -> DataFrame:
    return best_efforts_of(_streams(spark, root))


# --- heart rate against the athlete -------------------------------------------------

def series_athletes(streams: DataFrame, activities: DataFrame, athletes: DataFrame | None = None) -> DataFrame:
    """file_path -> athlete_id (and declared max heart rate) through the id in the file name."""
    owners = current_versions(activities, ["athlete_id"]).select(F.col("id").alias("_id"), "athlete_id")
    out = (streams.withColumn("_id", series_id("file_path"))
           .join(owners, "_id", "left").drop("_id"))
    if athletes is not None:
        out = out.join(athletes.select("athlete_id", F.col("max_heartrate").alias("_declared_max")),
                       "athlete_id", "left")
    return out


def _with_max_hr(streams: DataFrame, activities: DataFrame, athletes: DataFrame) -> DataFrame:
    return (series_athletes(streams.where(F.col("time").isNotNull() & F.col("heartrate").isNotNull())
                            .select("file_path", "time", "heartrate"), activities, athletes)
            .withColumn("max_hr", F.coalesce("_declared_max", F.lit(DEFAULT_MAX_HR)).cast("bigint")))


def hr_zone_time_of(streams: DataFrame, activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """Seconds in five heart-rate zones (fractions of the athlete's maximum) per series."""
    t, h = "time.data", "heartrate.data"
    r = f"(get({h}, k) / max_hr)"
    zone = "CASE " + " ".join(f"WHEN {r} < {b} THEN {i}" for i, b in enumerate(ZONE_BOUNDS)) + " ELSE 4 END"
    acc0 = "array(0L, 0L, 0L, 0L, 0L)"
    step = (f"(a, k) -> IF(get({h}, k) > 0 AND get({t}, k) - get({t}, k - 1) > 0, "
            f"transform(a, (z, i) -> z + IF(i = ({zone}), get({t}, k) - get({t}, k - 1), 0L)), a)")
    zones = f"aggregate({positions(1, f'least(size({t}), size({h})) - 1')}, {acc0}, {step})"
    base = _with_max_hr(streams, activities, athletes)
    z = base.select("file_path", "max_hr", expr(zones).alias("z"))
    return z.select("file_path", "max_hr", *[F.col("z")[i].alias(f"z{i + 1}_s") for i in range(5)])


def hr_zone_time(spark: SparkSession, root: str) -> DataFrame:
    return hr_zone_time_of(_streams(spark, root), read_table(spark, root, "activities"),
                           read_table(spark, root, "athletes"))


def trimp_per_activity_of(streams: DataFrame, activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """Training impulse per series by the exponential heart-rate-reserve formula."""
    t, h = "time.data", "heartrate.data"
    r = f"least(greatest(try_divide(get({h}, k) - {REST_HR}, max_hr - {REST_HR}), 0D), 1D)"
    dt = f"greatest((get({t}, k) - get({t}, k - 1)) / 60.0D, 0D)"
    trimp = (f"aggregate({positions(1, f'least(size({t}), size({h})) - 1')}, 0D, "
             f"(acc, k) -> acc + IF(get({h}, k) > 0, coalesce({dt} * {r} * 0.64D * exp(1.92D * {r}), 0D), 0D))")
    base = _with_max_hr(streams, activities, athletes)
    return base.select("file_path", "max_hr", expr(trimp).alias("trimp"))


def trimp_per_activity(spark: SparkSession, root: str) -> DataFrame:
    return trimp_per_activity_of(_streams(spark, root), read_table(spark, root, "activities"),
                                 read_table(spark, root, "athletes"))


def max_hr_percentile_approx_of(streams: DataFrame, activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th-percentile heart rate of each athlete over all their samples."""
    owned = series_athletes(streams.where(F.col("heartrate").isNotNull()).select("file_path", "heartrate"),
                            activities).where(F.col("athlete_id").isNotNull())
    readings = owned.select("athlete_id", F.explode("heartrate.data").alias("hr")).where(F.col("hr") > 0)
    return readings.groupBy("athlete_id").agg(F.count("*").alias("n_readings"),
                                             F.percentile_approx("hr", 0.95, accuracy).cast("bigint").alias("p95"))


def max_hr_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    return max_hr_percentile_approx_of(_streams(spark, root), read_table(spark, root, "activities"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

FILENAME_KEY_SQL = r"""
SELECT file_path, regexp_extract(file_path, '([0-9]+)_streams\.json$', 1) AS id_text,
       CASE WHEN id_text <> '' THEN try_cast(id_text AS BIGINT) END AS id
FROM activity_streams
"""

HR_DROPOUT_REPORT_SQL = """
SELECT file_path, CAST(len(heartrate.data) AS BIGINT) AS n,
       CAST(len(list_filter(heartrate.data, lambda x: x = 0)) AS BIGINT) AS n_zero, n_zero / n AS zero_share,
       CAST(coalesce(list_max(list_transform(string_split_regex(
            array_to_string(list_transform(heartrate.data, lambda x: CASE WHEN x = 0 THEN 'z' ELSE 'n' END), ''), 'n+'),
            lambda s: length(s))), 0) AS BIGINT) AS longest_zero_run
FROM activity_streams WHERE heartrate IS NOT NULL AND len(heartrate.data) > 0
"""

STREAM_GAP_REPORT_SQL = """
SELECT file_path, CAST(k AS BIGINT) AS pos, t[k + 1] - t[k] AS gap_s
FROM (SELECT file_path, "time".data AS t FROM activity_streams WHERE "time" IS NOT NULL) s,
     LATERAL (SELECT unnest(range(1, len(s.t))) AS k) r
WHERE t[k + 1] - t[k] > 60
"""

MOVING_TIME_FROM_STREAM_SQL = """
SELECT file_path, t[len(t)] - t[1] AS elapsed_s,
       CAST(coalesce(list_sum(list_transform(range(1, least(len(t), len(m))),
            lambda k: CASE WHEN m[k + 1] THEN coalesce(t[k + 1] - t[k], 0) ELSE 0 END)), 0) AS BIGINT) AS moving_s,
       elapsed_s - moving_s AS stopped_s
FROM (SELECT file_path, "time".data AS t, moving.data AS m FROM activity_streams
      WHERE "time" IS NOT NULL AND moving IS NOT NULL AND len("time".data) > 0)
"""

ELEVATION_FROM_STREAM_SQL = """
SELECT file_path,
       coalesce(list_sum(list_transform(range(1, len(a)), lambda k: greatest(a[k + 1] - a[k], 0))), 0) AS gain_m,
       coalesce(list_sum(list_transform(range(1, len(a)), lambda k: greatest(a[k] - a[k + 1], 0))), 0) AS loss_m,
       list_min(a) AS min_alt, list_max(a) AS max_alt
FROM (SELECT file_path, list_filter(altitude.data, lambda x: x IS NOT NULL) AS a FROM activity_streams
      WHERE altitude IS NOT NULL)
WHERE len(a) > 0
"""

ACTIVITY_BOUNDING_BOX_SQL = """
SELECT file_path, list_min(list_transform(p, lambda x: x[1])) AS min_lat, list_max(list_transform(p, lambda x: x[1])) AS max_lat,
       list_min(list_transform(p, lambda x: x[2])) AS min_lng, list_max(list_transform(p, lambda x: x[2])) AS max_lng,
       p[1][1] AS start_lat, p[1][2] AS start_lng, p[len(p)][1] AS end_lat, p[len(p)][2] AS end_lng
FROM (SELECT file_path, list_filter(latlng.data, lambda x: x IS NOT NULL AND len(x) = 2 AND x[1] IS NOT NULL
                                                   AND x[2] IS NOT NULL) AS p
      FROM activity_streams WHERE latlng IS NOT NULL)
WHERE len(p) > 0
"""

STREAM_CHANNEL_LENGTHS_SQL = """
SELECT file_path, n_time,
       list_sort(list_filter([
         CASE WHEN altitude IS NOT NULL AND len(altitude.data) IS DISTINCT FROM n_time THEN 'altitude' END,
         CASE WHEN cadence IS NOT NULL AND len(cadence.data) IS DISTINCT FROM n_time THEN 'cadence' END,
         CASE WHEN distance IS NOT NULL AND len(distance.data) IS DISTINCT FROM n_time THEN 'distance' END,
         CASE WHEN grade_smooth IS NOT NULL AND len(grade_smooth.data) IS DISTINCT FROM n_time THEN 'grade_smooth' END,
         CASE WHEN heartrate IS NOT NULL AND len(heartrate.data) IS DISTINCT FROM n_time THEN 'heartrate' END,
         CASE WHEN latlng IS NOT NULL AND len(latlng.data) IS DISTINCT FROM n_time THEN 'latlng' END,
         CASE WHEN moving IS NOT NULL AND len(moving.data) IS DISTINCT FROM n_time THEN 'moving' END,
         CASE WHEN velocity_smooth IS NOT NULL AND len(velocity_smooth.data) IS DISTINCT FROM n_time
              THEN 'velocity_smooth' END], lambda x: x IS NOT NULL)) AS mismatched,
       n_time IS NOT NULL AND len(mismatched) = 0 AS valid
FROM (SELECT *, CAST(CASE WHEN "time" IS NOT NULL THEN len("time".data) END AS BIGINT) AS n_time FROM activity_streams)
"""

GPS_SPIKE_SAMPLES_SQL = """
SELECT file_path, CAST(k AS BIGINT) AS pos, jump_m, dt FROM (
  SELECT file_path, k, t[k + 1] - t[k] AS dt,
         2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(p[k + 1][1] - p[k][1]) / 2), 2)
           + cos(radians(p[k][1])) * cos(radians(p[k + 1][1])) * pow(sin(radians(p[k + 1][2] - p[k][2]) / 2), 2))))
           AS jump_m
  FROM (SELECT file_path, latlng.data AS p, "time".data AS t FROM activity_streams
        WHERE latlng IS NOT NULL AND "time" IS NOT NULL) s,
       LATERAL (SELECT unnest(range(1, least(len(s.p), len(s.t)))) AS k) r
  WHERE p[k] IS NOT NULL AND len(p[k]) = 2 AND p[k][1] IS NOT NULL AND p[k][2] IS NOT NULL
    AND p[k + 1] IS NOT NULL AND len(p[k + 1]) = 2 AND p[k + 1][1] IS NOT NULL AND p[k + 1][2] IS NOT NULL)
WHERE jump_m > 500 AND (dt <= 0 OR jump_m / dt > 60)
"""

CHANNEL_PROJECTION_SQL = """
SELECT file_path, "time".data AS "time", distance.data AS distance, latlng.data AS latlng, altitude.data AS altitude,
       heartrate.data AS heartrate, cadence.data AS cadence, moving.data AS moving,
       velocity_smooth.data AS velocity_smooth, grade_smooth.data AS grade_smooth
FROM activity_streams
"""

GPS_TRACK_LENGTH_SQL = """
WITH p AS (SELECT file_path, list_filter(latlng.data, lambda x: x IS NOT NULL AND len(x) = 2 AND x[1] IS NOT NULL
                                                             AND x[2] IS NOT NULL) AS p,
                  CASE WHEN distance IS NOT NULL AND len(distance.data) > 0 THEN distance.data[len(distance.data)] END
                    AS reported_m
           FROM activity_streams WHERE latlng IS NOT NULL)
SELECT file_path,
       coalesce(list_sum(list_transform(range(1, len(p)), lambda k: 2 * 6371008.8 * asin(least(1.0, sqrt(
         pow(sin(radians(p[k + 1][1] - p[k][1]) / 2), 2)
         + cos(radians(p[k][1])) * cos(radians(p[k + 1][1])) * pow(sin(radians(p[k + 1][2] - p[k][2]) / 2), 2)))))), 0)
         AS length_m,
       reported_m, CASE WHEN reported_m <> 0 THEN length_m / reported_m END AS ratio
FROM p WHERE len(p) > 0
"""

HEATMAP_TILES_SQL = """
WITH pts AS (
  SELECT file_path, x[1] AS lat, x[2] AS lng
  FROM (SELECT file_path, unnest(latlng.data) AS x FROM activity_streams WHERE latlng IS NOT NULL)
  WHERE x IS NOT NULL AND len(x) = 2 AND x[1] IS NOT NULL AND x[2] IS NOT NULL
    AND abs(x[1]) <= 85.0511 AND abs(x[2]) <= 180),
t AS (SELECT file_path,
             CAST(greatest(0, least(4095, floor((lng + 180) / 360 * 4096))) AS INTEGER) AS tile_x,
             CAST(greatest(0, least(4095, floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 4096)))
                  AS INTEGER) AS tile_y
      FROM pts)
SELECT tile_x, tile_y, count(*) AS n_points, count(DISTINCT file_path) AS n_files FROM t GROUP BY ALL
"""

SERIES_MINUTE_STREAM_SQL = """
SELECT file_path, CAST(floor(t[k] / 60) AS BIGINT) AS minute, count(*) AS n_samples,
       avg(CASE WHEN h[k] > 0 THEN h[k] END) AS avg_hr, max(v[k]) AS max_velocity
FROM (SELECT file_path, "time".data AS t, heartrate.data AS h, velocity_smooth.data AS v
      FROM activity_streams WHERE "time" IS NOT NULL) s,
     LATERAL (SELECT unnest(range(1, len(s.t) + 1)) AS k) r
GROUP BY ALL
"""

TRIMP_PER_ACTIVITY_SQL = """
WITH cv AS (SELECT * FROM activities WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
s AS (SELECT file_path, "time".data AS t, heartrate.data AS h,
             TRY_CAST(NULLIF(regexp_extract(file_path, '([0-9]+)_streams\\.json$', 1), '') AS BIGINT) AS id
      FROM activity_streams WHERE "time" IS NOT NULL AND heartrate IS NOT NULL),
m AS (SELECT s.*, CAST(coalesce(a.max_heartrate, 190) AS BIGINT) AS max_hr
      FROM s LEFT JOIN cv ON cv.id = s.id LEFT JOIN athletes a ON a.athlete_id = cv.athlete_id)
SELECT file_path, max_hr,
       coalesce(list_sum(list_transform(range(1, least(len(t), len(h))), lambda k:
         CASE WHEN h[k + 1] > 0 THEN coalesce(greatest((t[k + 1] - t[k]) / 60.0, 0)
              * least(greatest((h[k + 1] - 60) / (max_hr - 60), 0), 1) * 0.64
              * exp(1.92 * least(greatest((h[k + 1] - 60) / (max_hr - 60), 0), 1)), 0) ELSE 0 END)), 0) AS trimp
FROM m
"""

HR_ZONE_TIME_SQL = """
WITH cv AS (SELECT * FROM activities WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
s AS (SELECT file_path, "time".data AS t, heartrate.data AS h,
             TRY_CAST(NULLIF(regexp_extract(file_path, '([0-9]+)_streams\\.json$', 1), '') AS BIGINT) AS id
      FROM activity_streams WHERE "time" IS NOT NULL AND heartrate IS NOT NULL),
m AS (SELECT s.*, CAST(coalesce(a.max_heartrate, 190) AS BIGINT) AS max_hr
      FROM s LEFT JOIN cv ON cv.id = s.id LEFT JOIN athletes a ON a.athlete_id = cv.athlete_id),
steps AS (SELECT file_path, max_hr, k, t[k + 1] - t[k] AS dt, h[k + 1] / max_hr AS r
          FROM m, LATERAL (SELECT unnest(range(1, least(len(m.t), len(m.h)))) AS k) x
          WHERE h[k + 1] > 0 AND t[k + 1] - t[k] > 0)
SELECT m.file_path, m.max_hr,
       CAST(coalesce(sum(dt) FILTER (WHERE r < 0.6), 0) AS BIGINT) AS z1_s,
       CAST(coalesce(sum(dt) FILTER (WHERE r >= 0.6 AND r < 0.7), 0) AS BIGINT) AS z2_s,
       CAST(coalesce(sum(dt) FILTER (WHERE r >= 0.7 AND r < 0.8), 0) AS BIGINT) AS z3_s,
       CAST(coalesce(sum(dt) FILTER (WHERE r >= 0.8 AND r < 0.9), 0) AS BIGINT) AS z4_s,
       CAST(coalesce(sum(dt) FILTER (WHERE r >= 0.9), 0) AS BIGINT) AS z5_s
FROM m LEFT JOIN steps USING (file_path, max_hr) GROUP BY m.file_path, m.max_hr
"""

AEROBIC_DECOUPLING_SQL = """
WITH s AS (SELECT file_path, "time".data AS t, velocity_smooth.data AS v, heartrate.data AS h,
                  least(len("time".data), len(velocity_smooth.data), len(heartrate.data)) AS m
           FROM activity_streams WHERE "time" IS NOT NULL AND velocity_smooth IS NOT NULL AND heartrate IS NOT NULL),
k AS (SELECT file_path, (t[1] + t[m]) / 2.0 AS mid, t[i] AS tk, v[i] AS vk, h[i] AS hk
      FROM s, LATERAL (SELECT unnest(range(1, s.m + 1)) AS i) x WHERE h[i] > 0),
halves AS (SELECT file_path, coalesce(tk < mid, false) AS first_half, avg(vk) AS mv, avg(hk) AS mh FROM k GROUP BY ALL),
e AS (SELECT file_path, max(mv / mh) FILTER (WHERE first_half) AS ef1, max(mv / mh) FILTER (WHERE NOT first_half) AS ef2,
             count(*) FILTER (WHERE first_half) AS n1, count(*) FILTER (WHERE NOT first_half) AS n2
      FROM halves GROUP BY file_path)
SELECT file_path, ef1, ef2, (ef1 - ef2) / ef1 * 100 AS decoupling_pct FROM e WHERE n1 > 0 AND n2 > 0 AND ef1 > 0
"""

STREAM_SAMPLES_SQL = """
SELECT file_path, CAST(i - 1 AS BIGINT) AS pos,
       TRY_CAST(NULLIF(regexp_extract(file_path, '([0-9]+)_streams\\.json$', 1), '') AS BIGINT) AS activity_id,
       "time".data[i] AS "time", distance.data[i] AS distance, latlng.data[i][1] AS lat, latlng.data[i][2] AS lng,
       altitude.data[i] AS altitude, heartrate.data[i] AS heartrate, cadence.data[i] AS cadence, moving.data[i] AS moving,
       velocity_smooth.data[i] AS velocity_smooth, grade_smooth.data[i] AS grade_smooth
FROM activity_streams s, LATERAL (SELECT unnest(range(1, len(s."time".data) + 1)) AS i) x
WHERE s."time" IS NOT NULL
"""

KM_SPLITS_SQL = """
WITH s AS (SELECT file_path, "time".data AS t, distance.data AS d, least(len("time".data), len(distance.data)) AS m
           FROM activity_streams WHERE "time" IS NOT NULL AND distance IS NOT NULL),
firsts AS (SELECT file_path, n, min(i) AS i FROM (
             SELECT file_path, i, unnest(range(1, CAST(floor(d[i] / 1000) AS BIGINT) + 1)) AS n
             FROM s, LATERAL (SELECT unnest(range(1, s.m + 1)) AS i) x WHERE d[i] >= 1000)
           GROUP BY ALL),
tn AS (SELECT f.file_path, f.n, s.t[f.i] AS t_n, s.t[1] AS t0 FROM firsts f JOIN s USING (file_path))
SELECT file_path, CAST(n AS INTEGER) AS split,
       t_n - coalesce(lag(t_n) OVER (PARTITION BY file_path ORDER BY n), t0) AS split_s
FROM tn
"""

