"""Operators over the position history (name, norad_id, latitude, longitude,
altitude_km, timestamp).

Every aggregate here groups by object name (or name and id) and relies on
Spark's partial aggregation, so a hot object's rows are combined inside each
task before anything is shuffled. Names are exact text: case, blanks and
Unicode make different objects, and a null name is a group of its own except
where the dashboard ignores it (latest positions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack.functions import trail
from groundtrack.functions.rounding import round_half_away, round_half_even
from groundtrack.functions.timefmt import display_text
from groundtrack.operators.ordering import with_global_rank
from groundtrack.schemas import POSITION_COLUMNS
from groundtrack.session import stored

RETENTION = dt.timedelta(hours=24)
LATITUDE_BINS = 30


def latest_positions(positions: DataFrame, store_newest: bool = True) -> DataFrame:
    """Each named object's rows at its newest timestamp, ties and repeats kept.

    Two phases instead of a ranking window (which would put a hot object's
    whole history into one task): the newest time per name is a partial
    aggregate, then a semi-join on (name, timestamp) keeps the matching rows.
    The per-name side is stored first, so Spark broadcasts it if its size in
    bytes allows; otherwise the join shuffles on (name, timestamp), which
    spreads a hot name over many partitions. With ``store_newest=False``
    adaptive execution picks the join at run time (used per micro-batch, where
    stored tables would pile up).
    """
    named = positions.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    newest = named.groupBy("name").agg(F.max("timestamp").alias("timestamp"))
    if store_newest:
        newest = stored(newest, "newest-times")
    return named.join(newest, ["name", "timestamp"], "left_semi").select(
        "name", "latitude", "longitude", "altitude_km", "timestamp"
    )


def position_stats(positions: DataFrame) -> DataFrame:
    """Unrounded altitude statistics, row count and last sighting per
    (name, norad_id). NaN altitudes count as the greatest value."""
    return positions.groupBy("name", "norad_id").agg(
        F.avg("altitude_km").alias("avg_altitude_km"),
        F.min("altitude_km").alias("min_altitude_km"),
        F.max("altitude_km").alias("max_altitude_km"),
        F.count(F.lit(1)).alias("total_records"),
        F.max("timestamp").alias("last_seen"),
    )


def dashboard_kpis(positions: DataFrame) -> DataFrame:
    """The four headline figures in one scan: distinct non-null names, rows,
    mean altitude over rows (1 decimal, halves away from zero) and the newest
    time, plus that time as display text."""
    kpis = positions.agg(
        F.count_distinct("name").alias("total_sats"),
        F.count(F.lit(1)).alias("total_pos"),
        round_half_away(F.avg("altitude_km"), 1).alias("avg_alt"),
        F.max("timestamp").alias("last_update"),
    )
    return kpis.withColumn("last_update_text", display_text(F.col("last_update")))


def kpi_tracked_objects(positions: DataFrame) -> DataFrame:
    return positions.agg(F.count_distinct("name").alias("total_sats"))


def kpi_position_count(positions: DataFrame) -> DataFrame:
    return positions.agg(F.count(F.lit(1)).alias("total_pos"))


def kpi_mean_altitude(positions: DataFrame) -> DataFrame:
    return positions.agg(round_half_away(F.avg("altitude_km"), 1).alias("avg_alt"))


def kpi_last_update(positions: DataFrame) -> DataFrame:
    return positions.agg(F.max("timestamp").alias("last_update"))


def object_report(positions: DataFrame) -> DataFrame:
    """Per name (ids merged): mean, min and max altitude and mean latitude,
    each to 1 decimal with halves away from zero, and the row count."""
    return positions.groupBy("name").agg(
        round_half_away(F.avg("altitude_km"), 1).alias("avg_altitude_km"),
        round_half_away(F.min("altitude_km"), 1).alias("min_altitude_km"),
        round_half_away(F.max("altitude_km"), 1).alias("max_altitude_km"),
        round_half_away(F.avg("latitude"), 1).alias("avg_latitude"),
        F.count(F.lit(1)).alias("total_records"),
    )


def rank_object_report(report: DataFrame) -> DataFrame:
    """Order the report by its rounded mean altitude, highest first (NaN
    first, null last), ties by name (null last), numbering rows 1..n."""
    order = [F.col("avg_altitude_km").desc_nulls_last(), F.col("name").asc_nulls_last()]
    ranked = with_global_rank(report, order, "report_rank")
    return ranked.select(
        "report_rank",
        "name",
        "avg_altitude_km",
        "min_altitude_km",
        "max_altitude_km",
        "avg_latitude",
        "total_records",
    )


def latitude_bin(latitude: Column, bins: int = LATITUDE_BINS) -> Column:
    """1-based, left-closed equal-width bin over [-90, 90]; +90 joins the top
    bin. Null for null, NaN or out-of-range latitudes."""
    width = 180.0 / bins
    usable = latitude.isNotNull() & ~F.isnan(latitude) & (latitude >= -90.0) & (latitude <= 90.0)
    raw = F.floor((latitude + F.lit(90.0)) / F.lit(width)).cast("int") + F.lit(1)
    return F.when(usable, F.least(raw, F.lit(bins)))


def latitude_histogram(positions: DataFrame, bins: int = LATITUDE_BINS) -> DataFrame:
    """Row counts per (name, latitude bin), empty bins omitted."""
    width = 180.0 / bins
    binned = positions.select("name", latitude_bin(F.col("latitude"), bins).alias("lat_bin")).where(
        F.col("lat_bin").isNotNull()
    )
    counts = binned.groupBy("name", "lat_bin").agg(F.count(F.lit(1)).alias("positions"))
    return counts.select(
        "name",
        "lat_bin",
        (F.lit(-90.0) + F.lit(width) * (F.col("lat_bin") - 1)).alias("bin_low"),
        (F.lit(-90.0) + F.lit(width) * F.col("lat_bin")).alias("bin_high"),
        "positions",
    )


def latitude_series(positions: DataFrame) -> DataFrame:
    """Full latitude history in ascending time (null times last), then name
    (null names last): the data behind the latitude-over-time chart."""
    return positions.select("name", "latitude", "timestamp").orderBy(
        F.col("timestamp").asc_nulls_last(), F.col("name").asc_nulls_last()
    )


def display_trail(positions: DataFrame, keep: tuple[str, ...] = ("name", "timestamp")) -> DataFrame:
    """Expand each row into the 60-point decorative globe curve. A generator,
    so no shuffle: each row expands inside its own task."""
    k = F.explode(F.sequence(F.lit(0), F.lit(trail.TRAIL_POINTS - 1))).alias("k")
    expanded = positions.select(*keep, "latitude", "longitude", k)
    t = trail.trail_parameter(F.col("k"))
    return expanded.select(
        *keep,
        F.col("k").cast("int").alias("k"),
        trail.trail_lon(F.col("longitude"), t).alias("trail_lon"),
        trail.trail_lat(F.col("latitude"), t).alias("trail_lat"),
    )


def latest_position_trails(positions: DataFrame) -> DataFrame:
    """The globe panel: each object's latest rows expanded into trails."""
    latest = latest_positions(positions)
    return display_trail(latest, keep=("name", "timestamp", "altitude_km"))


def retention_cutoff(as_of: dt.datetime) -> dt.datetime:
    return as_of - RETENTION


def retention_filter(positions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows strictly newer than as_of - 24 h, future rows included. A plain
    comparison with a literal, so it reaches the Parquet scan as a pushed
    filter."""
    return positions.where(F.col("timestamp") > F.lit(retention_cutoff(as_of)))


def retention_report(positions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How many rows the 24-hour rule removes and keeps (null times are
    removed)."""
    kept = F.coalesce(F.col("timestamp") > F.lit(retention_cutoff(as_of)), F.lit(False))
    counts = positions.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(kept).alias("remaining"))
    return counts.select((F.col("_rows") - F.col("remaining")).alias("removed"), "remaining")


def position_record(positions: DataFrame) -> DataFrame:
    """The six-field record: angles to 4 decimals and altitude to 2, ties to
    even; other fields unchanged."""
    return positions.select(
        "name",
        "norad_id",
        round_half_even(F.col("latitude"), 4).alias("latitude"),
        round_half_even(F.col("longitude"), 4).alias("longitude"),
        round_half_even(F.col("altitude_km"), 2).alias("altitude_km"),
        "timestamp",
    )


def select_positions(df: DataFrame) -> DataFrame:
    return df.select(*POSITION_COLUMNS)


def altitude_trend(positions: DataFrame) -> DataFrame:
    """Daily mean altitude per object (name and id) and its change from the
    object's previous day with data: a watch for objects losing height.

    The per-day aggregate is partial, so a hot object is combined inside each
    task; the window then runs over one row per object and day.
    """
    daily = (
        positions.where(F.col("timestamp").isNotNull())
        .groupBy("name", "norad_id", F.to_date("timestamp").alias("day"))
        .agg(F.avg("altitude_km").alias("mean_altitude_km"), F.count(F.lit(1)).alias("positions"))
    )
    previous = F.lag("mean_altitude_km").over(Window.partitionBy("name", "norad_id").orderBy("day"))
    return daily.select(
        "name", "norad_id", "day", "mean_altitude_km", "positions",
        (F.col("mean_altitude_km") - previous).alias("change_km"),
    )
