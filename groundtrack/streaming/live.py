"""Live dashboard views kept current as positions arrive.

Each view is a streaming aggregate whose state (sums, non-null counts,
minima, maxima, row counts, newest times) lives in Spark's state store, keyed
by object. State grows with the number of objects, not positions, and is
combined map-side before every shuffle, so a hot object costs one partial
row per task. No watermark is used: late and repeated rows count like any
other. Means and rounding are derived from the state when a snapshot is
read, never from averages of batch averages.

Snapshots are committed per micro-batch (see ``snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from groundtrack import schemas
from groundtrack.functions.rounding import round_half_away
from groundtrack.functions.timefmt import display_text
from groundtrack.operators import positions as pos
from groundtrack.sources.tables import stream_parquet
from groundtrack.streaming import snapshots


def position_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Positions stored as Parquet at ``path``, read as a stream with the
    declared schema."""
    return stream_parquet(spark, path, schemas.POSITION, max_files_per_trigger)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_snapshots(state: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                    interval: str = "10 seconds", name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, committing its full result
    as a snapshot after every micro-batch."""
    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(snapshots.snapshot_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


# Per-object statistics ------------------------------------------------------

STATS_STATE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("norad_id", T.IntegerType()),
    T.StructField("sum_alt", T.DoubleType()),
    T.StructField("n_alt", T.LongType()),
    T.StructField("min_altitude_km", T.DoubleType()),
    T.StructField("max_altitude_km", T.DoubleType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
])


def stats_state(positions: DataFrame) -> DataFrame:
    return positions.groupBy("name", "norad_id").agg(
        F.sum("altitude_km").alias("sum_alt"),
        F.count("altitude_km").alias("n_alt"),
        F.min("altitude_km").alias("min_altitude_km"),
        F.max("altitude_km").alias("max_altitude_km"),
        F.count(F.lit(1)).alias("total_records"),
        F.max("timestamp").alias("last_seen"),
    )


def stats_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "name",
        "norad_id",
        F.try_divide(F.col("sum_alt"), F.col("n_alt")).alias("avg_altitude_km"),
        "min_altitude_km",
        "max_altitude_km",
        "total_records",
        "last_seen",
    )


# Per-name report --------------------------------------------------------------

REPORT_STATE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("sum_alt", T.DoubleType()),
    T.StructField("n_alt", T.LongType()),
    T.StructField("min_alt", T.DoubleType()),
    T.StructField("max_alt", T.DoubleType()),
    T.StructField("sum_lat", T.DoubleType()),
    T.StructField("n_lat", T.LongType()),
    T.StructField("total_records", T.LongType()),
])


def report_state(positions: DataFrame) -> DataFrame:
    return positions.groupBy("name").agg(
        F.sum("altitude_km").alias("sum_alt"),
        F.count("altitude_km").alias("n_alt"),
        F.min("altitude_km").alias("min_alt"),
        F.max("altitude_km").alias("max_alt"),
        F.sum("latitude").alias("sum_lat"),
        F.count("latitude").alias("n_lat"),
        F.count(F.lit(1)).alias("total_records"),
    )


def report_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "name",
        round_half_away(F.try_divide(F.col("sum_alt"), F.col("n_alt")), 1).alias("avg_altitude_km"),
        round_half_away(F.col("min_alt"), 1).alias("min_altitude_km"),
        round_half_away(F.col("max_alt"), 1).alias("max_altitude_km"),
        round_half_away(F.try_divide(F.col("sum_lat"), F.col("n_lat")), 1).alias("avg_latitude"),
        "total_records",
    )


# Headline figures --------------------------------------------------------------

KPI_STATE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("sum_alt", T.DoubleType()),
    T.StructField("n_alt", T.LongType()),
    T.StructField("last_update", T.TimestampType()),
])


def kpi_state(positions: DataFrame) -> DataFrame:
    """Keyed by exact name, so the distinct-name count is the number of
    non-null keys."""
    return positions.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("altitude_km").alias("sum_alt"),
        F.count("altitude_km").alias("n_alt"),
        F.max("timestamp").alias("last_update"),
    )


def kpis_from_state(state: DataFrame) -> DataFrame:
    kpis = state.agg(
        F.count("name").alias("total_sats"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_pos"),
        round_half_away(F.try_divide(F.sum("sum_alt"), F.sum("n_alt")), 1).alias("avg_alt"),
        F.max("last_update").alias("last_update"),
    )
    return kpis.withColumn("last_update_text", display_text(F.col("last_update")))


# Latitude histogram --------------------------------------------------------------

HISTOGRAM_STATE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lat_bin", T.IntegerType()),
    T.StructField("positions", T.LongType()),
])


def histogram_state(positions: DataFrame, bins: int = pos.LATITUDE_BINS) -> DataFrame:
    binned = positions.select("name", pos.latitude_bin(F.col("latitude"), bins).alias("lat_bin"))
    return binned.where(F.col("lat_bin").isNotNull()).groupBy("name", "lat_bin").agg(F.count(F.lit(1)).alias("positions"))


def histogram_from_state(state: DataFrame, bins: int = pos.LATITUDE_BINS) -> DataFrame:
    width = 180.0 / bins
    return state.select(
        "name",
        "lat_bin",
        (F.lit(-90.0) + F.lit(width) * (F.col("lat_bin") - 1)).alias("bin_low"),
        (F.lit(-90.0) + F.lit(width) * F.col("lat_bin")).alias("bin_high"),
        "positions",
    )


# Approximate distinct names ------------------------------------------------------

APPROX_STATE = T.StructType([T.StructField("total_sats_approx", T.LongType())])

APPROX_RELATIVE_ERROR = 0.01


def approx_state(positions: DataFrame) -> DataFrame:
    """A mergeable HyperLogLog++ sketch of names: repeats never change it and
    the batch split does not matter."""
    return positions.agg(F.approx_count_distinct("name", APPROX_RELATIVE_ERROR).alias("total_sats_approx"))
