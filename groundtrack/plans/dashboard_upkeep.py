"""Dashboard figures kept right through ingest and retention.

The dashboard is refreshed at regular full hours, each time over the positions
of the 24 hours before. Sums, counts, extremes and latitude counts are kept per
object and hour of the positions' own time: every ingest adds its part once,
retention leaves out whole hours, and a refresh only puts parts together. What
each refresh showed is kept. Refreshes missed during a pause are made up for in
one go, with the figures that they would have shown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.functions.rounding import round_half_away
from groundtrack.functions.timefmt import display_text
from groundtrack.operators import positions as pos
from groundtrack.session import create_file, fresh_dir, make_dirs, path_exists, read_bytes, use_utc
from groundtrack.sources import position_table, tables
from groundtrack.streaming.ingest import ingest_writer

HOUR = dt.timedelta(hours=1)
#: How the position table remembers the last refresh.
REFRESHES = "dashboard"
_KEYS = ["name", "norad_id", "lat_bin"]
_FIGURES = "sum_altitude double, altitudes long, min_altitude double, max_altitude double, positions long, last_seen timestamp"
_PART = f"due long, hour long, name string, norad_id int, lat_bin int, {_FIGURES}, batch long"
_SHOWN = f"refresh long, name string, norad_id int, lat_bin int, {_FIGURES}"


def _number(time: str | Column, every: dt.timedelta) -> Column:
    """Number of the first refresh at or after a time, or of the hour that ends then."""
    return F.ceil(F.unix_micros(time) / (every // dt.timedelta(microseconds=1)))


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("sum_altitude").alias("sum_altitude"), F.sum("altitudes").alias("altitudes"), F.min("min_altitude").alias("min_altitude"),
        F.max("max_altitude").alias("max_altitude"), F.sum("positions").alias("positions"), F.max("last_seen").alias("last_seen"))


def add_parts(positions: DataFrame, path: str, batch: int, every: dt.timedelta) -> None:
    """Keep the figures of one ingested batch, by the refresh that first shows them; a repeated batch replaces its own."""
    rows = positions.select(_number("published_at", every).alias("due"), _number("timestamp", HOUR).alias("hour"), "name", "norad_id",
                            pos.latitude_bin(F.col("latitude")).alias("lat_bin"), "altitude_km", "timestamp")
    parts = rows.groupBy("due", "hour", *_KEYS).agg(
        F.sum("altitude_km").alias("sum_altitude"), F.count("altitude_km").alias("altitudes"), F.min("altitude_km").alias("min_altitude"),
        F.max("altitude_km").alias("max_altitude"), F.count("*").alias("positions"), F.max("timestamp").alias("last_seen"))
    parts.write.mode("overwrite").parquet(f"{path}/parts/batch={batch}")


def refresh(spark: SparkSession, path: str, first: int, last: int, every: dt.timedelta) -> None:
    """Keep what the refreshes numbered ``first`` to ``last`` show.

    A part shows from the refresh it is due for until its hour is 24 hours old.
    """
    parts = spark.read.schema(_PART).parquet(f"{path}/parts").where(F.col("hour") > F.lit((first * every - pos.RETENTION) // HOUR))
    # The last refresh whose limit lies before the end of the part's hour.
    until = F.ceil((F.col("hour") * HOUR.total_seconds() + pos.RETENTION.total_seconds()) / every.total_seconds()) - 1
    start, end = F.greatest("due", F.lit(first)), F.least(until, F.lit(last))
    shown = parts.withColumn("refresh", F.explode(F.when(start <= end, F.sequence(start, end))))
    _merged(shown, "refresh", *_KEYS).write.mode("overwrite").parquet(f"{path}/shown/from={first}")


def catch_up(spark: SparkSession, messages: DataFrame, work_dir: str, until: dt.datetime, every: dt.timedelta = 2 * HOUR) -> None:
    """Bring position table and dashboard in ``work_dir`` up to the last refresh at or before ``until``.

    Refreshes are due at the multiples of ``every``, some full hours, from the
    first message on. Messages published since the last one are ingested, the refreshes
    since then are computed, and positions that the last one no longer shows
    leave the table. A run that stopped goes on where it was.
    """
    if every % HOUR or not every:
        raise ValueError("refreshes are due at full hours")
    use_utc(spark)
    epoch = dt.datetime.fromtimestamp(0, dt.timezone.utc)
    table, board, last = f"{work_dir}/positions", f"{work_dir}/dashboard", (until - epoch) // every
    position_table.ensure(spark, table)
    due = _number("published_at", every)
    earliest = messages.agg(F.min(due)).first()[0]
    if earliest is None or earliest > last:
        return
    while True:
        done = position_table.read_version(spark, table).batches.get(REFRESHES, earliest - 1)
        # Written down first, so that a run that stopped is repeated with the same messages.
        plan = f"{work_dir}/plans/{done:012d}"
        if not path_exists(spark, plan):
            if done >= last:
                return
            make_dirs(spark, f"{work_dir}/plans")
            create_file(spark, plan, str(last).encode())
        end = int(read_bytes(spark, plan))
        ingest = ingest_writer(table, f"{work_dir}/rejects", lambda rows, _, batch: add_parts(rows, board, batch, every), "dashboard-messages")
        ingest(messages.where((due > done) & (due <= end)), end)
        refresh(spark, board, done + 1, end, every)
        position_table.retain(spark, table, end * every + epoch - pos.RETENTION, (REFRESHES, end))
        position_table.free_storage(spark, table)


def read_shown(spark: SparkSession, work_dir: str, every: dt.timedelta = 2 * HOUR) -> DataFrame:
    """What all refreshes showed, per object and latitude bin, by ``refreshed_at``."""
    shown = spark.read.schema(_SHOWN).parquet(f"{work_dir}/dashboard/shown").drop("from")
    return shown.withColumn("refreshed_at", F.timestamp_seconds(F.col("refresh") * int(every.total_seconds()))).drop("refresh")


def object_stats(shown: DataFrame) -> DataFrame:
    """Altitude statistics, row count and last sighting per refresh and object."""
    return _merged(shown, "refreshed_at", "name", "norad_id").select(
        "refreshed_at", "name", "norad_id", F.try_divide("sum_altitude", "altitudes").alias("avg_altitude_km"), F.col("min_altitude").alias("min_altitude_km"),
        F.col("max_altitude").alias("max_altitude_km"), F.col("positions").alias("total_records"), "last_seen")


def headline_figures(shown: DataFrame) -> DataFrame:
    """Tracked objects, positions, mean altitude and newest time per refresh."""
    by_name = _merged(shown, "refreshed_at", "name")
    return by_name.groupBy("refreshed_at").agg(
        F.count("name").alias("total_sats"), F.sum("positions").alias("total_pos"),
        round_half_away(F.try_divide(F.sum("sum_altitude"), F.sum("altitudes")), 1).alias("avg_alt"), F.max("last_seen").alias("last_update"),
    ).withColumn("last_update_text", display_text(F.col("last_update")))


def latitude_counts(shown: DataFrame) -> DataFrame:
    """Positions per refresh, name and latitude bin."""
    return shown.where("lat_bin is not null").groupBy("refreshed_at", "name", "lat_bin").agg(F.sum("positions").alias("positions"))


def dashboard_upkeep_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring a dashboard up to date with all stored messages and return the statistics per object that every refresh showed.

    Refreshes are due every two hours, the last one at or after the newest message.
    """
    use_utc(spark)
    work_dir, messages = work_dir or fresh_dir(spark, "dashboard-upkeep"), tables.read_messages(spark, tables_dir)
    newest = messages.agg(F.max(_number("published_at", 2 * HOUR))).first()[0]
    if newest is None:
        return object_stats(spark.createDataFrame([], _SHOWN.replace("refresh long", "refreshed_at timestamp")))
    catch_up(spark, messages, work_dir, dt.datetime.fromtimestamp(newest * 7200, dt.timezone.utc))
    return object_stats(read_shown(spark, work_dir))
