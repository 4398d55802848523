"""Dashboard jobs over the position history and the catalog.

Each ``*_job(spark, tables_dir)`` reads the stored tables and returns one
panel's data as a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the test
suite checks the jobs against them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.operators import catalog as cat
from groundtrack.operators import positions as pos
from groundtrack.plans import settings
from groundtrack.session import fresh_dir, use_utc
from groundtrack.sources import tables


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_positions(spark, tables_dir)


LATEST_POSITIONS_SQL = """
SELECT name, latitude, longitude, altitude_km, "timestamp"
FROM sat_positions p
WHERE p.name IS NOT NULL
  AND p."timestamp" = (SELECT max(q."timestamp") FROM sat_positions q WHERE q.name = p.name)
"""


def latest_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.latest_positions(_positions(spark, tables_dir))


POSITION_STATS_SQL = """
SELECT name, norad_id,
       avg(altitude_km) AS avg_altitude_km,
       min(altitude_km) AS min_altitude_km,
       max(altitude_km) AS max_altitude_km,
       count(*) AS total_records,
       max("timestamp") AS last_seen
FROM sat_positions
GROUP BY name, norad_id
"""


def position_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.position_stats(_positions(spark, tables_dir))


KPI_TRACKED_OBJECTS_SQL = "SELECT count(DISTINCT name) AS total_sats FROM sat_positions"
KPI_POSITION_COUNT_SQL = "SELECT count(*) AS total_pos FROM sat_positions"
KPI_MEAN_ALTITUDE_SQL = "SELECT round(avg(altitude_km), 1) AS avg_alt FROM sat_positions"
KPI_LAST_UPDATE_SQL = 'SELECT max("timestamp") AS last_update FROM sat_positions'

DASHBOARD_KPIS_SQL = """
SELECT count(DISTINCT name) AS total_sats,
       count(*) AS total_pos,
       round(avg(altitude_km), 1) AS avg_alt,
       max("timestamp") AS last_update,
       coalesce(strftime(timezone('UTC', max("timestamp")), '%Y-%m-%d %H:%M:%S'), 'N/A') AS last_update_text
FROM sat_positions
"""


def kpi_tracked_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.kpi_tracked_objects(_positions(spark, tables_dir))


def kpi_position_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.kpi_position_count(_positions(spark, tables_dir))


def kpi_mean_altitude_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.kpi_mean_altitude(_positions(spark, tables_dir))


def kpi_last_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.kpi_last_update(_positions(spark, tables_dir))


def dashboard_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.dashboard_kpis(_positions(spark, tables_dir))


OBJECT_REPORT_SQL = """
SELECT name,
       round(avg(altitude_km), 1) AS avg_altitude_km,
       round(min(altitude_km), 1) AS min_altitude_km,
       round(max(altitude_km), 1) AS max_altitude_km,
       round(avg(latitude), 1) AS avg_latitude,
       count(*) AS total_records
FROM sat_positions
GROUP BY name
"""

OBJECT_REPORT_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_altitude_km DESC NULLS LAST, name ASC NULLS LAST) AS INTEGER)
         AS report_rank,
       name, avg_altitude_km, min_altitude_km, max_altitude_km, avg_latitude, total_records
FROM ({OBJECT_REPORT_SQL}) report
"""


def object_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.object_report(_positions(spark, tables_dir))


def object_report_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.rank_object_report(pos.object_report(_positions(spark, tables_dir)))


LATITUDE_HISTOGRAM_SQL = """
SELECT name, lat_bin,
       CAST(-90 + 6 * (lat_bin - 1) AS DOUBLE) AS bin_low,
       CAST(-90 + 6 * lat_bin AS DOUBLE) AS bin_high,
       count(*) AS positions
FROM (
  SELECT name, least(CAST(floor((latitude + 90.0) / 6.0) AS INTEGER) + 1, 30) AS lat_bin
  FROM sat_positions
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND latitude >= -90 AND latitude <= 90
) binned
GROUP BY name, lat_bin
"""


def latitude_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.latitude_histogram(_positions(spark, tables_dir))


LATITUDE_SERIES_SQL = """
SELECT name, latitude, "timestamp" FROM sat_positions
ORDER BY "timestamp" ASC NULLS LAST, name ASC NULLS LAST
"""


def latitude_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.latitude_series(_positions(spark, tables_dir))


DISPLAY_TRAIL_SQL = """
SELECT name, "timestamp", CAST(k AS INTEGER) AS k,
       CASE WHEN (longitude + 1.5 * degrees(t)) % 360 < 0
            THEN ((longitude + 1.5 * degrees(t)) % 360 + 360) % 360
            ELSE (longitude + 1.5 * degrees(t)) % 360 END - 180 AS trail_lon,
       (abs(latitude) + 10) * sin(t + radians(latitude)) AS trail_lat
FROM (
  SELECT p.*, g.k, -pi() + g.k * (2 * pi() / 59) AS t
  FROM sat_positions p, range(0, 60) g(k)
) expanded
"""


def display_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.display_trail(_positions(spark, tables_dir))


LATEST_POSITION_TRAILS_SQL = f"""
SELECT name, "timestamp", altitude_km, CAST(k AS INTEGER) AS k,
       CASE WHEN (longitude + 1.5 * degrees(t)) % 360 < 0
            THEN ((longitude + 1.5 * degrees(t)) % 360 + 360) % 360
            ELSE (longitude + 1.5 * degrees(t)) % 360 END - 180 AS trail_lon,
       (abs(latitude) + 10) * sin(t + radians(latitude)) AS trail_lat
FROM (
  SELECT l.*, g.k, -pi() + g.k * (2 * pi() / 59) AS t
  FROM ({LATEST_POSITIONS_SQL}) l, range(0, 60) g(k)
) expanded
"""


def latest_position_trails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.latest_position_trails(_positions(spark, tables_dir))


def _cutoff_literal(as_of: dt.datetime) -> str:
    cutoff = pos.retention_cutoff(as_of).astimezone(dt.timezone.utc)
    return f"TIMESTAMPTZ '{cutoff.strftime('%Y-%m-%d %H:%M:%S')}+00'"


RETENTION_FILTER_SQL = f"""
SELECT name, norad_id, latitude, longitude, altitude_km, "timestamp"
FROM sat_positions
WHERE "timestamp" > {_cutoff_literal(settings.MAINTENANCE_AS_OF)}
"""

RETENTION_REPORT_SQL = f"""
SELECT count(*) - count(*) FILTER (WHERE "timestamp" > {_cutoff_literal(settings.MAINTENANCE_AS_OF)}) AS removed,
       count(*) FILTER (WHERE "timestamp" > {_cutoff_literal(settings.MAINTENANCE_AS_OF)}) AS remaining
FROM sat_positions
"""


def retention_filter_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Positions of the 24 hours before ``as_of``, the current time if omitted."""
    return pos.retention_filter(_positions(spark, tables_dir), as_of or dt.datetime.now(dt.timezone.utc))


def retention_report_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Rows that retention at ``as_of``, the current time if omitted, removes and keeps."""
    return pos.retention_report(_positions(spark, tables_dir), as_of or dt.datetime.now(dt.timezone.utc))


POSITION_RECORD_SQL = """
SELECT name, norad_id,
       round_even(latitude, 4) AS latitude,
       round_even(longitude, 4) AS longitude,
       round_even(altitude_km, 2) AS altitude_km,
       "timestamp"
FROM sat_positions
"""


def position_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.position_record(_positions(spark, tables_dir))


SCAN_POSITIONS_SQL = 'SELECT name, latitude, "timestamp" FROM sat_positions'


def scan_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan(_positions(spark, tables_dir), settings.POSITION_SCAN_COLUMNS)


DASHBOARD_PANELS = (
    "kpis",
    "latest_position_trails",
    "latitude_series",
    "latitude_histogram",
    "object_report",
    "type_distribution",
)


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Recompute every dashboard panel over the current tables and store each
    under ``out_dir/<panel>``; returns the row count of each stored panel.

    The panels are independent jobs, so they are submitted together and the
    scheduler runs them side by side. Each panel reads only the columns it
    needs; none is collected to the driver.
    """
    positions = _positions(spark, tables_dir)
    panels = {
        "kpis": pos.dashboard_kpis(positions),
        "latest_position_trails": pos.latest_position_trails(positions),
        "latitude_series": pos.latitude_series(positions),
        "latitude_histogram": pos.latitude_histogram(positions),
        "object_report": pos.rank_object_report(pos.object_report(positions)),
        "type_distribution": cat.type_distribution(tables.read_catalog(spark, tables_dir)),
    }
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in DASHBOARD_PANELS}
    with ThreadPoolExecutor(max_workers=len(DASHBOARD_PANELS)) as pool:
        writes = [pool.submit(panels[n].write.mode("errorifexists").parquet, paths[n]) for n in DASHBOARD_PANELS]
        for done in writes:
            done.result()
    counts = None
    for name in DASHBOARD_PANELS:
        stored = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("panel"), "rows"
        )
        counts = stored if counts is None else counts.unionByName(stored)
    return counts


def dashboard_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_dashboard(spark, tables_dir, out_dir or fresh_dir(spark, "dashboard"))


ALTITUDE_TREND_SQL = """
SELECT name, norad_id, day, mean_altitude_km, positions,
       mean_altitude_km - lag(mean_altitude_km) OVER (PARTITION BY name, norad_id ORDER BY day) AS change_km
FROM (
  SELECT name, norad_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         avg(altitude_km) AS mean_altitude_km, count(*) AS positions
  FROM sat_positions
  WHERE "timestamp" IS NOT NULL
  GROUP BY name, norad_id, CAST(timezone('UTC', "timestamp") AS DATE)
) daily
"""


def altitude_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean altitude per object and its day-over-day change."""
    return pos.altitude_trend(_positions(spark, tables_dir))
