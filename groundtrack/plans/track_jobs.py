"""Jobs over each object's track: its type over time, outages, trusted positions and their replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from groundtrack.operators import tracks
from groundtrack.session import fresh_dir, stored, use_utc
from groundtrack.sources import tables

POSITIONS_WITH_TYPE_SQL = """
WITH entries AS (
  SELECT norad_cat_id, fetched_at, min(object_type) AS object_type FROM catalog_loads GROUP BY norad_cat_id, fetched_at
)
SELECT p.name, p.norad_id, p.latitude, p.longitude, p.altitude_km, p."timestamp", e.object_type, e.fetched_at AS catalog_time
FROM sat_positions p ASOF LEFT JOIN entries e ON p.norad_id = e.norad_cat_id AND p."timestamp" >= e.fetched_at
"""


def positions_with_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored position with the object type that the catalog gave at its time."""
    use_utc(spark)
    return tracks.positions_with_type(tables.read_positions(spark, tables_dir), tables.read_catalog(spark, tables_dir))


#: For gaps of over 10 minutes up to 2026-06-17 00:00 UTC.
TRACKING_GAPS_SQL = """
WITH reports AS (
  SELECT DISTINCT norad_id, "timestamp" AS gap_start FROM sat_positions
  WHERE norad_id IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-06-17 00:00:00+00'
), gaps AS (
  SELECT *, lead(gap_start) OVER (PARTITION BY norad_id ORDER BY gap_start) AS gap_end FROM reports
), lengths AS (
  SELECT *, (epoch_us(coalesce(gap_end, TIMESTAMPTZ '2026-06-17 00:00:00+00')) - epoch_us(gap_start)) / 1000000 AS gap_seconds FROM gaps
)
SELECT norad_id, gap_start, gap_end, gap_seconds FROM lengths WHERE gap_seconds > 600
"""


def tracking_gaps_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Outages of over 10 minutes per object, up to ``as_of`` (the current time if omitted)."""
    use_utc(spark)
    return tracks.tracking_gaps(tables.read_positions(spark, tables_dir), as_of or dt.datetime.now(dt.timezone.utc))


CLEAN_POSITIONS_SQL = """
SELECT norad_id, "timestamp", min(name) AS name, min(latitude) AS latitude, min(longitude) AS longitude, min(altitude_km) AS altitude_km
FROM sat_positions
WHERE norad_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND isfinite(altitude_km)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY norad_id, "timestamp"
HAVING min(latitude) = max(latitude) AND min(longitude) = max(longitude) AND min(altitude_km) = max(altitude_km)
"""


def clean_positions_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One trusted position per object and instant.

    ``work_dir`` receives the table (``positions``), the rows set apart with
    their reason (``quarantine``) and the numbers of input rows that were kept,
    merged into a kept one, or set apart (``report``).
    """
    use_utc(spark)
    work_dir = work_dir or fresh_dir(spark, "clean-positions")
    positions = tables.read_positions(spark, tables_dir)
    clean, quarantined = tracks.clean_positions(positions)
    clean.write.parquet(f"{work_dir}/positions")
    quarantined.write.parquet(f"{work_dir}/quarantine")
    clean, quarantined = (spark.read.schema(x.schema).parquet(f"{work_dir}/{name}") for x, name in ((clean, "positions"), (quarantined, "quarantine")))
    rows, kept, apart = positions.count(), clean.count(), quarantined.count()
    spark.createDataFrame([(kept, rows - kept - apart, apart)], "kept long, merged long, quarantined long").write.parquet(f"{work_dir}/report")
    return clean


def globe_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All objects at every full minute, between their trusted reports."""
    use_utc(spark)
    clean = stored(tracks.clean_positions(tables.read_positions(spark, tables_dir))[0], "clean-positions")
    return tracks.minute_positions(clean.select("norad_id", "timestamp", "latitude", "longitude", "altitude_km"))
