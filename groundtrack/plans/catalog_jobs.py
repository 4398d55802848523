"""Catalog jobs: ingest loads, keep a day-partitioned snapshot table, publish
daily statistics, and stage and summarize the newest load.

Jobs that write take an output location; when it is omitted they write to a
fresh folder under the session's checkpoint root and return what they read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.operators import catalog as cat
from groundtrack.plans import maintenance, settings
from groundtrack.session import fresh_dir, materialize, path_exists, use_utc
from groundtrack.sources import documents, position_table, tables

CATALOG_VIEW = "analytics_satellites"
POSITIONS_VIEW = "analytics_positions"


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_catalog(spark, tables_dir)


CATALOG_INGEST_SQL = """
SELECT norad_cat_id, object_name, epoch, mean_motion, eccentricity, inclination, ra_of_asc_node,
       arg_of_pericenter, mean_anomaly, bstar, object_type,
       TIMESTAMPTZ '2026-06-17 02:00:00+00' AS fetched_at
FROM catalog_loads
"""


def catalog_ingest_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Take every catalog row as one incoming load stamped with ``as_of``, the current time if omitted."""
    return cat.catalog_ingest(_catalog(spark, tables_dir), as_of or dt.datetime.now(dt.timezone.utc))


def apply_loads(loads: DataFrame, table_path: str) -> DataFrame:
    """Apply catalog loads to the day-partitioned table at ``table_path``:
    each load replaces its whole UTC day (objects missing from it vanish from
    that day), other days stay. Rerunning with the same loads changes
    nothing. An empty load raises before the table is touched."""
    spark = loads.sparkSession
    tables.ensure_catalog_table(spark, table_path)
    cat.require_rows(loads, "catalog load")
    snapshots = cat.final_day_snapshots(loads)
    (
        snapshots.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_date")
        .parquet(table_path)
    )
    return tables.read_catalog_table(spark, table_path)


CATALOG_REPLACE_DAY_SQL = """
SELECT c.*, CAST(timezone('UTC', c.fetched_at) AS DATE) AS fetch_date
FROM catalog_loads c
WHERE c.fetched_at = (
  SELECT max(d.fetched_at) FROM catalog_loads d
  WHERE CAST(timezone('UTC', d.fetched_at) AS DATE) = CAST(timezone('UTC', c.fetched_at) AS DATE)
)
"""


def catalog_replace_day_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Replay every load in catalog_loads into the snapshot table."""
    loads = _catalog(spark, tables_dir)
    return apply_loads(loads, table_path or fresh_dir(spark, "catalog"))


CATALOG_DAILY_STATS_SQL = """
SELECT object_type, count(*) AS total_objects, avg(inclination) AS avg_inclination,
       avg(mean_motion) AS avg_mean_motion, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
FROM catalog_loads
GROUP BY object_type, CAST(timezone('UTC', fetched_at) AS DATE)
"""


def catalog_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.daily_stats(_catalog(spark, tables_dir))


CATALOG_DAILY_LOAD_SQL = f"""
SELECT object_type, fetch_date, count(*) AS total_objects, avg(inclination) AS avg_inclination,
       avg(mean_motion) AS avg_mean_motion
FROM ({CATALOG_REPLACE_DAY_SQL}) stored
GROUP BY object_type, fetch_date
"""


def publish_catalog_view(spark: SparkSession, table_path: str, view: str = CATALOG_VIEW) -> DataFrame:
    """Daily statistics of the stored catalog as a replaceable view.

    The view is kept as SQL text, so each use finds the files that the table
    holds then.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT object_type, CAST(fetch_date AS DATE) AS fetch_date, count(*) AS total_objects,
               avg(inclination) AS avg_inclination, avg(mean_motion) AS avg_mean_motion
        FROM parquet.`{table_path}`
        GROUP BY object_type, fetch_date""")
    return spark.table(view)


def publish_positions_view(spark: SparkSession, table_path: str, view: str = POSITIONS_VIEW) -> DataFrame:
    """Statistics per object of the stored positions, as a view that follows the table."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT name, norad_id, avg(altitude_km) AS avg_altitude_km, min(altitude_km) AS min_altitude_km,
               max(altitude_km) AS max_altitude_km, count(*) AS total_records, max(timestamp) AS last_seen
        FROM {position_table.current_rows_sql(table_path)}
        GROUP BY name, norad_id""")
    return spark.table(view)


def catalog_daily_load_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply every load to the snapshot table, then publish the daily view."""
    table_path = table_path or fresh_dir(spark, "catalog")
    catalog_replace_day_job(spark, tables_dir, table_path)
    return publish_catalog_view(spark, table_path)


TYPE_DISTRIBUTION_SQL = """
SELECT object_type, count(*) AS total, count(*) / sum(count(*)) OVER () AS share
FROM catalog_loads
GROUP BY object_type
"""


def type_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.type_distribution(_catalog(spark, tables_dir))


CATALOG_SCAN_SQL = "SELECT norad_cat_id, object_name, object_type, fetched_at FROM catalog_loads"


def catalog_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan(_catalog(spark, tables_dir), settings.CATALOG_SCAN_COLUMNS)


def ensure_tables_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the catalog and position tables (fixed schemas, partitioned by
    day) when absent, load them from the given tables, ensure them again to
    show existing rows are kept, and report rows per table and partition."""
    use_utc(spark)
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    catalog_path, positions_path = f"{warehouse}/catalog", f"{warehouse}/positions"
    tables.ensure_catalog_table(spark, catalog_path)
    position_table.ensure(spark, positions_path)
    apply_loads(tables.read_catalog(spark, tables_dir), catalog_path)
    position_table.append(tables.read_positions(spark, tables_dir), positions_path)
    catalog_table = tables.ensure_catalog_table(spark, catalog_path)
    positions = position_table.ensure(spark, positions_path)
    per_day = catalog_table.groupBy(F.lit("catalog").alias("table_name"), F.col("fetch_date").alias("day")).count()
    per_event_day = positions.groupBy(F.lit("positions").alias("table_name"), F.col("event_date").alias("day")).count()
    return per_day.unionByName(per_event_day).withColumnRenamed("count", "rows")


def register_views_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the daily catalog statistics and the per-object position
    statistics as named, replaceable views over the stored tables; returns
    the position view."""
    use_utc(spark)
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    catalog_path, positions_path = f"{warehouse}/catalog", f"{warehouse}/positions"
    apply_loads(tables.read_catalog(spark, tables_dir), catalog_path)
    position_table.ensure(spark, positions_path)
    position_table.append(tables.read_positions(spark, tables_dir), positions_path)
    publish_catalog_view(spark, catalog_path)
    return publish_positions_view(spark, positions_path)


def staging_write_job(spark: SparkSession, tables_dir: str, staging_path: str | None = None) -> DataFrame:
    """Stage the newest load and return the document as read back."""
    staging_path = staging_path or fresh_dir(spark, "staging")
    maintenance.stage_newest_load(_catalog(spark, tables_dir), staging_path)
    return documents.read_staging(spark, staging_path)


def _staging_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_staging_docs(spark, tables_dir)


STAGING_READ_SQL = """
SELECT envelope_seq, CAST(pos AS INTEGER) AS pos,
       satellites[pos + 1].norad_cat_id AS norad_cat_id,
       satellites[pos + 1].object_name AS object_name,
       satellites[pos + 1].object_type AS object_type,
       fetched_at
FROM (SELECT envelope_seq, fetched_at, satellites, unnest(range(0, len(satellites))) AS pos FROM staging_docs) s
"""


def staging_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.staged_records(_staging_docs(spark, tables_dir))


NONEMPTY_GATE_SQL = "SELECT CAST(sum(len(satellites)) AS BIGINT) AS record_count FROM staging_docs"


def nonempty_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count of the staging envelopes; raises when the table is
    missing or holds no record."""
    use_utc(spark)
    path = tables.table_path(tables_dir, tables.STAGING_TABLE)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"staging document {path} is missing")
    counted = materialize(cat.record_count(_staging_docs(spark, tables_dir)))
    if not counted.first()["record_count"]:
        raise cat.EmptyLoadError("staging document holds no records")
    return counted


STAGING_SUMMARY_SQL = f"""
WITH recs AS ({STAGING_READ_SQL})
SELECT (SELECT fetched_at FROM staging_docs ORDER BY envelope_seq LIMIT 1) AS generated_at,
       (SELECT count(*) FROM recs) AS total_objects,
       (SELECT map_from_entries(list(struct_pack(k := k, v := v)))
          FROM (SELECT coalesce(object_type, 'null') AS k, count(*) AS v FROM recs GROUP BY 1) t) AS by_type,
       (SELECT list(object_name ORDER BY envelope_seq, pos) FROM recs) AS object_names
"""


def staging_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.staging_summary(_staging_docs(spark, tables_dir))


def summary_write_job(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Write the staging summary document (replacing any previous one) and
    return it as read back."""
    summary_path = summary_path or fresh_dir(spark, "summary")
    documents.write_summary(cat.staging_summary(_staging_docs(spark, tables_dir)), summary_path)
    return documents.read_summary(spark, summary_path)


CATALOG_CHANGES_SQL = """
WITH ids AS (
  SELECT DISTINCT fetched_at, norad_cat_id FROM catalog_loads WHERE norad_cat_id IS NOT NULL
), chain AS (
  SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at
  FROM (SELECT DISTINCT fetched_at FROM catalog_loads) l
), totals AS (
  SELECT fetched_at, count(*) AS total FROM ids GROUP BY fetched_at
), kept AS (
  SELECT c.fetched_at, count(*) AS kept
  FROM chain c JOIN ids cur ON cur.fetched_at = c.fetched_at
  JOIN ids prev ON prev.fetched_at = c.previous_fetched_at AND prev.norad_cat_id = cur.norad_cat_id
  GROUP BY c.fetched_at
)
SELECT c.fetched_at, c.previous_fetched_at,
       coalesce(t.total, 0) - coalesce(k.kept, 0) AS added,
       coalesce(p.total, 0) - coalesce(k.kept, 0) AS removed,
       coalesce(k.kept, 0) AS kept
FROM chain c
LEFT JOIN totals t ON t.fetched_at = c.fetched_at
LEFT JOIN totals p ON p.fetched_at = c.previous_fetched_at
LEFT JOIN kept k ON k.fetched_at = c.fetched_at
"""


def catalog_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects added, removed and kept between consecutive catalog loads."""
    return cat.catalog_changes(_catalog(spark, tables_dir))
