"""The stored position table through its life: appends, continuous ingest,
24-hour retention, merging of small files, and the statistics view over it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.operators.positions import retention_cutoff
from groundtrack.plans.catalog_jobs import publish_positions_view
from groundtrack.session import fresh_dir, make_dirs, path_exists, rename_path, use_utc
from groundtrack.sources import position_table, tables, topics
from groundtrack.streaming.ingest import start_ingest

POSITIONS_APPEND_SQL = """
SELECT name, norad_id, latitude, longitude, altitude_km, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM sat_positions
"""


def positions_append_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Append every position to an (initially empty) position table and
    return the table as read back."""
    use_utc(spark)
    table_path = table_path or fresh_dir(spark, "positions")
    position_table.ensure(spark, table_path)
    position_table.append(tables.read_positions(spark, tables_dir), table_path)
    return position_table.read(spark, table_path)


@dataclass(frozen=True)
class RetentionResult:
    """Row counts and the table that is left."""

    removed: int
    remaining: int
    table: DataFrame


def apply_retention(spark: SparkSession, table_path: str, as_of: dt.datetime | None = None,
                    batch: tuple[str, int] | None = None) -> RetentionResult:
    """Keep only rows strictly newer than ``as_of`` - 24 h in the position table.

    ``as_of`` is the current time if omitted. The table changes in one step,
    while ingest may go on. ``position_table.free_storage`` then deletes the
    files that no reader needs any more. ``batch`` marks the change as done.
    """
    use_utc(spark)
    left, came = position_table.retain(spark, table_path, retention_cutoff(as_of or dt.datetime.now(dt.timezone.utc)), batch)
    # Whole loads are counted from file footers alone.
    removed = position_table.read_loads(spark, table_path, left).count() - position_table.read_loads(spark, table_path, came).count()
    table = position_table.read(spark, table_path)
    return RetentionResult(removed, table.count(), table)


def position_table_run_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Take one position table through a day of upkeep and return what it holds then.

    The stored history is appended, messages published up to ``as_of`` (the
    current time if omitted) are ingested, retention removes what is older than
    24 hours by then, ingest resumes with the later messages, and the small
    files it left in past days are merged. ``work_dir`` keeps the table
    (``positions``), the rejected messages (``rejects``), the ingest's progress
    and the counts that retention reported (``retention``); the statistics view
    follows the table throughout. A run that stopped at any point goes on where
    it was when it is started again with the same ``work_dir`` and ``as_of``.
    """
    use_utc(spark)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    work_dir = work_dir or fresh_dir(spark, "position-table")
    path, topic = f"{work_dir}/positions", f"{work_dir}/topic"
    messages = tables.read_messages(spark, tables_dir)
    published = F.coalesce(F.col("published_at") <= F.lit(as_of), F.lit(False))

    def ingest(arrived: DataFrame, part: str) -> None:
        if not path_exists(spark, f"{topic}/{part}"):
            written = fresh_dir(spark, "messages")
            arrived.write.parquet(written)
            make_dirs(spark, topic)
            rename_path(spark, written, f"{topic}/{part}")
        start_ingest(topics.subscribe_messages(spark, f"{topic}/*"), path, f"{work_dir}/rejects", f"{work_dir}/checkpoint").awaitTermination()

    position_table.ensure(spark, path)
    publish_positions_view(spark, path)
    position_table.append(tables.read_positions(spark, tables_dir), path, ("history", 0))
    if "retention" not in position_table.read_version(spark, path).batches:
        ingest(messages.where(published), "earlier")
        result = apply_retention(spark, path, as_of, ("retention", 0))
        spark.createDataFrame([(as_of, result.removed, result.remaining)], "as_of timestamp, removed long, remaining long").write.mode(
            "overwrite").parquet(f"{work_dir}/retention")
    ingest(messages.where(~published), "later")
    position_table.merge_small_loads(spark, path, as_of.astimezone(dt.timezone.utc).date())
    position_table.free_storage(spark, path)
    return position_table.read(spark, path)
