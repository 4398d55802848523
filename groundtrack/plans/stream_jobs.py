"""Streaming jobs over the stored tables, replayed as streams.

Each job reads its table as a file stream (declared schema), runs the live
query until everything available is processed (``availableNow``), and
returns the final result as a batch DataFrame. Deployed against a live
topic, the same ``start_*`` functions run with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from groundtrack.plans import settings
from groundtrack.schemas import MESSAGE, POSITION_COLUMNS, REJECT
from groundtrack.session import fresh_dir, use_utc
from groundtrack.sources import position_table, tables, topics
from groundtrack.streaming import feed, ingest, latest, live, snapshots


def _positions(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    return live.position_stream(spark, tables.table_path(tables_dir, tables.POSITIONS_TABLE), max_files_per_trigger)


def _run_view(spark: SparkSession, state: DataFrame, label: str, work_dir: str | None) -> str:
    work_dir = work_dir or fresh_dir(spark, label)
    live.start_snapshots(state, f"{work_dir}/snapshots", f"{work_dir}/checkpoint").awaitTermination()
    return f"{work_dir}/snapshots"


def stream_live_stats_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    state = live.stats_state(_positions(spark, tables_dir, max_files_per_trigger))
    out = _run_view(spark, state, "live-stats", work_dir)
    return live.stats_from_state(snapshots.read_latest(spark, out, live.STATS_STATE))


def stream_object_report_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                             work_dir: str | None = None) -> DataFrame:
    state = live.report_state(_positions(spark, tables_dir, max_files_per_trigger))
    out = _run_view(spark, state, "live-report", work_dir)
    return live.report_from_state(snapshots.read_latest(spark, out, live.REPORT_STATE))


def stream_live_kpis_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                         work_dir: str | None = None) -> DataFrame:
    state = live.kpi_state(_positions(spark, tables_dir, max_files_per_trigger))
    out = _run_view(spark, state, "live-kpis", work_dir)
    return live.kpis_from_state(snapshots.read_latest(spark, out, live.KPI_STATE))


def stream_latitude_histogram_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                  work_dir: str | None = None) -> DataFrame:
    state = live.histogram_state(_positions(spark, tables_dir, max_files_per_trigger))
    out = _run_view(spark, state, "live-histogram", work_dir)
    return live.histogram_from_state(snapshots.read_latest(spark, out, live.HISTOGRAM_STATE))


def stream_tracked_objects_approx_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                      work_dir: str | None = None) -> DataFrame:
    state = live.approx_state(_positions(spark, tables_dir, max_files_per_trigger))
    out = _run_view(spark, state, "live-approx", work_dir)
    return snapshots.read_latest(spark, out, live.APPROX_STATE)


def _latest(positions: DataFrame, work_dir: str | None) -> DataFrame:
    spark = positions.sparkSession
    checkpoint = f"{work_dir or fresh_dir(spark, 'live-latest')}/checkpoint"
    latest.start_latest_positions(positions, checkpoint).awaitTermination()
    return latest.read_latest_positions(spark, checkpoint)


def stream_latest_positions_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                work_dir: str | None = None) -> DataFrame:
    return _latest(_positions(spark, tables_dir, max_files_per_trigger), work_dir)


def stream_latest_positions_from_messages_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                              work_dir: str | None = None) -> DataFrame:
    """Latest positions straight from the topic's messages; rejected ones change nothing."""
    return _latest(ingest.accepted_stream(_messages(spark, tables_dir, max_files_per_trigger)), work_dir)


def _messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    return topics.subscribe_messages(spark, tables.table_path(tables_dir, tables.MESSAGES_TABLE), max_files_per_trigger)


def run_ingest(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every available message into ``work_dir``/positions and
    ``work_dir``/rejects; running it again resumes from the checkpoint."""
    messages = _messages(spark, tables_dir, max_files_per_trigger)
    ingest.start_ingest(messages, f"{work_dir}/positions", f"{work_dir}/rejects", f"{work_dir}/checkpoint").awaitTermination()


def stream_ingest_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                      work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "ingest")
    run_ingest(spark, tables_dir, work_dir, max_files_per_trigger)
    return position_table.read(spark, f"{work_dir}/positions").select(*POSITION_COLUMNS)


def stream_ingest_rejects_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                              work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "ingest")
    run_ingest(spark, tables_dir, work_dir, max_files_per_trigger)
    return spark.read.schema(REJECT).parquet(f"{work_dir}/rejects").select(*REJECT.names)


def stream_ingest_live_stats_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                 work_dir: str | None = None) -> DataFrame:
    accepted = ingest.accepted_stream(_messages(spark, tables_dir, max_files_per_trigger))
    out = _run_view(spark, live.stats_state(accepted), "ingest-live-stats", work_dir)
    return live.stats_from_state(snapshots.read_latest(spark, out, live.STATS_STATE))


def stream_position_feed_job(spark: SparkSession, tables_dir: str, ticks: int = 6,
                             start: dt.datetime = settings.EPHEMERIS_START, work_dir: str | None = None) -> DataFrame:
    """Run the position feed for ``ticks`` ticks 10 s apart over the element
    sets and return the messages it published."""
    use_utc(spark)
    work_dir = work_dir or fresh_dir(spark, "feed")
    sets = tables.read_tle_sets(spark, tables_dir)
    feed.run_feed(spark, sets, f"{work_dir}/topic", f"{work_dir}/checkpoint", start=start, ticks=ticks)
    return topics.read_message_text(spark, f"{work_dir}/topic")


#: For a subscriber that joined at 2026-06-16 12:00 UTC.
POSITIONS_SUBSCRIBE_SQL = """
SELECT m.topic_partition, m.msg_offset, m.published_at, m.value
FROM position_messages m LEFT JOIN (
  SELECT topic_partition, max(msg_offset) AS start_offset FROM position_messages
  WHERE published_at <= TIMESTAMPTZ '2026-06-16 12:00:00+00' GROUP BY topic_partition
) s ON m.topic_partition = s.topic_partition
WHERE start_offset IS NULL OR m.msg_offset > start_offset
"""


def positions_subscribe_job(spark: SparkSession, tables_dir: str, joined_at: dt.datetime | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Subscribe to the message topic and return what was delivered until now:
    all messages after the latest offset at ``joined_at``. Without it the
    subscriber joins now, and a quiet topic delivers nothing. Running it again
    with the same ``work_dir`` adds what arrived since."""
    use_utc(spark)
    work_dir = work_dir or fresh_dir(spark, "subscription")
    path = tables.table_path(tables_dir, tables.MESSAGES_TABLE)
    fresh = topics.subscribe_from_latest(spark, path, f"{work_dir}/start_offsets", joined_at=joined_at)
    (
        fresh.writeStream.format("parquet")
        .option("path", f"{work_dir}/delivered")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(MESSAGE).parquet(f"{work_dir}/delivered")
