import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from groundtrack.operators import positions as pos
from groundtrack.plans import dashboard, stream_jobs
from groundtrack.sources import tables
from groundtrack.streaming import latest, live

UTC = dt.timezone.utc


def _same_rows(a, b, tol=1e-9):
    ra, rb = sorted(rows_of_spark(a), key=repr), sorted(rows_of_spark(b), key=repr)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert (u != u and v != v) or abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module")
def split_positions(spark, data_root):
    """sat_positions of the odd tables spread over several files in shuffled
    order, so a file stream sees them in many micro-batches."""
    folder = tempfile.mkdtemp(prefix="positions-split-")
    source = tables.read_positions(spark, f"{data_root}/odd")
    source.orderBy(F.rand(7)).repartition(6).write.parquet(f"{folder}/all")
    return source, f"{folder}/all"


def test_live_stats_equal_batch_over_whole_table(spark, sf001):
    _same_rows(stream_jobs.stream_live_stats_job(spark, sf001), dashboard.position_stats_job(spark, sf001))


def test_live_report_kpis_histogram_equal_batch(spark, sf001):
    _same_rows(stream_jobs.stream_object_report_job(spark, sf001), dashboard.object_report_job(spark, sf001))
    _same_rows(stream_jobs.stream_live_kpis_job(spark, sf001), dashboard.dashboard_kpis_job(spark, sf001))
    _same_rows(stream_jobs.stream_latitude_histogram_job(spark, sf001), dashboard.latitude_histogram_job(spark, sf001))


def test_latest_positions_stream_equals_batch(spark, sf001):
    _same_rows(stream_jobs.stream_latest_positions_job(spark, sf001), dashboard.latest_positions_job(spark, sf001))


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = stream_jobs.stream_tracked_objects_approx_job(spark, sf001).first().total_sats_approx
    exact = dashboard.kpi_tracked_objects_job(spark, sf001).first().total_sats
    assert abs(approx - exact) <= 0.05 * exact


def test_latest_positions_across_batches_keeps_ties(spark, split_positions):
    source, path = split_positions
    work = tempfile.mkdtemp(prefix="latest-")
    latest.start_latest_positions(live.position_stream(spark, path, 1), f"{work}/cp").awaitTermination()
    _same_rows(latest.read_latest_positions(spark, f"{work}/cp"), pos.latest_positions(source))


def test_subscriber_gets_all_later_messages_once(spark, sf001, odd):
    work, joined_at = tempfile.mkdtemp(prefix="subscriber-"), dt.datetime(2026, 6, 16, 12, tzinfo=UTC)
    for tables_dir in (sf001, odd):
        assert_same_rows(stream_jobs.positions_subscribe_job(spark, tables_dir, joined_at), tables_dir, stream_jobs.POSITIONS_SUBSCRIBE_SQL)
    first = stream_jobs.positions_subscribe_job(spark, sf001, joined_at, f"{work}/run").count()
    assert stream_jobs.positions_subscribe_job(spark, sf001, joined_at, f"{work}/run").count() == first > 0


def test_subscribe_job_over_a_quiet_topic_delivers_nothing(spark, sf001):
    assert stream_jobs.positions_subscribe_job(spark, sf001).count() == 0
