import datetime as dt
import math
from functools import partial

import pytest
from pyspark.sql import Row

from compare import assert_same_rows
from groundtrack import schemas
from groundtrack.operators import positions as pos
from groundtrack.plans import dashboard as d
from groundtrack.plans import settings

UTC = dt.timezone.utc

CASES = [
    (d.latest_positions_job, d.LATEST_POSITIONS_SQL),
    (d.position_stats_job, d.POSITION_STATS_SQL),
    (d.kpi_tracked_objects_job, d.KPI_TRACKED_OBJECTS_SQL),
    (d.kpi_position_count_job, d.KPI_POSITION_COUNT_SQL),
    (d.kpi_mean_altitude_job, d.KPI_MEAN_ALTITUDE_SQL),
    (d.kpi_last_update_job, d.KPI_LAST_UPDATE_SQL),
    (d.dashboard_kpis_job, d.DASHBOARD_KPIS_SQL),
    (d.object_report_job, d.OBJECT_REPORT_SQL),
    (d.latitude_histogram_job, d.LATITUDE_HISTOGRAM_SQL),
    (partial(d.retention_filter_job, as_of=settings.MAINTENANCE_AS_OF), d.RETENTION_FILTER_SQL),
    (partial(d.retention_report_job, as_of=settings.MAINTENANCE_AS_OF), d.RETENTION_REPORT_SQL),
    (d.position_record_job, d.POSITION_RECORD_SQL),
    (d.scan_positions_job, d.SCAN_POSITIONS_SQL),
    (d.latest_position_trails_job, d.LATEST_POSITION_TRAILS_SQL),
    (d.altitude_trend_job, d.ALTITUDE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_ranked_report_order_matches_sql(spark, odd):
    assert_same_rows(d.object_report_ranked_job(spark, odd), odd, d.OBJECT_REPORT_RANKED_SQL, ordered=True)


def test_latitude_series_order_matches_sql(spark, odd):
    got = d.latitude_series_job(spark, odd)
    assert_same_rows(got, odd, d.LATITUDE_SERIES_SQL, ordered=False)
    rows = got.collect()
    keys = [(r.timestamp is None, r.timestamp or dt.datetime.min, r.name is None, r.name or "") for r in rows]
    assert keys == sorted(keys)


def test_display_trail_matches_sql_within_rounding(spark, odd):
    assert_same_rows(d.display_trail_job(spark, odd), odd, d.DISPLAY_TRAIL_SQL, rel=1e-12, abs_tol=1e-9)


def _positions(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], schemas.POSITION)


def test_latest_keeps_ties_and_repeats_and_ignores_nulls(spark):
    t0 = dt.datetime(2026, 6, 16, 12, 0, tzinfo=UTC)
    t1 = t0 + dt.timedelta(seconds=10)
    rows = [
        ("A", 1, 1.0, 2.0, 400.0, t0),
        ("A", 1, 1.5, 2.5, 401.0, t1),
        ("A", 2, 1.6, 2.6, 402.0, t1),  # tie at the newest instant
        ("A", 2, 1.6, 2.6, 402.0, t1),  # exact repeat
        (None, 3, 0.0, 0.0, 300.0, t1),  # null name never matches
        ("B", 4, 0.0, 0.0, 300.0, None),  # only null times
        ("a", 5, 0.0, 0.0, 300.0, t0),  # other case is another object
    ]
    got = pos.latest_positions(_positions(spark, rows)).collect()
    names = sorted((r.name, r.altitude_km) for r in got)
    assert names == [("A", 401.0), ("A", 402.0), ("A", 402.0), ("a", 300.0)]


def test_latest_falls_back_to_shuffle_join_when_side_is_large(spark):
    t0 = dt.datetime(2026, 6, 16, 12, 0, tzinfo=UTC)
    rows = [(f"N{i % 7}", i, 0.0, 0.0, float(i), t0 + dt.timedelta(seconds=i % 5)) for i in range(200)]
    df = _positions(spark, rows)
    small = sorted(pos.latest_positions(df).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = sorted(pos.latest_positions(df).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert small == large
    assert len(small) == 40  # every name reaches offset 4; 40 rows sit there


def test_report_rounding_ranking_and_nan(spark):
    t0 = dt.datetime(2026, 6, 16, tzinfo=UTC)
    rows = [
        ("a", 1, 10.0, 0.0, 500.01, t0),
        ("b", 2, 10.0, 0.0, 500.04, t0),
        ("c", 3, 10.0, 0.0, 400.45, t0),
        ("n", 4, 10.0, 0.0, float("nan"), t0),
        ("z", 5, 10.0, 0.0, None, t0),
        (None, 6, 10.0, 0.0, 100.0, t0),
    ]
    ranked = pos.rank_object_report(pos.object_report(_positions(spark, rows))).collect()
    assert [r.report_rank for r in ranked] == [1, 2, 3, 4, 5, 6]
    assert [r.name for r in ranked] == ["n", "a", "b", "c", None, "z"]
    assert math.isnan(ranked[0].avg_altitude_km)
    assert ranked[1].avg_altitude_km == 500.0 and ranked[2].avg_altitude_km == 500.0
    assert ranked[3].avg_altitude_km == 400.5


def test_histogram_edges(spark):
    t0 = dt.datetime(2026, 6, 16, tzinfo=UTC)
    rows = [("x", 1, lat, 0.0, 1.0, t0) for lat in (-90.0, 0.0, 89.9, 90.0, 90.5, float("nan"), None, -84.0)]
    got = sorted((r.lat_bin, r.positions, r.bin_low, r.bin_high) for r in pos.latitude_histogram(_positions(spark, rows)).collect())
    assert got == [(1, 1, -90.0, -84.0), (2, 1, -84.0, -78.0), (16, 1, 0.0, 6.0), (30, 2, 84.0, 90.0)]


def test_empty_table_kpis(spark):
    got = pos.dashboard_kpis(_positions(spark, [])).collect()[0]
    assert (got.total_sats, got.total_pos, got.avg_alt, got.last_update, got.last_update_text) == (0, 0, None, None, "N/A")


def test_retention_boundaries(spark):
    as_of = dt.datetime(2026, 6, 17, tzinfo=UTC)
    cutoff = as_of - dt.timedelta(hours=24)
    times = [cutoff - dt.timedelta(microseconds=1), cutoff, cutoff + dt.timedelta(microseconds=1), as_of + dt.timedelta(hours=5), None]
    df = _positions(spark, [("x", 1, 0.0, 0.0, 1.0, t) for t in times])
    kept = pos.retention_filter(df, as_of).collect()
    assert [r.timestamp for r in kept] == [times[2].replace(tzinfo=None), times[3].replace(tzinfo=None)]
    report = pos.retention_report(df, as_of).collect()[0]
    assert (report.removed, report.remaining) == (3, 2)


def test_trail_first_point(spark):
    t0 = dt.datetime(2026, 6, 16, tzinfo=UTC)
    got = pos.display_trail(_positions(spark, [("x", 1, 0.0, 0.0, 1.0, t0)])).orderBy("k").collect()
    assert len(got) == 60
    assert got[0].k == 0 and got[0].trail_lon == pytest.approx(-90.0) and got[0].trail_lat == pytest.approx(0.0, abs=1e-12)


def test_dashboard_refresh_stores_every_panel(spark, sf001):
    got = {r.panel: r.rows for r in d.dashboard_refresh_job(spark, sf001).collect()}
    assert set(got) == set(d.DASHBOARD_PANELS)
    assert got["kpis"] == 1
    assert got["latitude_series"] == d.latitude_series_job(spark, sf001).count()
    assert got["latest_position_trails"] == 60 * d.latest_positions_job(spark, sf001).count()
