import datetime as dt
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from groundtrack import schemas
from groundtrack.operators import catalog as cat
from groundtrack.plans import catalog_jobs as cj
from groundtrack.plans import maintenance, position_store, settings
from groundtrack.sources import documents, tables

UTC = dt.timezone.utc

CASES = [
    (partial(cj.catalog_ingest_job, as_of=settings.INGEST_AS_OF), cj.CATALOG_INGEST_SQL),
    (cj.catalog_replace_day_job, cj.CATALOG_REPLACE_DAY_SQL),
    (cj.catalog_daily_load_job, cj.CATALOG_DAILY_LOAD_SQL),
    (cj.catalog_daily_stats_job, cj.CATALOG_DAILY_STATS_SQL),
    (cj.type_distribution_job, cj.TYPE_DISTRIBUTION_SQL),
    (cj.catalog_scan_job, cj.CATALOG_SCAN_SQL),
    (cj.staging_read_job, cj.STAGING_READ_SQL),
    (cj.nonempty_gate_job, cj.NONEMPTY_GATE_SQL),
    (cj.staging_summary_job, cj.STAGING_SUMMARY_SQL),
    (cj.summary_write_job, cj.STAGING_SUMMARY_SQL),
    (position_store.positions_append_job, position_store.POSITIONS_APPEND_SQL),
    (cj.catalog_changes_job, cj.CATALOG_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _load(spark, fetched_at, ids, object_type="debris"):
    rows = [
        Row(i, f"OBJ-{i}", "2026-06-16T00:00:00", 15.0, 0.001, 51.6, 1.0, 2.0, 3.0, 1e-4, object_type, fetched_at)
        for i in ids
    ]
    return spark.createDataFrame(rows, schemas.CATALOG)


def test_replace_day_keeps_other_days_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="catalog-") + "/table"
    day1 = dt.datetime(2026, 6, 15, 2, 0, tzinfo=UTC)
    day2a = dt.datetime(2026, 6, 16, 2, 0, tzinfo=UTC)
    day2b = dt.datetime(2026, 6, 16, 9, 0, tzinfo=UTC)
    cj.apply_loads(_load(spark, day1, [1, 2, 3]), path)
    cj.apply_loads(_load(spark, day2a, [1, 2, 3, 4]), path)
    cj.apply_loads(_load(spark, day2b, [1, 2]), path)  # second, smaller load of the same day
    first = sorted(rows_of_spark(tables.read_catalog_table(spark, path)))
    cj.apply_loads(_load(spark, day2b, [1, 2]), path)
    again = sorted(rows_of_spark(tables.read_catalog_table(spark, path)))
    assert first == again
    per_day = sorted((r[-1], r[0]) for r in first)
    assert per_day == [(dt.date(2026, 6, 15), 1), (dt.date(2026, 6, 15), 2), (dt.date(2026, 6, 15), 3),
                       (dt.date(2026, 6, 16), 1), (dt.date(2026, 6, 16), 2)]


def test_empty_load_raises_and_leaves_table(spark):
    path = tempfile.mkdtemp(prefix="catalog-") + "/table"
    cj.apply_loads(_load(spark, dt.datetime(2026, 6, 15, tzinfo=UTC), [1, 2]), path)
    before = sorted(rows_of_spark(tables.read_catalog_table(spark, path)))
    with pytest.raises(cat.EmptyLoadError):
        cj.apply_loads(_load(spark, dt.datetime(2026, 6, 15, 5, tzinfo=UTC), []), path)
    assert sorted(rows_of_spark(tables.read_catalog_table(spark, path))) == before


def test_ingest_rejects_empty_input(spark):
    with pytest.raises(cat.EmptyLoadError):
        cat.catalog_ingest(_load(spark, dt.datetime(2026, 6, 15, tzinfo=UTC), []), dt.datetime(2026, 6, 17, tzinfo=UTC))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staging_write_orders_records_by_id(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    docs = cj.staging_write_job(spark, tables_dir).orderBy("envelope_seq").collect()
    records = [r for d in docs for r in d.satellites]
    newest = tables.read_catalog(spark, tables_dir)
    newest = newest.where(F.col("fetched_at") == newest.agg(F.max("fetched_at")).first()[0]).collect()
    assert len(records) == len(newest)
    assert [r.norad_cat_id for r in records] == sorted(r.norad_cat_id for r in newest)
    assert sorted((r.norad_cat_id, r.object_name or "", r.object_type or "") for r in records) == sorted(
        (r.norad_cat_id, r.object_name or "", r.object_type or "") for r in newest
    )
    assert len({d.fetched_at for d in docs}) == 1 and docs[0].fetched_at.endswith("+00:00")
    assert all(len(d.satellites) > 0 for d in docs)


def test_small_envelopes_keep_order(spark):
    load = _load(spark, dt.datetime(2026, 6, 16, tzinfo=UTC), [5, 3, 9, 1, 3, 7, 2])
    env = cat.staging_envelopes(load, records_per_envelope=2).orderBy("envelope_seq").collect()
    assert [len(e.satellites) for e in env] == [2, 2, 2, 1]
    assert [s.norad_cat_id for e in env for s in e.satellites] == [1, 2, 3, 3, 5, 7, 9]
    assert env[0].fetched_at == "2026-06-16T00:00:00+00:00"


def test_summary_keeps_order_repeats_and_null_type(spark):
    rec = schemas.STAGED_RECORD
    envs = [
        Row(2, "2026-06-17T06:00:04.511023+00:00", [Row(9, "Z", None), Row(1, "B", "debris")]),
        Row(1, "2026-06-17T06:00:04.511023+00:00", [Row(3, "C", "active"), Row(3, "C", "active"), Row(2, None, "DEBRIS")]),
        Row(3, "2026-06-17T06:00:04.511023+00:00", []),
    ]
    df = spark.createDataFrame(envs, schemas.STAGING_ENVELOPE)
    assert rec.names == ["norad_cat_id", "object_name", "object_type"]
    got = cat.staging_summary(df).collect()[0]
    assert got.total_objects == 5
    assert got.object_names == ["C", "C", None, "Z", "B"]
    assert got.by_type == {"active": 2, "DEBRIS": 1, "null": 1, "debris": 1}
    assert cat.record_count(df).collect()[0].record_count == 5
    without = cat.staging_summary(df, include_names=False).collect()[0]
    assert without.object_names == [] and without.total_objects == 5 and without.by_type == got.by_type


def test_gate_raises_on_missing_and_empty(spark):
    folder = tempfile.mkdtemp(prefix="gate-")
    with pytest.raises(FileNotFoundError):
        maintenance.nonempty_gate(spark, f"{folder}/missing")
    empty = spark.createDataFrame([Row(0, "2026-06-17T06:00:00+00:00", [])], schemas.STAGING_ENVELOPE)
    documents.write_staging(empty, f"{folder}/staging")
    with pytest.raises(cat.EmptyLoadError):
        maintenance.nonempty_gate(spark, f"{folder}/staging")


def _log(spark, stamps):
    rows = [Row("X", 1, 0.0, 0.0, 400.0, s) for s in stamps]
    return spark.createDataFrame(rows, schemas.POSITION_LOG)


def test_log_trim_boundaries_and_failures(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    as_of = dt.datetime(2026, 6, 17, tzinfo=UTC)
    stamps = [
        "2026-06-15T23:59:59.999999+00:00",
        "2026-06-16T00:00:00+00:00",
        "2026-06-16T00:00:00.000001+00:00",
        "2026-06-16T02:00:00.000001+02:00",  # 00:00:00.000001 UTC
        "2026-06-18T00:00:00+00:00",
    ]
    documents.write_position_log(_log(spark, stamps), f"{folder}/log")
    result = maintenance.trim_position_log(spark, f"{folder}/log", as_of)
    assert (result.removed, result.remaining) == (2, 3)
    assert sorted(r.timestamp for r in result.survivors.collect()) == sorted(stamps[2:])
    # Rerun keeps the same survivors.
    again = maintenance.trim_position_log(spark, f"{folder}/log", as_of)
    assert (again.removed, again.remaining) == (0, 3)
    # A missing log is a no-op.
    assert maintenance.trim_position_log(spark, f"{folder}/nothing", as_of).survivors is None
    # An offset-less time raises and leaves the log as it was.
    documents.write_position_log(_log(spark, ["2026-06-16T05:00:00+00:00", "2026-06-16T05:00:00"]), f"{folder}/bad")
    with pytest.raises(maintenance.UnparseableTimeError):
        maintenance.trim_position_log(spark, f"{folder}/bad", as_of)
    assert documents.read_position_log(spark, f"{folder}/bad").count() == 2
    assert not [n for n in os.listdir(folder) if n.startswith("bad.")]


def test_position_log_survives_a_stop_at_any_rename(spark, monkeypatch):
    rename, as_of = documents.rename_path, dt.datetime(2026, 6, 17, tzinfo=UTC)
    for stop_at in range(1, 5):
        log = f"{tempfile.mkdtemp(prefix='stopped-')}/log"
        documents.write_position_log(_log(spark, ["2026-06-15T00:00:00+00:00", "2026-06-16T12:00:00+00:00"]), log)
        calls = []

        def stopping(*args):
            calls.append(args)
            if len(calls) >= stop_at:
                raise KeyboardInterrupt
            rename(*args)

        with monkeypatch.context() as patch:
            patch.setattr(documents, "rename_path", stopping)
            try:
                maintenance.trim_position_log(spark, log, as_of)
            except KeyboardInterrupt:
                pass
        for _ in range(2):
            assert maintenance.trim_position_log(spark, log, as_of).remaining == 1
    assert len(calls) == 3


def test_maintenance_stops_at_empty_gate(spark):
    folder = tempfile.mkdtemp(prefix="maint-")
    empty_catalog = spark.createDataFrame([], schemas.CATALOG)
    documents.write_position_log(_log(spark, ["2026-06-15T00:00:00+00:00"]), f"{folder}/log")
    with pytest.raises(cat.EmptyLoadError):
        maintenance.run_maintenance(
            spark, empty_catalog, f"{folder}/staging", f"{folder}/summary", f"{folder}/log",
            dt.datetime(2026, 6, 17, tzinfo=UTC),
        )
    assert not os.path.exists(f"{folder}/summary")
    assert documents.read_position_log(spark, f"{folder}/log").count() == 1


def test_catalog_changes_between_loads(spark):
    first, second = dt.datetime(2026, 6, 15, tzinfo=UTC), dt.datetime(2026, 6, 16, tzinfo=UTC)
    loads = _load(spark, first, [1, 2, 3, 3]).unionByName(_load(spark, second, [2, 3, 4, 5]))
    got = {r.fetched_at.day: (r.added, r.removed, r.kept) for r in cat.catalog_changes(loads).collect()}
    assert got == {15: (3, 0, 0), 16: (2, 1, 2)}


def test_documents_written_as_one_indented_file_or_array_are_read(spark):
    import json

    folder = tempfile.mkdtemp(prefix="docs-")
    summary = {"generated_at": "2026-06-17T06:00:04.511023+00:00", "total_objects": 2,
               "by_type": {"debris": 2}, "object_names": ["B", "A"]}
    with open(f"{folder}/summary.json", "w") as f:
        json.dump(summary, f, indent=2)
    got = documents.read_summary(spark, f"{folder}/summary.json", multi_line=True).collect()
    assert len(got) == 1 and got[0].object_names == ["B", "A"] and got[0].by_type == {"debris": 2}
    log = [{"name": "X", "norad_id": 1, "latitude": 0.0, "longitude": 0.0, "altitude_km": 400.0,
            "timestamp": "2026-06-16T05:00:00+00:00", "extra": 1},
           {"name": "Y", "norad_id": 2, "latitude": 1.0, "longitude": 1.0, "altitude_km": None,
            "timestamp": "2026-06-16T06:00:00+02:00"}]
    with open(f"{folder}/log.json", "w") as f:
        json.dump(log, f)
    entries = documents.read_position_log(spark, f"{folder}/log.json", multi_line=True).collect()
    assert [e.name for e in entries] == ["X", "Y"] and entries[1].altitude_km is None


def test_writing_the_summary_twice_leaves_one_document(spark, sf001):
    folder = tempfile.mkdtemp(prefix="summary-")
    first = cj.summary_write_job(spark, sf001, summary_path=f"{folder}/summary").collect()
    second = cj.summary_write_job(spark, sf001, summary_path=f"{folder}/summary").collect()
    assert len(first) == len(second) == 1 and first == second
    assert documents.read_summary(spark, f"{folder}/summary").count() == 1


def test_tables_are_created_by_day_and_keep_their_rows(spark):
    folder = tempfile.mkdtemp(prefix="ensure-")
    day = dt.datetime(2026, 6, 15, 12, tzinfo=UTC)
    loads = spark.range(3).selectExpr("cast(id as int) as norad_cat_id").withColumn("fetched_at", F.lit(day))
    positions = spark.createDataFrame([("A", day), ("A", day), ("B", day + dt.timedelta(days=1)), ("C", None)], "name string, timestamp timestamp")
    for rows, schema, table in ((loads, schemas.CATALOG, tables.CATALOG_TABLE), (positions, schemas.POSITION, tables.POSITIONS_TABLE)):
        missing = {x.name: F.lit(None).cast(x.dataType) for x in schema if x.name not in rows.columns}
        rows.withColumns(missing).write.parquet(tables.table_path(folder, table))
    found = cj.ensure_tables_job(spark, folder, f"{folder}/warehouse").collect()
    assert {tuple(x) for x in found} == {
        ("catalog", day.date(), 3), ("positions", day.date(), 2), ("positions", dt.date(2026, 6, 16), 1), ("positions", None, 1)}
    again = cj.ensure_tables_job(spark, folder, f"{folder}/warehouse").where("table_name = 'positions'").collect()
    assert {tuple(x)[1:] for x in again} == {(day.date(), 4), (dt.date(2026, 6, 16), 2), (None, 2)}
