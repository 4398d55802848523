import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from groundtrack import schemas
from groundtrack.operators import positions as pos
from groundtrack.plans import dashboard, message_jobs, orbit_jobs
from groundtrack.plans.settings import MAINTENANCE_AS_OF

UTC = dt.timezone.utc

names = st.one_of(st.none(), st.text(min_size=0, max_size=12))
coords = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
instants = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(lambda d: d.replace(tzinfo=UTC)),
)
position_rows = st.lists(
    st.tuples(names, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), coords, coords, coords, instants),
    min_size=1,
    max_size=25,
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


latitudes = st.one_of(st.none(), st.floats(min_value=-100, max_value=100), st.just(float("nan")), st.sampled_from([-90.0, 0.0, 90.0]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lats=st.lists(st.tuples(st.sampled_from(["a", "b", None]), latitudes), min_size=1, max_size=40))
def test_histogram_counts_sum_to_usable_rows(spark, lats):
    t = dt.datetime(2026, 6, 16, tzinfo=UTC)
    df = spark.createDataFrame([Row(n, 1, lat, 0.0, 1.0, t) for n, lat in lats], schemas.POSITION)
    got = pos.latitude_histogram(df).collect()
    usable = [lat for _n, lat in lats if lat is not None and not math.isnan(lat) and -90 <= lat <= 90]
    assert sum(r.positions for r in got) == len(usable)
    for r in got:
        assert 1 <= r.lat_bin <= 30 and r.bin_high - r.bin_low == 6.0


def _python_free(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"))


def test_batch_jobs_run_without_python(spark, sf001):
    jobs = [
        dashboard.latest_positions_job, dashboard.dashboard_kpis_job, dashboard.object_report_job,
        dashboard.latitude_histogram_job, dashboard.display_trail_job, message_jobs.message_decode_job,
        message_jobs.message_encode_job, orbit_jobs.ephemeris_job, orbit_jobs.subpoint_job,
        orbit_jobs.propagation_rejects_job,
    ]
    for job in jobs:
        assert _python_free(job(spark, sf001)), job.__name__


def test_sgp4_plan_stays_small(spark, sf001):
    plan = orbit_jobs.ephemeris_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 400_000


def _scan_lines(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "FileScan parquet" in line or "BatchScan" in line]


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    retained = _scan_lines(dashboard.retention_filter_job(spark, sf001, MAINTENANCE_AS_OF))
    assert retained and all("PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in line for line in retained)
    scanned = _scan_lines(dashboard.scan_positions_job(spark, sf001))
    assert scanned and all("ReadSchema: struct<name:string,latitude:double,timestamp:timestamp>" in line for line in scanned)
    kpis = _scan_lines(dashboard.dashboard_kpis_job(spark, sf001))
    assert kpis and all("ReadSchema: struct<name:string,altitude_km:double,timestamp:timestamp>" in line for line in kpis)


load_specs = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 23), st.lists(st.integers(1, 6), min_size=1, max_size=5)),
    min_size=1,
    max_size=5,
    unique_by=lambda spec: (spec[0], spec[1]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(specs=load_specs)
def test_replaying_loads_keeps_each_days_latest_load_and_is_idempotent(spark, specs):
    import tempfile

    from groundtrack.plans import catalog_jobs
    from groundtrack.sources import tables

    rows = []
    for day, hour, ids in specs:
        fetched = dt.datetime(2026, 6, 15 + day, hour, tzinfo=UTC)
        rows += [Row(i, f"OBJ-{i}", None, 15.0, 0.001, 51.6, 1.0, 2.0, 3.0, 1e-4, "debris", fetched) for i in ids]
    loads = spark.createDataFrame(rows, schemas.CATALOG)
    path = tempfile.mkdtemp(prefix="replay-") + "/catalog"
    first = sorted((r.fetch_date, r.norad_cat_id, r.fetched_at) for r in catalog_jobs.apply_loads(loads, path).collect())
    again = sorted((r.fetch_date, r.norad_cat_id, r.fetched_at) for r in catalog_jobs.apply_loads(loads, path).collect())
    assert first == again
    latest = {}
    for day, hour, ids in specs:
        if day not in latest or hour > latest[day][0]:
            latest[day] = (hour, ids)
    expected = sorted(
        (dt.date(2026, 6, 15 + day), i, dt.datetime(2026, 6, 15 + day, hour))
        for day, (hour, ids) in latest.items()
        for i in ids
    )
    assert first == expected
    assert tables.read_catalog_table(spark, path).count() == len(expected)


def _checksum(line):
    return sum(int(ch) if ch.isdigit() else (1 if ch == "-" else 0) for ch in line[:68]) % 10


def _tle(catalog_number, year, day, bstar_mantissa, bstar_exp, incl, raan, ecc_digits, argp, anomaly, motion):
    """Element values formatted into the fixed 69-column layout (made up for the test)."""
    sign = "-" if bstar_mantissa < 0 else " "
    exp_sign = "-" if bstar_exp < 0 else "+"
    bstar = f"{sign}{abs(bstar_mantissa):05d}{exp_sign}{abs(bstar_exp)}"
    line1 = f"1 {catalog_number:05d}U 26001A   {year:02d}{day:012.8f}  .00001000  00000-0 {bstar} 0  999"
    line2 = (f"2 {catalog_number:05d} {incl:8.4f} {raan:8.4f} {ecc_digits:07d} {argp:8.4f} {anomaly:8.4f} "
             f"{motion:11.8f}12345")
    line1 = line1[:68] + str(_checksum(line1))
    line2 = line2[:68] + str(_checksum(line2))
    return line1, line2


tle_values = st.tuples(
    st.integers(1, 99999), st.integers(0, 99), st.floats(1.0, 365.99999999),
    st.integers(-99999, 99999), st.integers(-9, 9),
    st.floats(0, 179.9999), st.floats(0, 359.9999), st.integers(0, 9999999),
    st.floats(0, 359.9999), st.floats(0, 359.9999), st.floats(0.1, 17.0),
)
