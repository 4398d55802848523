import tempfile

import pytest
from groundtrack.__main__ import jobs, main


def test_every_plan_job_is_listed():
    names = set(jobs())
    assert {"latest_positions", "ephemeris", "stream_ingest", "catalog_changes", "altitude_trend"} <= names
    assert len(names) >= 55


def test_runs_a_job_and_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/latest"
    assert main(["latest_positions", sf001, out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["name", "latitude", "longitude", "altitude_km", "timestamp"]
    assert written.count() > 0


def test_as_of_reaches_the_job(spark, sf001):
    counts = []
    for as_of in ("2026-06-12T00:00:00+00:00", "2026-06-17T00:00:00+00:00"):
        out = tempfile.mkdtemp(prefix="cli-") + "/kept"
        assert main(["retention_filter", sf001, out, "--as-of", as_of], spark=spark) == 0
        counts.append(spark.read.parquet(out).count())
    assert counts[0] > counts[1] > 0
    with pytest.raises(SystemExit):
        main(["latest_positions", sf001, out, "--as-of", as_of], spark=spark)
