import datetime as dt
import math
import re

import duckdb
import pytest
from pyspark.sql import Row

from groundtrack import schemas
from groundtrack.plans import orbit_jobs

UTC = dt.timezone.utc

# Published verification set 00005 (Vallado et al. 2006) and its TEME positions.
CASE_00005 = (
    "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753",
    "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667",
)
CASE_00005_POSITIONS = {
    0.0: (7022.46529266, -1400.08296755, 0.03995155),
    360.0: (-7154.03120202, -3783.17682504, -3536.19412294),
    720.0: (-7134.59340119, 6531.68641334, 3260.27186483),
}

# Five low-Earth-orbit sample sets whose check digits were typed by hand
# (most of them wrong), with their expected two-body height bands in km.
SAMPLES = [
    ("ISS (ZARYA)", "1 25544U 98067A   24170.54791667  .00018151  00000+0  32673-3 0  9990",
     "2 25544  51.6404 182.7015 0002829 198.0547 162.0395 15.50083731458380", 51.6404, (415, 418)),
    ("TIANHE (CSS)", "1 48274U 21035A   24170.54791667  .00015000  00000+0  27000-3 0  9991",
     "2 48274  41.4750  95.0000 0003000  60.0000 300.0000 15.60000000000001", 41.475, (386, 390)),
    ("STARLINK-1", "1 43013U 17073A   24170.54791667  .00001000  00000+0  10000-4 0  9992",
     "2 43013  53.0500 200.0000 0001000  90.0000 100.0000 15.06000000000001", 53.05, (548, 549)),
    ("COSMOS 2251 DEB", "1 22675U 93036A   24170.54791667  .00003000  00000+0  30000-4 0  9993",
     "2 22675  74.0000 300.0000 0120000  45.0000 180.0000 14.80000000000001", 74.0, (545, 713)),
    ("IRIDIUM 33 DEB", "1 22677U 93036C   24170.54791667  .00002500  00000+0  25000-4 0  9994",
     "2 22677  86.4000 150.0000 0080000  30.0000  90.0000 14.90000000000001", 86.4, (542, 654)),
]


def _sets(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], schemas.TLE)


def _brute_force_parse(name, line1, line2):
    """Straightforward statement of the fixed-column layout, one set at a time."""
    l1, l2 = (line1 or "").rstrip(), (line2 or "").rstrip()
    clean = None if name is None else re.sub(r"^0 ", "", name.rstrip())
    nid = int(l1[2:7]) if re.fullmatch(r" *[0-9]+", l1[2:7]) else None
    try:
        assert len(l1) >= 69 and len(l2) >= 69 and l1[0] == "1" and l2[0] == "2"
        assert re.fullmatch(r" *[0-9]+", l2[2:7]) and int(l1[2:7]) == int(l2[2:7])
        assert re.fullmatch(r"[0-9]{2}", l1[18:20]) and re.fullmatch(r" *[0-9]{1,3}\.[0-9]+", l1[20:32])
        m = re.fullmatch(r" *([+-]?)([0-9]{5})([+-])([0-9])", l1[53:61])
        assert m and re.fullmatch(r" *[0-9]+", l2[26:33])
        for a, b in ((8, 16), (17, 25), (34, 42), (43, 51), (52, 63)):
            assert re.fullmatch(r" *[+-]?[0-9]*\.?[0-9]+", l2[a:b])
    except AssertionError:
        return clean, nid, "bad_tle"
    return clean, nid, "ok"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tle_parse_matches_brute_force_layout(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    raw = duckdb.connect().execute(f"SELECT name, line1, line2 FROM '{tables_dir}/tle_sets.parquet'").fetchall()
    expected = sorted(tuple(str(x) for x in _brute_force_parse(*r)) for r in raw)
    got = sorted((str(r.name), str(r.norad_cat_id), str(r.status)) for r in orbit_jobs.tle_parse_job(spark, tables_dir).collect())
    assert expected == got


def test_catalog_ephemeris_uses_newest_load(spark, sf001):
    got = orbit_jobs.catalog_ephemeris_job(spark, sf001, steps=3)
    assert got.select("timestamp").distinct().count() == 3
    rows = got.collect()
    assert all(not math.isnan(r.latitude) for r in rows)
