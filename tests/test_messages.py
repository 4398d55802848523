import datetime as dt
import json
import math
import re

import duckdb
import pytest
from pyspark.sql import Row

from groundtrack import schemas
from groundtrack.plans import message_jobs

UTC = dt.timezone.utc
KEYS = ["name", "norad_id", "latitude", "longitude", "altitude_km", "timestamp"]
ISO = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _parse_time(text):
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".")[1:].ljust(6, "0")
    off = m.group(4) or "+00:00"
    off = "+00:00" if off == "Z" else off
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{off}")
    except ValueError:
        return None
    return t.astimezone(UTC).replace(tzinfo=None)


def _number(v):
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str):
        try:
            return True, float(v)
        except ValueError:
            return False, None
    return False, None


def brute_force_classify(value):
    """Brute-force statement of the acceptance rules, one message at a time."""
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "invalid_json", None
    if any(k not in obj for k in KEYS):
        return "missing_key", None
    ts = obj["timestamp"]
    instant = _parse_time(ts) if isinstance(ts, str) else None
    if instant is None:
        return "bad_timestamp", None
    nid = obj["norad_id"]
    if isinstance(nid, bool) or not (nid is None or isinstance(nid, int) or (isinstance(nid, str) and re.fullmatch(r"[+-]?[0-9]+", nid))):
        return "bad_value", None
    nid = None if nid is None else int(nid)
    if nid is not None and not (-(2**31) <= nid < 2**31):
        return "bad_value", None
    coords = []
    for k in ("latitude", "longitude", "altitude_km"):
        ok, x = _number(obj[k])
        if not ok:
            return "bad_value", None
        coords.append(x)
    if obj["name"] is not None and not isinstance(obj["name"], str):
        return "bad_value", None
    return None, (obj["name"], nid, *coords, instant)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_rejects_match_brute_force_rules(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    raw = con.execute(f"SELECT topic_partition, msg_offset, value FROM '{tables_dir}/position_messages.parquet'").fetchall()
    expected = {(tp, off): brute_force_classify(v) for tp, off, v in raw}
    decoded = message_jobs.message_decode_job(spark, tables_dir).collect()
    rejects = message_jobs.message_rejects_job(spark, tables_dir).collect()
    assert len(decoded) + len(rejects) == len(raw)
    for r in rejects:
        assert expected[(r.topic_partition, r.msg_offset)][0] == r.reason, (r.reason, bytes(r.payload)[:120])
    for r in decoded:
        reason, values = expected[(r.topic_partition, r.msg_offset)]
        assert reason is None
        got = (r.name, r.norad_id, r.latitude, r.longitude, r.altitude_km, r.timestamp)
        assert all(_same(a, b) for a, b in zip(got, values)), (got, values)
    payloads = {(tp, off): bytes(v) for tp, off, v in raw}
    assert all(bytes(r.payload) == payloads[(r.topic_partition, r.msg_offset)] for r in rejects)


def _messages(spark, payloads):
    rows = [Row(0, i, dt.datetime(2026, 6, 16, tzinfo=UTC), p if isinstance(p, bytes) else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_encode_matches_every_row(spark, sf001):
    encoded = message_jobs.message_encode_job(spark, sf001)
    from groundtrack.sources import tables

    assert encoded.count() == tables.read_positions(spark, sf001).count()
