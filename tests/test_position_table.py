"""One position table and its views through appends, ingest, retention and restarts."""

import datetime as dt
import json
import os
import tempfile

import pytest
from groundtrack.schemas import MESSAGE, POSITION
from groundtrack.sources import tables
from groundtrack.streaming import latest, live

UTC = dt.timezone.utc


def _positions(spark, *rows):
    # Made-up positions: (name, day of June, hour).
    return spark.createDataFrame(
        [(name, 1, 10.0, 20.0, 400.0, day and dt.datetime(2026, 6, day, hour, tzinfo=UTC)) for name, day, hour in rows], POSITION)


def _publish(spark, topic, first_offset, *rows):
    # Made-up messages; a row that is no tuple is sent as it is.
    values = [json.dumps({"name": r[0], "norad_id": 1, "latitude": 10.0, "longitude": 20.0, "altitude_km": 400.0,
                          "timestamp": f"2026-06-{r[1]:02d}T{r[2]:02d}:00:00+00:00"}) if isinstance(r, tuple) else r for r in rows]
    now = dt.datetime(2026, 6, 17, tzinfo=UTC)
    spark.createDataFrame([(0, first_offset + i, now, bytearray(v.encode())) for i, v in enumerate(values)], MESSAGE).write.mode(
        "append").parquet(topic)


def _names(df):
    return sorted(row["name"] for row in df.collect())


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash before the last commit would."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")


def test_latest_positions_over_restarts_and_late_arrivals(spark):
    """Ties join over batches, older positions that come later replace nothing, nulls and NaN stay apart."""
    work = tempfile.mkdtemp(prefix="latest-")
    noon, later = dt.datetime(2026, 6, 16, 12, tzinfo=UTC), dt.datetime(2026, 6, 16, 12, 0, 0, 1, tzinfo=UTC)
    # Made-up positions, one list per delivery.
    deliveries = [[("a", None, noon), ("b", 1.5, later), (None, 1.0, later), ("a", 1.0, None)], [("a", float("nan"), noon), ("b", 9.0, noon)],
                  [("a", None, noon), ("A", 3.0, noon)], [("b", 0.1 + 0.2, later)]]
    wanted = sorted([("a", None), ("a", "nan"), ("a", None), ("b", 1.5), ("A", 3.0), ("b", 0.1 + 0.2)], key=str)
    assert latest.read_latest_positions(spark, f"{work}/cp").count() == 0
    for i, rows in enumerate(deliveries):
        spark.createDataFrame([(name, i, value, value, value, time) for name, value, time in rows], POSITION).coalesce(1).write.mode("append").parquet(f"{work}/in")
        latest.start_latest_positions(live.position_stream(spark, f"{work}/in"), f"{work}/cp").awaitTermination()
        if i == 1:
            _forget_last_commit(f"{work}/cp")
    found = latest.read_latest_positions(spark, f"{work}/cp").collect()
    assert sorted(((x["name"], "nan" if x["latitude"] != x["latitude"] else x["latitude"]) for x in found), key=str) == wanted


class Stopped(Exception):
    pass
