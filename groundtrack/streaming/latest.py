"""Each named object's latest position, kept current as positions arrive.

Every name has its own state: its newest time and all positions reported for
that time. An older position that arrives later changes nothing, one with the
same time joins the others. The state lies in the query's checkpoint, grows
with the number of names, and is read from there, so a micro-batch only costs
what it brought. Its split into batches, restarts and the order of arrival do
not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from groundtrack.session import glob_sizes

LATEST = "name string, latitude double, longitude double, altitude_km double, timestamp timestamp"
_PLACE = "latitude double, longitude double, altitude_km double"


def _newest_only(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Only positions that may be the latest leave a task, so a much reported object is not gathered in one."""
    for frame in frames:
        yield frame[frame["time"] == frame.groupby("name")["time"].transform("max")]


def _hold_newest(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    time, places = state.get if state.exists else (None, [])
    before = (time, len(places))
    for frame in frames:
        newest = int(frame["time"].max())
        if time is None or newest >= time:
            places = (list(places) if newest == time else []) + frame.loc[frame["time"] == newest, "place"].tolist()
            time = newest
    if (time, len(places)) != before:
        state.update((time, places))
        yield pd.DataFrame({"name": [key[0]], "time": [time]})


def latest_changes(positions: DataFrame) -> DataFrame:
    """(name, time) of every object whose latest position a micro-batch changed; the positions themselves stay in the state."""
    # Places travel as JSON text, which keeps nulls and NaN apart.
    place = F.to_json(F.struct("latitude", "longitude", "altitude_km"), {"ignoreNullFields": "false"})
    named = positions.where("name is not null and timestamp is not null").select(
        "name", F.unix_micros("timestamp").alias("time"), place.alias("place"))
    return named.mapInPandas(_newest_only, named.schema).groupBy("name").applyInPandasWithState(
        _hold_newest, "name string, time long", "time long, places array<string>", "update", GroupStateTimeout.NoTimeout)


def start_latest_positions(positions: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Keep the latest positions of a stream of positions; ``read_latest_positions`` shows them."""
    writer = latest_changes(positions).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_latest_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest positions as of the last finished micro-batch; ties and repeated positions are all there."""
    if not glob_sizes(spark, f"{checkpoint}/commits/[0-9]*"):
        return spark.createDataFrame([], LATEST)
    held = spark.read.format("statestore").load(checkpoint).select("key.name", "value.groupState.*")
    place = F.from_json("place", _PLACE)
    return held.select("name", "time", F.explode("places").alias("place")).select("name", "time", place.alias("at")).select(
        "name", "at.*", F.timestamp_micros("time").alias("timestamp"))
