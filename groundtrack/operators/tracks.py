"""What the stored positions tell about each object's track over time.

An object is a catalog number here, since several objects share names. One
object may hold a large share of all positions, so no step gathers an object's
whole history: rows are first combined per object and stretch of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack.schemas import POSITION_COLUMNS
from groundtrack.session import stored

GAP_LIMIT = dt.timedelta(minutes=10)


def positions_with_type(positions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each position with the object type of its newest catalog entry at or before its time, and that entry's load time.

    Of several records of one load, the smallest type that is not null counts.
    Positions without a number, a time or an earlier entry get nulls. The join
    runs on object and day: for every day with positions, the object's entries
    of that day and the last one before it.
    """
    records = catalog.where("norad_cat_id is not null and fetched_at is not null")
    entries = (records.groupBy(F.col("norad_cat_id").alias("norad_id"), "fetched_at").agg(F.min("object_type").alias("object_type"))
               .groupBy("norad_id").agg(F.sort_array(F.collect_list(F.struct("fetched_at", "object_type"))).alias("entries")))
    day = F.to_date("timestamp").alias("_day")
    days = positions.where("norad_id is not null and timestamp is not null").select("norad_id", day).distinct()
    before = F.filter("entries", lambda x: x["fetched_at"] < F.col("_day").cast("timestamp"))
    within = F.filter("entries", lambda x: F.to_date(x["fetched_at"]) == F.col("_day"))
    # Stored, so that Spark knows the size when it decides how to join.
    candidates = stored(days.join(entries, "norad_id").select("norad_id", "_day", F.concat(F.slice(F.reverse(before), 1, 1), within).alias("_entries")), "catalog-entries")
    entry = F.try_element_at(F.filter("_entries", lambda x: x["fetched_at"] <= F.col("timestamp")), F.lit(-1))
    return (positions.withColumn("_day", day).join(candidates, ["norad_id", "_day"], "left")
            .withColumn("_entry", entry)
            .select(*POSITION_COLUMNS, F.col("_entry.object_type").alias("object_type"), F.col("_entry.fetched_at").alias("catalog_time")))


def tracking_gaps(positions: DataFrame, as_of: dt.datetime, limit: dt.timedelta = GAP_LIMIT) -> DataFrame:
    """Every stretch of more than ``limit`` without a report of an object, up to ``as_of``; a null ``gap_end`` marks one that lasts.

    Positions without a number or time, or after ``as_of``, are ignored. Time
    is cut into slices as long as the limit: no gap fits inside one, so the
    first and last report of each slice are all that is needed.
    """
    length, end = limit // dt.timedelta(microseconds=1), F.unix_micros(F.lit(as_of))
    time = F.unix_micros("timestamp")
    slices = (positions.where(F.col("norad_id").isNotNull() & (F.col("timestamp") <= F.lit(as_of)))
              .groupBy("norad_id", F.floor(time / length).alias("slice")).agg(F.min(time).alias("first"), F.max(time).alias("last")))
    following = F.lead("first").over(Window.partitionBy("norad_id").orderBy("slice"))
    gap = F.coalesce("next", end) - F.col("last")
    return slices.select("norad_id", "last", following.alias("next")).where(gap > length).select(
        "norad_id", F.timestamp_micros("last").alias("gap_start"), F.timestamp_micros("next").alias("gap_end"), (gap / 1_000_000).alias("gap_seconds"))


def _usable() -> Column:
    numbers = F.lit(True)
    for name in ("latitude", "longitude", "altitude_km"):
        numbers = numbers & (F.abs(name) < float("inf"))
    inside = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return F.coalesce(F.col("norad_id").isNotNull() & F.col("timestamp").isNotNull() & numbers & inside, F.lit(False))


def clean_positions(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One position per object and instant, and the rows that cannot be trusted with their ``reason``.

    Reports of one object and instant must agree in place and height; then they
    become one row with the smallest name. Otherwise all of them are set apart
    (``conflict``), as are rows without usable values (``unusable``).
    """
    places = ["latitude", "longitude", "altitude_km"]
    groups = positions.where(_usable()).groupBy("norad_id", "timestamp").agg(
        F.min("name").alias("name"), *(F.min(x).alias(x) for x in places), *(F.max(x).alias(f"_{x}") for x in places))
    agree = F.lit(True)
    for name in places:
        agree = agree & (F.col(name) == F.col(f"_{name}"))
    conflicts = stored(groups.where(~agree).select("norad_id", "timestamp"), "conflicts")
    quarantined = positions.where(~_usable()).select(*POSITION_COLUMNS, F.lit("unusable").alias("reason")).unionByName(
        positions.where(_usable()).join(conflicts, ["norad_id", "timestamp"], "left_semi").select(*POSITION_COLUMNS, F.lit("conflict").alias("reason")))
    return groups.where(agree).select("norad_id", "timestamp", "name", *places), quarantined


def minute_positions(clean: DataFrame, limit: dt.timedelta = GAP_LIMIT) -> DataFrame:
    """Where each object was at every full UTC minute, between reports at most ``limit`` apart.

    ``clean`` holds one position per object and instant. Between two reports,
    height changes evenly and the point moves evenly along the shorter great
    circle. Neighbors are looked up within an object's hour; reports of the
    last minutes before an hour also stand at the start of the next one.
    """
    micros, minute, hour = limit // dt.timedelta(microseconds=1), 60_000_000, 3_600_000_000
    if micros > hour:
        raise ValueError("the limit may be an hour at most")
    time = F.unix_micros("timestamp")
    own = F.floor(time / hour)
    reports = clean.select("norad_id", time.alias("t"), F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"), "altitude_km",
                           "latitude", "longitude", F.explode(F.array_distinct(F.array(own, F.floor((time + micros) / hour)))).alias("hour"))
    order = Window.partitionBy("norad_id", "hour").orderBy("t")
    here = F.floor(F.col("t") / hour) == F.col("hour")
    pairs = reports.select("*", *(F.lead(x).over(order).alias(f"next_{x}") for x in ("t", "lat", "lon", "altitude_km")), here.alias("here"))
    # A pair counts in the hour of its later report; each report alone counts in its own hour.
    joined = (F.col("next_t") - F.col("t") <= micros) & (F.floor(F.col("next_t") / hour) == F.col("hour"))
    first = F.ceil(F.col("t") / minute) * minute
    last = F.when(joined, F.col("next_t") - 1).otherwise(F.col("t"))
    # The start of a pair that reaches over an hour is shown by the pair itself, in the later hour.
    steps = pairs.where(joined | F.col("here")).withColumn("at", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(minute)))))
    steps = steps.where(F.col("here") | (F.col("at") > F.col("t"))).withColumn(
        "share", F.when(F.col("at") > F.col("t"), (F.col("at") - F.col("t")) / (F.col("next_t") - F.col("t"))).otherwise(0.0))

    def point(lat: str, lon: str) -> Column:
        return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))

    def dot(a: Column, b: Column) -> Column:
        return sum((a[i] * b[i] for i in range(3)), F.lit(0.0))

    a, b, side, share = (F.col(x) for x in ("a", "b", "side", "share"))
    steps = steps.withColumns({"a": point("lat", "lon"), "b": point("next_lat", "next_lon")})
    # The part of the later point at right angles to the earlier one gives the direction. Opposite points have none: any will do.
    steps = steps.withColumn("side", F.array(*(b[i] - dot(a, b) * a[i] for i in range(3))))
    opposite = (dot(a, b) < 0) & (dot(side, side) < 1e-30)
    steps = steps.withColumns({
        "arc": F.atan2(F.sqrt(dot(side, side)), dot(a, b)),
        "side": F.when(opposite & (F.abs(a[2]) < 0.9), F.array(-a[1], a[0], F.lit(0.0)))
        .when(opposite, F.array(F.lit(0.0), -a[2], a[1])).otherwise(side)})
    angle, length = share * F.col("arc"), F.sqrt(dot(side, side))
    x, y, z = (F.cos(angle) * a[i] + F.coalesce(F.sin(angle) * F.try_divide(side[i], length), F.lit(0.0)) for i in range(3))
    exact = F.col("at") == F.col("t")
    height = F.col("altitude_km") + share * (F.col("next_altitude_km") - F.col("altitude_km"))
    return steps.select(
        "norad_id", F.timestamp_micros("at").alias("instant"),
        F.when(exact, F.col("latitude")).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))).alias("latitude"),
        F.when(exact, F.col("longitude")).otherwise(F.degrees(F.atan2(y, x))).alias("longitude"),
        F.when(exact, F.col("altitude_km")).otherwise(height).alias("altitude_km"))
