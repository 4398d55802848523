"""Orbit jobs: parse element sets, propagate them, and produce ground tracks
and replayable position messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.operators import catalog as cat
from groundtrack.operators import orbits
from groundtrack.operators.messages import message_encode
from groundtrack.plans import settings
from groundtrack.session import fresh_dir, materialize, use_utc
from groundtrack.sources import tables, topics


def _sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_tle_sets(spark, tables_dir)


def tle_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orbits.tle_parse(_sets(spark, tables_dir))


def propagate_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = settings.PROPAGATE_START,
    step: dt.timedelta = settings.PROPAGATE_STEP,
    steps: int = settings.PROPAGATE_STEPS,
) -> DataFrame:
    """TEME positions of every well-formed set at every grid instant, with a
    status per (set, instant); only ``ok`` rows carry coordinates."""
    parsed = orbits.tle_parse(_sets(spark, tables_dir)).where(F.col("status") == F.lit(orbits.OK)).drop("status")
    keep = ["norad_cat_id", "epoch"]
    coefficients = materialize(orbits.coefficients(parsed, keep))
    grid = orbits.expand_grid(orbits.spread(coefficients), start, step, steps)
    return orbits.propagate(grid, keep + ["instant"]).select(
        "norad_cat_id", "epoch", "instant", "minutes_since_epoch", "status", "x_km", "y_km", "z_km"
    )


def subpoint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subpoints of the TEME vectors of stored positions: each geodetic
    position is turned into its TEME vector at its instant and back, which
    checks the Earth model end to end."""
    use_utc(spark)
    positions = tables.read_positions(spark, tables_dir)
    usable = F.col("timestamp").isNotNull()
    for k in ("latitude", "longitude", "altitude_km"):
        usable = usable & F.col(k).isNotNull() & ~F.isnan(F.col(k))
    vectors = orbits.teme_of_geodetic(positions.where(usable)).select("name", "timestamp", "x_km", "y_km", "z_km")
    located = orbits.subpoint(vectors, instant="timestamp")
    return located.select(
        "name",
        "timestamp",
        F.col("geo_latitude").alias("latitude"),
        F.col("geo_longitude").alias("longitude"),
        F.col("geo_altitude_km").alias("altitude_km"),
    )


def propagation_rejects_job(spark: SparkSession, tables_dir: str, at: dt.datetime = settings.REJECTS_AT) -> DataFrame:
    statuses = orbits.propagation_status(_sets(spark, tables_dir), at)
    return statuses.where(F.col("status") != F.lit(orbits.OK))


def ephemeris_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = settings.EPHEMERIS_START,
    step: dt.timedelta = settings.EPHEMERIS_STEP,
    steps: int = settings.EPHEMERIS_STEPS,
) -> DataFrame:
    """Ground tracks of every usable element set over the grid."""
    return orbits.ground_tracks(orbits.tle_elements(_sets(spark, tables_dir)), start, step, steps)


def catalog_ephemeris_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = settings.EPHEMERIS_START,
    step: dt.timedelta = settings.EPHEMERIS_STEP,
    steps: int = settings.EPHEMERIS_STEPS,
) -> DataFrame:
    """Ground tracks from the newest catalog load's elements."""
    use_utc(spark)
    newest = cat.newest_load(tables.read_catalog(spark, tables_dir))
    return orbits.ground_tracks(orbits.catalog_elements(newest), start, step, steps)


def orbit_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each catalog record from its object's predicted position, over all loads."""
    use_utc(spark)
    return orbits.orbit_changes(tables.read_catalog(spark, tables_dir))


def ephemeris_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A day of ground-track positions encoded as position messages, written
    as text files (one message per line) for replay, and read back."""
    out_dir = out_dir or fresh_dir(spark, "ephemeris-messages")
    topics.write_messages(message_encode(ephemeris_job(spark, tables_dir)), out_dir)
    return topics.read_message_text(spark, out_dir)


def equator_crossings_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = settings.EPHEMERIS_START,
    step: dt.timedelta = settings.EPHEMERIS_STEP,
    steps: int = settings.EPHEMERIS_STEPS,
) -> DataFrame:
    """Ascending equator crossings of every usable element set over the
    ground-track grid: when and at which longitude each set's track crosses
    the equator northward."""
    tracks = orbits.ground_tracks(orbits.tle_elements(_sets(spark, tables_dir)), start, step, steps, with_epoch=True)
    return orbits.equator_crossings(tracks)
