"""Operators over catalog loads (orbital elements per object per load) and
the staged id/name/type records derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import schemas
from groundtrack.functions.timefmt import iso_utc_short
from groundtrack.operators.ordering import with_global_rank
from groundtrack.session import stored

# Records per staging envelope: envelopes stay small whatever the catalog size.
ENVELOPE_RECORDS = 1000

NULL_TYPE_KEY = "null"


class EmptyLoadError(ValueError):
    """A catalog load or staged document without records."""


def require_rows(df: DataFrame, what: str) -> None:
    """Raise when ``df`` has no row; reads at most one row to find out."""
    if df.limit(1).count() == 0:
        raise EmptyLoadError(f"{what} holds no records")


def catalog_ingest(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Shape element records into the twelve catalog columns, bound by name,
    values untouched, every row stamped with the load time ``as_of``."""
    require_rows(records, "catalog load")
    elements = [c for c in schemas.CATALOG_COLUMNS if c != "fetched_at"]
    return records.select(
        *[F.col(c).cast(schemas.CATALOG[c].dataType).alias(c) for c in elements],
        F.lit(as_of).cast("timestamp").alias("fetched_at"),
    )


def with_fetch_date(catalog: DataFrame) -> DataFrame:
    return catalog.select(*schemas.CATALOG_COLUMNS, F.to_date("fetched_at").alias("fetch_date"))


def final_day_snapshots(loads: DataFrame) -> DataFrame:
    """The rows a day-partitioned table holds after applying every load in
    ascending load time, each load replacing its whole UTC day: per day,
    exactly the rows of that day's latest load, repeats kept.

    Computed in one pass instead of replaying loads one by one: the latest
    load time per day is a tiny aggregate (one row per day), and a semi-join
    keeps that load's rows.
    """
    dated = with_fetch_date(loads)
    latest = dated.groupBy("fetch_date").agg(F.max("fetched_at").alias("fetched_at"))
    latest = stored(latest, "latest-loads")
    return dated.join(latest, ["fetch_date", "fetched_at"], "left_semi").select(
        *schemas.CATALOG_COLUMNS, "fetch_date"
    )


def daily_stats(catalog: DataFrame) -> DataFrame:
    """Objects, mean inclination and mean motion per type and UTC load day.
    Types group exactly as stored; null is a group of its own."""
    return catalog.groupBy("object_type", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("total_objects"),
        F.avg("inclination").alias("avg_inclination"),
        F.avg("mean_motion").alias("avg_mean_motion"),
    ).select("object_type", "total_objects", "avg_inclination", "avg_mean_motion", "fetch_date")


def type_distribution(catalog: DataFrame) -> DataFrame:
    """Rows per object type over every snapshot, with each type's share of
    all rows. The grand total is a window over the per-type counts, which
    hold one row per distinct type."""
    counts = catalog.groupBy("object_type").agg(F.count(F.lit(1)).alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return counts.select("object_type", "total", (F.col("total") / grand).alias("share"))


def newest_load(catalog: DataFrame) -> DataFrame:
    """Rows of the load with the greatest load time, repeats kept."""
    newest = catalog.agg(F.max("fetched_at").alias("fetched_at"))
    return catalog.join(F.broadcast(newest), ["fetched_at"], "left_semi")


def staging_envelopes(load: DataFrame, records_per_envelope: int = ENVELOPE_RECORDS) -> DataFrame:
    """Nest a load's (id, name, type) records under its load time, in id
    order, split into envelopes of at most ``records_per_envelope`` records.

    Records are numbered in global id order without a single-task sort, then
    grouped by envelope number, so no envelope grows with the catalog or with
    a repeated id.
    """
    records = load.select(
        "norad_cat_id",
        "object_name",
        "object_type",
        iso_utc_short(F.col("fetched_at")).alias("fetched_at"),
    )
    order = [F.col("norad_cat_id").asc_nulls_last(), F.col("object_name").asc_nulls_last(), F.col("object_type").asc_nulls_last()]
    numbered = with_global_rank(records, order, "_n")
    grouped = numbered.groupBy(((F.col("_n") - 1) / F.lit(records_per_envelope)).cast("long").alias("envelope_seq")).agg(
        F.first("fetched_at").alias("fetched_at"),
        F.sort_array(F.collect_list(F.struct("_n", "norad_cat_id", "object_name", "object_type"))).alias("_recs"),
    )
    return grouped.select(
        "envelope_seq",
        "fetched_at",
        F.transform(
            "_recs",
            lambda r: F.struct(
                r["norad_cat_id"].alias("norad_cat_id"),
                r["object_name"].alias("object_name"),
                r["object_type"].alias("object_type"),
            ),
        ).alias("satellites"),
    )


def staged_records(envelopes: DataFrame) -> DataFrame:
    """Unnest envelopes into one row per record with its 0-based position;
    empty envelopes give no rows."""
    exploded = envelopes.select("envelope_seq", "fetched_at", F.posexplode("satellites").alias("pos", "rec"))
    return exploded.select(
        "envelope_seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("rec.norad_cat_id").alias("norad_cat_id"),
        F.col("rec.object_name").alias("object_name"),
        F.col("rec.object_type").alias("object_type"),
        "fetched_at",
    )


def record_count(envelopes: DataFrame) -> DataFrame:
    """Total records over all envelopes (one row)."""
    return envelopes.agg(F.coalesce(F.sum(F.size("satellites")), F.lit(0)).cast("long").alias("record_count"))


def staging_summary(envelopes: DataFrame, include_names: bool = True) -> DataFrame:
    """One row: the load time of the first envelope, the record count, counts
    by type (null types under ``"null"``), and names in envelope then array
    order, repeats and nulls kept.

    The names list is the only part that grows with the catalog; it is built
    from per-envelope arrays sorted by envelope number. Summaries of very
    large catalogs can leave it out (``include_names=False``, an empty list).
    """
    if include_names:
        names = F.flatten(F.transform(
            F.sort_array(F.collect_list(
                F.struct("envelope_seq", F.transform("satellites", lambda s: s["object_name"]).alias("names"))
            )),
            lambda c: c["names"],
        ))
    else:
        names = F.array().cast("array<string>")
    overall = envelopes.agg(
        F.min_by("fetched_at", "envelope_seq").alias("generated_at"),
        F.coalesce(F.sum(F.size("satellites")), F.lit(0)).cast("long").alias("total_objects"),
        names.alias("object_names"),
    ).select(
        "generated_at",
        "total_objects",
        F.lit(None).cast("map<string,bigint>").alias("by_type"),
        "object_names",
    )
    types = envelopes.select(F.explode("satellites.object_type").alias("object_type"))
    per_type = types.groupBy(F.coalesce("object_type", F.lit(NULL_TYPE_KEY)).alias("k")).agg(F.count(F.lit(1)).alias("v"))
    by_type = per_type.agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("by_type")).select(
        F.lit(None).cast("string").alias("generated_at"),
        F.lit(None).cast("long").alias("total_objects"),
        "by_type",
        F.lit(None).cast("array<string>").alias("object_names"),
    )
    combined = overall.unionByName(by_type)
    return combined.agg(
        F.first("generated_at", ignorenulls=True).alias("generated_at"),
        F.first("total_objects", ignorenulls=True).alias("total_objects"),
        F.coalesce(F.first("by_type", ignorenulls=True), F.create_map().cast("map<string,bigint>")).alias("by_type"),
        F.coalesce(F.first("object_names", ignorenulls=True), F.array().cast("array<string>")).alias("object_names"),
    )


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Objects entering and leaving the catalog from one load to the next.

    One row per load (distinct load time) with the previous load's time and
    the number of catalog numbers added, removed and kept relative to it;
    the first load has no previous load and counts everything as added.
    Catalog numbers are compared as sets, so repeated records count once.
    """
    ids = catalog.select("fetched_at", "norad_cat_id").where(F.col("norad_cat_id").isNotNull()).distinct()
    loads = catalog.select("fetched_at").distinct()
    chain = loads.select(
        "fetched_at", F.lag("fetched_at").over(Window.orderBy("fetched_at")).alias("previous_fetched_at")
    )
    current = ids.join(chain, ["fetched_at"])
    earlier = ids.select(F.col("fetched_at").alias("previous_fetched_at"), "norad_cat_id", F.lit(True).alias("_seen"))
    matched = current.join(earlier, ["previous_fetched_at", "norad_cat_id"], "left")
    per_load = matched.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("_total"), F.count_if(F.coalesce("_seen", F.lit(False))).alias("kept")
    )
    sizes = per_load.select(F.col("fetched_at").alias("previous_fetched_at"), F.col("_total").alias("_previous_total"))
    with_previous = chain.join(per_load, ["fetched_at"], "left").join(sizes, ["previous_fetched_at"], "left")
    return with_previous.select(
        "fetched_at",
        "previous_fetched_at",
        (F.coalesce("_total", F.lit(0)) - F.coalesce("kept", F.lit(0))).cast("long").alias("added"),
        (F.coalesce("_previous_total", F.lit(0)) - F.coalesce("kept", F.lit(0))).cast("long").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )
