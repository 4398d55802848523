"""The maintenance sequence: stage the newest catalog load, gate on it being
non-empty, summarize it, and trim the position log to the last 24 hours.

Steps run one at a time, in that order; a failing step raises and nothing
after it runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.functions.timefmt import iso_offset, parse_iso
from groundtrack.operators import catalog as cat
from groundtrack.operators.positions import retention_cutoff
from groundtrack.sources import documents


class UnparseableTimeError(ValueError):
    """A position-log entry whose time is missing, offset-less or invalid."""


def stage_newest_load(catalog: DataFrame, staging_path: str) -> None:
    """Overwrite the staging document with the newest load's records."""
    documents.write_staging(cat.staging_envelopes(cat.newest_load(catalog)), staging_path)


def nonempty_gate(spark: SparkSession, staging_path: str) -> int:
    """Number of staged records; raises when the document is missing or
    holds none, which stops the steps after it."""
    envelopes = documents.read_staging(spark, staging_path)
    count = cat.record_count(envelopes).first()["record_count"]
    if not count:
        raise cat.EmptyLoadError(f"staging document {staging_path} holds no records")
    return int(count)


def summarize_staging(spark: SparkSession, staging_path: str, summary_path: str) -> DataFrame:
    """Overwrite the summary document and return it as read back."""
    summary = cat.staging_summary(documents.read_staging(spark, staging_path))
    documents.write_summary(summary, summary_path)
    return documents.read_summary(spark, summary_path)


@dataclass(frozen=True)
class TrimResult:
    removed: int
    remaining: int
    survivors: DataFrame | None


def trim_position_log(spark: SparkSession, log_path: str, as_of: dt.datetime) -> TrimResult:
    """Keep log entries strictly newer than ``as_of`` - 24 h (offsets
    applied; future entries stay) and put them in place of the log.

    Every time is validated first: one missing, offset-less or unparseable
    time raises before anything is written. The survivors are written to a
    new folder and swapped in only after that write succeeded. A missing log
    is a no-op.
    """
    if not documents.exists(spark, log_path):
        return TrimResult(0, 0, None)
    log = documents.read_position_log(spark, log_path)
    instant = parse_iso(F.col("timestamp"))
    usable = instant.isNotNull() & (iso_offset(F.col("timestamp")) != "")
    keep = instant > F.lit(retention_cutoff(as_of))
    checks = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(usable, F.lit(False))).alias("bad"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("remaining"),
    ).first()
    if checks["bad"]:
        raise UnparseableTimeError(f"{checks['bad']} position-log entries have no usable ISO-8601 time with offset")
    fresh = f"{log_path}.writing-{uuid.uuid4().hex}"
    documents.write_position_log(log.where(keep), fresh)
    documents.swap_in(spark, fresh, log_path)
    survivors = documents.read_position_log(spark, log_path)
    return TrimResult(checks["rows"] - checks["remaining"], checks["remaining"], survivors)


def run_maintenance(
    spark: SparkSession,
    catalog: DataFrame,
    staging_path: str,
    summary_path: str,
    log_path: str,
    as_of: dt.datetime,
) -> DataFrame:
    """Run the four steps and return the summary with the trim counts."""
    stage_newest_load(catalog, staging_path)
    nonempty_gate(spark, staging_path)
    summary = summarize_staging(spark, staging_path, summary_path)
    trimmed = trim_position_log(spark, log_path, as_of)
    return summary.select(
        "generated_at",
        "total_objects",
        "by_type",
        "object_names",
        F.lit(trimmed.removed).cast("long").alias("removed"),
        F.lit(trimmed.remaining).cast("long").alias("remaining"),
    )
