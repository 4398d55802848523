"""JSON documents of the maintenance run: the staging document, the summary
document and the position log.

All are JSON Lines folders read with declared schemas. Replacing a document
writes the new version to a fresh sibling folder first and swaps it in only
after the write succeeded, so a failed run leaves the previous version
readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from groundtrack import schemas
from groundtrack.session import path_exists, rename_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a document at ``path``. One that a stopped job had just moved aside is put back first."""
    if not path_exists(spark, path) and path_exists(spark, f"{path}.previous"):
        rename_path(spark, f"{path}.previous", path)
    return path_exists(spark, path)


def swap_in(spark: SparkSession, new_path: str, path: str) -> str | None:
    """Move ``new_path`` to ``path``. An existing version is moved aside
    (``<path>.replaced-<id>``) rather than deleted; its name is returned."""
    aside = f"{path}.replaced-{uuid.uuid4().hex}"
    if not exists(spark, path):
        rename_path(spark, new_path, path)
        return None
    if path_exists(spark, f"{path}.previous"):
        # Left by a job that stopped after its new version was in place.
        rename_path(spark, f"{path}.previous", f"{aside}-earlier")
    rename_path(spark, path, f"{path}.previous")
    try:
        rename_path(spark, new_path, path)
    finally:
        exists(spark, path)
    rename_path(spark, f"{path}.previous", aside)
    return aside


def replace_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as the new JSON Lines document at ``path``."""
    spark = df.sparkSession
    staging = f"{path}.writing-{uuid.uuid4().hex}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(staging)
    swap_in(spark, staging, path)


def write_staging(envelopes: DataFrame, path: str) -> None:
    replace_json(envelopes.orderBy("envelope_seq"), path)


def read_staging(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Staging envelopes, one row per JSON line (or per document with
    ``multi_line``). Raises FileNotFoundError for a missing document."""
    if not exists(spark, path):
        raise FileNotFoundError(f"staging document {path} is missing")
    return spark.read.schema(schemas.STAGING_ENVELOPE).option("multiLine", multi_line).json(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """The summary is one row, so it is written as one file."""
    replace_json(summary, path, single_file=True)


def read_summary(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The summary document; ``multi_line`` reads an indented document."""
    return spark.read.schema(schemas.SUMMARY).option("multiLine", multi_line).json(path)


def read_position_log(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Log entries, one per JSON line; with ``multi_line`` a file holding one
    JSON array yields one row per array element."""
    return spark.read.schema(schemas.POSITION_LOG).option("multiLine", multi_line).json(path)


def write_position_log(entries: DataFrame, path: str) -> None:
    """Write log entries as a new JSON Lines log at ``path`` (which must not
    exist yet)."""
    entries.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
