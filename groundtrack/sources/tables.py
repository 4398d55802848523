"""Stored tables: declared-schema scans and the two partitioned tables.

Layout of a tables folder: one Parquet dataset per table,
``<tables_dir>/<table>.parquet``. Reads always bind a declared schema by
column name, so Parquet filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundtrack import schemas
from groundtrack.session import is_dir, path_exists

CATALOG_TABLE = "catalog_loads"
POSITIONS_TABLE = "sat_positions"
TLE_TABLE = "tle_sets"
MESSAGES_TABLE = "position_messages"
STAGING_TABLE = "staging_docs"
POSITION_LOG_TABLE = "position_log"


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, table))


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSITIONS_TABLE, schemas.POSITION)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_TABLE, schemas.CATALOG)


def read_tle_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TLE_TABLE, schemas.TLE)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES_TABLE, schemas.MESSAGE)


def read_staging_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGING_TABLE, schemas.STAGING_ENVELOPE)


def read_position_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSITION_LOG_TABLE, schemas.POSITION_LOG)


def scan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only the requested columns, in the requested order. Column pruning
    then limits the Parquet read to exactly these."""
    return df.select(*columns)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_column: str) -> DataFrame:
    """Create an empty partitioned Parquet table at ``path`` unless one exists;
    existing rows are kept. Returns the table as stored."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        empty.write.mode("errorifexists").partitionBy(partition_column).parquet(path)
    return spark.read.schema(schema).parquet(path)


def ensure_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    return ensure_table(spark, path, schemas.CATALOG_TABLE, "fetch_date")


def write_load(rows: DataFrame, path: str, load: str, *partitions: str) -> None:
    """Write ``rows`` to the table at ``path`` as the load named ``load``.

    The load's name is the last partition level. Writing a load again replaces
    it alone, which makes a repeated write harmless.
    """
    (
        rows.withColumn("load", F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "load")
        .parquet(path)
    )


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_TABLE).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a file stream with a declared schema. A table
    stored as a folder streams every file that lands in it; a table stored
    as a single file streams through its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" in path or is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
