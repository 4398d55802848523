"""groundtrack: satellite and debris tracking analytics on Spark.

The package is a set of DataFrame -> DataFrame operators plus the jobs that
wire them to stored tables:

* ``operators`` -- pure transformations (positions, catalog, messages, orbits).
* ``functions`` -- column-expression building blocks (rounding, ISO time,
  TLE fields, SGP4, geodesy, display curves).
* ``sources`` -- reading and writing tables, documents and message topics.
* ``streaming`` -- Structured Streaming ingest and live views.
* ``plans`` -- end-to-end jobs of ``(spark, tables_dir)`` over the standard
  table layout (``<tables_dir>/<table>.parquet``).
"""

__all__ = ["schemas", "session"]
