"""Gap-free 1-based row numbers over a global order, without funnelling the
rows through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
partition. Here the rows are range-partitioned and sorted by Spark, each row
is tagged with its partition and place inside it, the table is materialized
so the tags are stable, and per-partition row counts (one small row per
partition) give each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack.session import materialize

_LOW_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    )
    # One row per partition: a bounded side table.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("int")
    )
    return ranked.drop("_mid", "_part", "_local", "_offset")
