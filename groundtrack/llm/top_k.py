"""Exact top-k search by distributed histogram selection.

Every query is scored against every row, one block of queries and one block of
rows at a time. Score histograms, summed over all blocks, first find the wide
bin that holds each query's k-th best score, then that score itself. A last
pass keeps the scores from there up; equal scores go to the smaller id.

A block reports only bins from its own k-th best score upwards: the global
k-th best is never lower, so the histograms stay exact where they matter and
no block reports more than k rows per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table, stored

BLOCK_ROWS = 1024
COARSE_BITS = 10


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vector) with components floor(scale * x). Null vectors and those with null or non-finite components are left out."""
    value = F.col(vector_col)
    usable = value.isNotNull() & (F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def _blocks(rows: DataFrame, ids: str, matrix: str) -> DataFrame:
    """Rows packed into matrices of at most BLOCK_ROWS vectors, one dimension each."""

    def pack(frames):
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at: at + BLOCK_ROWS]
                    yield pd.DataFrame({"width": [size], ids: [part["id"].to_numpy(np.int64).tobytes()],
                                        matrix: [np.stack(part["vector"].to_list()).astype(np.float64).tobytes()]})

    return rows.mapInPandas(pack, f"width int, {ids} binary, {matrix} binary")


def _scan(pairs: DataFrame, k: int, report: Callable, schema: str) -> DataFrame:
    """Score each pair of blocks and report the k best of every query in it (all ties broken by id)."""

    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                query_ids, row_ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.row_ids, np.int64)
                order = np.argsort(row_ids, kind="stable")
                row_ids = row_ids[order]
                queries = np.frombuffer(row.queries).reshape(len(query_ids), row.width)
                scores = queries @ np.frombuffer(row.rows).reshape(len(row_ids), row.width)[order].T
                scores[query_ids[:, None] == row_ids[None, :]] = -np.inf
                # Rows stand in id order, so a stable order by falling score breaks ties by id.
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({"query_id": np.repeat(query_ids, best.shape[1]), "id": row_ids[best].ravel(),
                                      "score": np.take_along_axis(scores, best, 1).ravel()})
                yield report(found[np.isfinite(found["score"])].astype({"score": np.int64}))

    return pairs.mapInPandas(run, schema)


def _pairs(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of queries beside every block of rows of equal width; each pair is one bounded task input.

    Row blocks are dealt over salts and query blocks repeated for each, so that
    the pairs spread over tasks even when Spark shuffles both sides.
    """
    spark = rows.sparkSession
    salts = max(8, 2 * spark.sparkContext.defaultParallelism)
    # Stored with the repeats, so that Spark knows their true size when it decides on a broadcast.
    query_blocks = stored(_blocks(queries, "query_ids", "queries").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), "top-k-queries")
    row_blocks = stored(_blocks(rows, "row_ids", "rows").withColumn(
        "salt", F.pmod(F.xxhash64("row_ids"), F.lit(salts)).cast("int")), "top-k-rows")
    partitions = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return row_blocks.repartition(partitions).join(query_blocks, ["width", "salt"])


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k rows of highest inner product per query, itself left out.

    Both sides hold (id, vector) with whole-number components. Only vectors of
    one length are compared. Queries with fewer than k rows get them all.
    """
    pairs = _pairs(queries, rows)

    def coarse(found: pd.DataFrame) -> pd.DataFrame:
        return found.assign(bin=found["score"] // 2**COARSE_BITS).groupby(["query_id", "bin"]).size().reset_index(name="n")

    def holding_kth(histogram: DataFrame, value: str) -> DataFrame:
        """Per query, the highest value with at least k scores from there up, or the lowest there is."""
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc(value)))
        return (histogram.groupBy("query_id", value).agg(F.sum("n").alias("n")).withColumn("above", above)
                .groupBy("query_id").agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col(value))), F.min(value)).alias(value)))

    bins = holding_kth(_scan(pairs, k, coarse, "query_id long, bin long, n long"), "bin")
    scored = stored(_scan(pairs, k, lambda found: found, "query_id long, id long, score long")
                    .join(bins, "query_id").where(F.shiftright("score", COARSE_BITS) >= F.col("bin")).drop("bin"), "top-k-tail")
    limits = holding_kth(scored.groupBy("query_id", "score").agg(F.count("*").alias("n")), "score")
    kept = scored.join(limits.withColumnRenamed("score", "least"), "query_id").where("score >= least")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best rows for every vector whose id is divisible by 50, against all other vectors."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return exact_top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")
