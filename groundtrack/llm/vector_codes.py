"""Product-quantization codes by exact integer k-means.

Vectors are turned into whole numbers and cut into equal parts. Every part
position has a codebook, refined over a fixed number of rounds; a vector's code
lists its nearest entry per part. All arithmetic is exact, so codes do not
depend on how rows are spread over tasks or on the matrix library.

Distances come from matrix products. To keep those exact in 64-bit floats,
whole numbers are split into limbs so short that no sum of limb products
reaches 2**53; the products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table, stored

#: Largest magnitude of a whole-number component; squared distances then fit 64 bits for up to 64 components.
LARGEST = 2**27


def whole_vectors(rows: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``rows`` with ``vector_col`` as whole numbers floor(scale * x). Null vectors and those with null or non-finite components are left out."""
    value = F.col(vector_col)
    usable = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.coalesce(usable, F.lit(False))).withColumn(
        vector_col, F.transform(value, lambda x: F.floor(x.cast("double") * scale)))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers, by float64 matrix products over limbs of the numbers."""
    bits = (53 - int(a.shape[-1]).bit_length()) // 2

    def limbs(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        shift = 0
        while ((x >= 2**bits) | (x < -(2**bits))).any():
            yield shift, (x & (2**bits - 1)).astype(np.float64)
            x, shift = x >> bits, shift + bits
        yield shift, x.astype(np.float64)

    right = list(limbs(b))
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, x in limbs(a):
        for j, y in right:
            total += (x @ y).astype(np.int64) << (i + j)
    return total


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part position and row: the nearest codebook entry, the first of equally near ones, and its squared distance.

    ``parts`` is (positions, rows, width), ``codebooks`` (positions, entries, width).
    """
    # The square of the part itself is the same for all entries, so it is added after the choice.
    partial = (codebooks**2).sum(2)[:, None, :] - 2 * exact_products(parts, codebooks.transpose(0, 2, 1))
    codes = partial.argmin(2)
    return codes, np.take_along_axis(partial, codes[..., None], 2)[..., 0] + (parts**2).sum(2)


def _parts(vectors: pa.ListArray, count: int, width: int) -> np.ndarray:
    """(positions, rows, width) of a column of vectors; short vectors end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), count * width), np.int64)
    matrix[np.arange(count * width) < sizes[:, None]] = values
    return np.ascontiguousarray(matrix.reshape(len(sizes), count, width).transpose(1, 0, 2))


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; entries without parts stay."""
    count, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per entry and component, whatever the size of the task's input.
        totals, sizes = np.zeros(codebooks.shape, np.int64), np.zeros((count, entries), np.int64)
        for batch in batches:
            parts = _parts(batch.column(0), count, width)
            chosen = nearest_entries(parts, codebooks)[0][:, None, :] == np.arange(entries)[:, None]
            totals += exact_products(chosen.astype(np.int64), parts)
            sizes += chosen.sum(2)
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(codebooks.size), "total": totals.ravel(), "n": np.repeat(sizes.ravel(), width)})

    found = (vectors.select("vector").mapInArrow(sums, "place long, total long, n long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas())
    refined = codebooks.copy()
    refined.reshape(-1)[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found["n"].to_numpy(np.int64)
    return refined


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """(parts, entries, width) codebooks of (id, vector) rows with whole-number components.

    They start as the parts of the vectors with the smallest ids (null ids
    last, equal ids by vector); fewer vectors give fewer entries.
    """
    size, largest = vectors.agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: F.greatest(a, F.abs(x))))).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"components reach {largest}, over {LARGEST}; use a smaller scale")
    first = [x["vector"] for x in vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    codebooks = _parts(pa.array(first, pa.list_(pa.int64())), parts, -(-(size or 0) // parts))
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of ``vectors`` with ``code``, two hex digits per part, and ``error``, their squared distance to what the code stands for, in place of ``vector``."""
    names = [x for x in vectors.columns if x != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(_parts(batch.column("vector"), codebooks.shape[0], codebooks.shape[2]), codebooks)
            digits = codes.T.astype(np.uint8).tobytes().hex()
            size = 2 * len(codebooks)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array([digits[i: i + size] for i in range(0, len(digits), size)], pa.string()),
                 pa.array(errors.sum(0))], [*names, "code", "error"])

    schema = vectors.select(names).schema.add("code", "string").add("error", "long")
    return vectors.select(*names, "vector").mapInArrow(encode, schema)


def compress_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = 4096,
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) per usable vector.

    ``label_error`` sums the errors over all rows of the same label, null
    labels together. ``codebooks_sha256`` is the digest of all codebook
    components as comma-joined decimal numbers. Repeated rows are coded one by
    one. Vectors whose length is no multiple of ``parts`` or below the longest
    one's count as ending in zeros. At most 256 entries fit a code.
    """
    vectors = stored(whole_vectors(rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")),
                                   "vector", scale), "whole-vectors")
    codebooks = learn_codebooks(vectors, parts, entries, rounds)
    coded = stored(encode_vectors(vectors, codebooks), "vector-codes")
    # Stored, so that Spark knows its size when it decides how to join.
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels.withColumnRenamed("label", "same_label"), F.col("label").eqNullSafe(F.col("same_label")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored embeddings, eight parts of sixteen entries each."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
