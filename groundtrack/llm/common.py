"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.session import fresh_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    A lost executor then costs only a reread, and Spark knows the table's
    size, so it decides itself whether a later join can broadcast it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def blank_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return utf8(text).lower().split()


def hash_words(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """A 64-bit hash per word; ``known`` remembers hashes and is emptied when it grows large."""
    import xxhash

    if len(known) > 500_000:
        known.clear()
    out = []
    for word in words:
        value = known.get(word)
        if value is None:
            value = known[word] = xxhash.xxh3_64_intdigest(word)
        out.append(value)
    return np.array(out, dtype=np.uint64)


def sample_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``rows`` rows chosen by the hash of their key: the same ones on every run."""
    return df.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)


def crc_remainder(key: str, modulus: int):
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def over_columns(frames: Iterator, function) -> Iterator:
    """Apply ``function`` to every non-empty batch."""
    for frame in frames:
        if len(frame):
            yield function(frame)
