"""Sharding by extendible hashing.

A directory indexed by the leading bits of a key's hash starts as one bucket.
Only buckets above the byte limit split, on one more bit, until each fits. Rows
of one key stay together, wherever they come from, unless that key alone is
above the limit: behind the key's bits, the hash goes on with bits of the whole
row. Every step works on sums per hash prefix; the rows themselves move once,
when the shards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table, stored
from groundtrack.session import fresh_dir

SHARD_BYTES = 64 * 2**20
#: Prefix bits added to the directory per pass over the rows still in oversized buckets.
STEP_BITS = 12
HASH_BITS = 60
KEY_BITS = 40
#: Columns that are added to the rows.
ADDED = ("n_bytes", "depth", "shard", "shard_bytes")


def _prefix(bits: int) -> Column:
    """The first bits of the hash; the row's own part is read only where the key's bits do not suffice."""
    if bits <= KEY_BITS:
        return F.shiftright("by_key", KEY_BITS - bits)
    return F.shiftleft("by_key", bits - KEY_BITS) + F.shiftright("by_row", HASH_BITS - bits)


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """The rows with n_bytes, depth, shard and shard_bytes: the bucket of each row, named by its hash prefix.

    Equal rows that together exceed the limit are counted off into shards of
    their own, named by depths above the hash's bits. A row larger than the
    limit gets a shard of its own. Null keys are a key of their own, null sizes count as 0,
    and an empty table has no shards. Columns of the rows named like an added
    one get a trailing underscore.
    """
    content = F.struct(*[F.col(f"`{x}`").alias(f"{x}_" if x in ADDED else x) for x in rows.columns])
    by_key, by_row = (F.shiftrightunsigned(x, 64 - bits) for x, bits in (
        (F.xxhash64(F.col(f"`{key}`")), KEY_BITS), (F.xxhash64(*[F.col(f"`{x}`") for x in rows.columns]), HASH_BITS - KEY_BITS)))
    hashed = rows.select(content.alias("content"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), by_key.alias("by_key"), by_row.alias("by_row"))
    leaves, active, depth, oversized = None, hashed.drop("content"), 0, None
    while depth < HASH_BITS:
        # Sums at the deepest prefix of this pass, rolled up to every depth in between.
        deepest = min(depth + STEP_BITS, HASH_BITS)
        cells = active.groupBy(_prefix(deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        levels = (cells.select("*", F.explode(F.sequence(F.lit(depth + (depth > 0)), F.lit(deepest))).alias("depth"))
                  .withColumn("shard", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)"))
                  .groupBy("depth", "shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows")))
        levels = stored(levels.withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)), "shard-levels")
        # A bucket stands where it fits and the one it was split from did not.
        parents = levels.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent"))
        fitting = levels.where("fits").withColumn("parent", F.shiftright("shard", 1))
        found = fitting.join(parents, ["depth", "parent"], "left_semi")
        top = fitting.where(F.col("depth") == depth + (depth > 0))
        found = (found.where(F.col("depth") > depth + (depth > 0)).unionByName(top)).select("depth", "shard", "shard_bytes")
        leaves = found if leaves is None else leaves.unionByName(found)
        oversized = levels.where((F.col("depth") == deepest) & ~F.col("fits")).select(F.col("shard").alias("cell"))
        if oversized.isEmpty():
            break
        active = active.withColumn("cell", _prefix(deepest)).join(oversized, "cell", "left_semi").drop("cell")
        depth = deepest
    leaves = stored(leaves, "shard-directory")
    depths = sorted(row[0] for row in leaves.select("depth").distinct().collect()) or [0]
    candidates = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("shard")) for d in depths])
    assigned = hashed.select("content", "n_bytes", F.inline(candidates)).join(leaves, ["depth", "shard"])
    if depth == HASH_BITS:
        # Nothing tells equal rows apart, so each kind is counted and written out again by number.
        kinds = (hashed.withColumn("cell", _prefix(HASH_BITS)).join(oversized, "cell", "left_semi")
                 .groupBy("content", "n_bytes", F.col("cell").alias("shard")).agg(F.count("*").alias("n")))
        room = F.greatest(F.floor(F.lit(limit) / F.col("n_bytes")), F.lit(1))
        numbered = kinds.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / room))))
        numbered = numbered.repartition("shard", "part")
        held = F.least(room, F.col("n") - F.col("part") * room)
        assigned = assigned.unionByName(numbered.select(
            "content", "n_bytes", (HASH_BITS + 1 + F.col("part")).cast("int").alias("depth"), "shard", (held * F.col("n_bytes")).alias("shard_bytes"),
            held.alias("held")).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "held"))).drop("held", "copy"))
    return assigned.select("content.*", "n_bytes", "depth", "shard", "shard_bytes")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards``, each shard as one file in a folder ``depth=.../shard=...``.

    There are as many tasks as shards, so a task's work does not grow with the data.
    """
    shards = assigned.select("depth", "shard").distinct().count()
    assigned.repartition(max(shards, 1), "depth", "shard").write.option("maxRecordsPerFile", 0).partitionBy("depth", "shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into shards by the UTF-8 size of their texts, and list what each shard holds."""
    assigned = assign_shards(read_table(spark, tables_dir, "documents"), "doc_id", F.octet_length("text"))
    path = fresh_dir(spark, "document-shards")
    write_shards(assigned, path)
    return spark.read.schema(assigned.schema).parquet(path).select("doc_id", "n_bytes", "depth", "shard", "shard_bytes")
