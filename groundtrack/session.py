"""Session settings, shared storage locations and stored intermediates.

Jobs keep every intermediate they write under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster). Only a local-mode
session without that setting gets a private folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC instants; render and parse them so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session; only a local-mode session without the setting gets
    a fresh private folder of its own.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_KEY, None) or (current.get() if current.isDefined() else None)
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs"
            )
        root = tempfile.mkdtemp(prefix="groundtrack-")
    if not current.isDefined():
        context.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on file systems that support it (HDFS, local)."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not move {src} to {dst}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A whole small file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, data: bytes) -> bool:
    """Create a small file whole or not at all; False if ``path`` exists already.

    The data is written beside it first. Of several writers of one path, only
    one succeeds on file systems whose rename is atomic.
    """
    folder, _, name = path.rpartition("/")
    fs, draft = _fs(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(data)
    stream.close()
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    options = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    no_overwrite = context._gateway.new_array(options, 1)
    no_overwrite[0] = options.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    try:
        files.rename(draft, jvm.org.apache.hadoop.fs.Path(path), no_overwrite)
        return True
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursive delete; callers only pass folders they created in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def glob_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Path and size in bytes of every file that matches ``pattern``."""
    fs, hpath = _fs(spark, pattern)
    return {s.getPath().toString(): s.getLen() for s in fs.globStatus(hpath) or []}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Cuts lineage so that a lost executor recomputes from shared storage, not
    from the start of the job.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint folder and read it back.

    Spark then knows its size in bytes and decides itself whether a join can
    broadcast it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
