"""Helpers for the cluster file system, Parquet snapshots and materialized intermediate tables."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64
from pyspark.sql.types import StructType

from formline.operators.relational import union_all
from formline.session import run_concurrently

logger = logging.getLogger(__name__)

# Spark writes this file last, so its presence means the write completed.
SUCCESS_MARKER = "_SUCCESS"
ALWAYS_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a success marker from a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return content_digest(files.select("path", "length", "modificationTime"))


def content_digest(*dfs: DataFrame) -> str:
    """Compute a digest of the DataFrames' rows, independent of row order and file layout."""

    def hash_rows(index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to capture which columns are null.
        row_hash = xxhash64(lit(index), *df.columns, *map(isnull, df.columns))
        return df.select(row_hash.cast("decimal(20)").alias("hash"))

    (total,) = union_all(starmap(hash_rows, enumerate(dfs))).agg(F.sum("hash")).first()
    return f"{int(total or 0) % 2**64:016x}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising if the destination already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path):
        raise FileExistsError(f"{new_path} exists already")
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created at a new path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return [status.getPath().toString() for status in statuses if status.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formline-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_shared_root(spark)}/formline-{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder on shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = new_shared_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (tracked_folders := _scoped_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            delete_folder(spark, folder)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new shared output path."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    folder = new_shared_path(spark, "output")
    logger.info("No output folder was given; writing to %s", folder)
    return folder


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet, overwriting any existing snapshot."""
    writer = df.write.mode("overwrite").options(**ALWAYS_MARK_SUCCESS)
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, preserving values and types."""
    write_snapshot(df, path)
    return read_snapshot(df.sparkSession, path, df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a folder from :func:`create_scratch_folder` and truncate its lineage.

    Like a checkpoint, the result is computed once and survives executor loss. Using Parquet also
    enables downstream column pruning and lets Spark choose join strategies by actual size.
    """
    return snapshot(df, create_scratch_folder(df.sparkSession))


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Like :func:`materialize`, but write several DataFrames concurrently to use idle cores."""
    spark = dfs[0].sparkSession
    # Create the folders on the calling thread so that its scratch scope cleans them up.
    writes = [partial(snapshot, df, create_scratch_folder(spark)) for df in dfs]
    return run_concurrently(spark, *writes)


def checkpointed(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use a checkpoint to preserve partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_root(df.sparkSession))
    return df.checkpoint()
