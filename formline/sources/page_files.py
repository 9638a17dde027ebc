"""Readers for archives stored as one ``KIND/KEY.bin`` file per page."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_extract, substr

from formline.operators.relational import create_local_df
from formline.operators.skew import repartition_for_fan_out
from formline.schemas import TEXT, schema
from formline.sources import storage
from formline.sources.outputs import Outputs

# Spark's file sources skip files and folders matching this pattern, as well as empty files.
_HIDDEN_PATH_PATTERN = r"/[._]|\._COPYING_/"


def _read_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hidden and empty page files that Spark skips.

    Subfolders are listed in parallel, then the matching paths are repartitioned for reading.
    """
    uri = quote(folder, safe=":/")

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for subfolder in (
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            selector = pyarrow.fs.FileSelector(root + subfolder, recursive=True)
            for entry in fs.get_file_info(selector):
                path = entry.path[len(root) :]
                is_page = entry.is_file and path.endswith(".bin")
                if is_page and (
                    entry.size == 0 or re.search(_HIDDEN_PATH_PATTERN, path)
                ):
                    yield pa.record_batch({"path": [path]})

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for path in (name for batch in batches for name in batch["path"].to_pylist()):
            with fs.open_input_file(root + path) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    subfolders = [
        (path[len(folder) :],) for path in storage.list_subfolders(spark, folder)
    ]
    paths = repartition_for_fan_out(
        create_local_df(spark, subfolders, schema(path=TEXT)), ["path"]
    ).mapInArrow(list_files, "path string")
    return repartition_for_fan_out(paths, ["path"]).mapInArrow(
        read_files, "path string, content binary"
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.bin`` file in the subfolders as ``kind``, ``page_key`` and raw ``content``."""
    folder = storage.qualify_path(spark, folder)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = substr("path", lit(len(folder) + 1)).alias("path")
    files = (
        reader.load(folder, pathGlobFilter="*.bin")
        .select(relative_path, "content")
        .filter((length("content") > 0) & ~col("path").rlike(_HIDDEN_PATH_PATTERN))
        .unionByName(_read_hidden_files(spark, folder))
    )
    path_pattern = r"([^/]+)/([^/]+)\.bin\z"
    return files.select(
        regexp_extract("path", path_pattern, 1).alias("kind"),
        regexp_extract("path", path_pattern, 2).alias("page_key"),
        "content",
    )


def import_page_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Compact a folder of small page files into a ``pages`` table with a few large files."""
    return Outputs(spark, out_dir).save(
        pages=read_page_files(spark, folder).hint("rebalance")
    )[0]
