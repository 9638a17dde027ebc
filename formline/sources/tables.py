"""Readers for the raw tables and label dictionaries in a data folder."""

from __future__ import annotations

import json
import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from formline.functions.codes import Codebook
from formline.operators.ranking import with_row_number
from formline.operators.relational import (
    collect_at_most,
    require_columns,
    strip_header_spaces,
)
from formline.schemas import RAW_TABLES, RESULT_HEADERS, RUN_HEADERS
from formline.sources import storage
from formline.sources.tsv import read_tsv

logger = logging.getLogger(__name__)

# Dictionaries are inlined into query plans, so they must stay small.
MAX_LABELS = 10_000
CODEBOOK_FILE = "code_labels.json"

_HEADER_ALIASES = {
    "race_entries": {"race_date": "date"},
    "race_results": RESULT_HEADERS,
    "horse_runs": RUN_HEADERS,
    "horse_runs_refresh": RUN_HEADERS,
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return any(
        storage.exists(spark, f"{data_dir}/{name}.{ext}") for ext in ("parquet", "tsv")
    )


def raw_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to ``NAME.parquet`` in the data folder, falling back to ``NAME.tsv``."""
    for ext in ("parquet", "tsv"):
        if storage.exists(spark, path := f"{data_dir}/{name}.{ext}"):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.tsv")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from Parquet or TSV using its declared schema."""
    path = raw_table_path(spark, data_dir, name)
    if path.endswith(".tsv"):
        return read_raw_tsv(spark, path, name)
    return storage.read_snapshot(spark, path, RAW_TABLES[name])


def check_raw_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate that the table exists and has the required columns.

    The Parquet reader would otherwise silently fill missing columns with nulls.
    """
    path = raw_table_path(spark, data_dir, name)
    if path.endswith(".tsv"):
        _resolve_columns(read_tsv(spark, path), path, name)
    else:
        require_columns(
            storage.read_snapshot(spark, path), RAW_TABLES[name].names, path
        )


def _resolve_columns(raw_df: DataFrame, path: str, name: str) -> DataFrame:
    header_to_column = {
        header: column for column, header in _HEADER_ALIASES.get(name, {}).items()
    }
    df = strip_header_spaces(raw_df).withColumnsRenamed(header_to_column)
    required_cols = [
        column
        for column in RAW_TABLES[name].names
        if column not in ("line_id", "scraped_at")
    ]
    require_columns(df, required_cols, path)
    return df if "scraped_at" in df.columns else df.withColumn("scraped_at", lit(None))


def read_raw_tsv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read TSV files as the raw table ``name``.

    Columns are matched by name or by the source pages' Japanese header, in any order; extra
    columns are ignored. If ``line_id`` is missing, rows are numbered by file path and then by
    position in the file. If ``scraped_at`` is missing, it is set to null.
    """
    # Spark reads files in arbitrary order, but reads the rows within each block sequentially.
    sort_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    schema = RAW_TABLES[name]
    raw_df = read_tsv(spark, path)
    casts = {field.name: col(field.name).cast(field.dataType) for field in schema}
    if "line_id" not in casts or "line_id" in raw_df.columns:
        return _resolve_columns(raw_df, path, name).select(*casts.values())
    del casts["line_id"]
    df = _resolve_columns(raw_df.withColumns(sort_cols), path, name).select(
        *casts.values(), *sort_cols
    )
    return with_row_number(df, list(sort_cols), "line_id").select(schema.names)


def codebook_from_table(labels: DataFrame) -> Codebook:
    """Build a codebook from rows of ``entry_no``, ``dict_name``, ``label_text`` and ``code``."""
    rows = collect_at_most(labels, MAX_LABELS)
    if any(None in row for row in rows):
        raise ValueError(f"Every label needs all of {', '.join(labels.columns)}")
    dictionaries: dict[str, dict[str, int]] = {}
    for row in sorted(rows, key=lambda row: row.entry_no):
        dictionaries.setdefault(row.dict_name, {}).setdefault(row.label_text, row.code)
    return Codebook(dictionaries)


def codebook_from_json(spark: SparkSession, folder: str) -> Codebook:
    """Build a codebook from ``NAME.json`` label-to-code mappings, preserving key order."""
    paths = storage.glob(spark, f"{folder}/*.json")
    if not paths:
        raise FileNotFoundError(f"{folder} holds no JSON dictionary")
    return Codebook(
        {
            PurePosixPath(path).stem: json.loads(storage.read_text(spark, path))
            for path in paths
        }
    )


def read_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    """Read ``code_labels`` in any supported format, falling back to the built-in codebook."""
    if storage.exists(spark, f"{data_dir}/code_labels"):
        return codebook_from_json(spark, f"{data_dir}/code_labels")
    if has_table(spark, data_dir, "code_labels"):
        return codebook_from_table(read_raw_table(spark, data_dir, "code_labels"))
    if storage.exists(spark, f"{data_dir}/{CODEBOOK_FILE}"):
        return Codebook(
            json.loads(storage.read_text(spark, f"{data_dir}/{CODEBOOK_FILE}"))
        )
    logger.warning("%s holds no code_labels; using the built-in dictionaries", data_dir)
    return Codebook.default()
