"""Job output folders. These follow the data folder layout, so other jobs can use them as input."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formline.functions.codes import Codebook
from formline.session import run_concurrently
from formline.sources import storage
from formline.sources.tables import CODEBOOK_FILE
from formline.sources.tsv import export_tsv


class Outputs:
    """Writes job outputs to ``out_dir`` or a new shared folder, overwriting previous versions."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = storage.resolve_output_folder(spark, out_dir)

    def path(self, name: str) -> str:
        """Reserve and return an output path. Raise if it exists but was not written by a job."""
        path = f"{self.folder}/{name}"
        marker_path = f"{self.folder}/_outputs/{name}"
        if not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} exists, and is not an earlier output of a job"
                )
            storage.write_text(self.spark, marker_path, "")
        return path

    def save(self, **tables: DataFrame) -> list[DataFrame]:
        """Write each table to ``NAME.parquet`` concurrently and return the reloaded DataFrames."""
        return run_concurrently(self.spark, *self._snapshots(tables))

    def export(self, name: str, df: DataFrame, /, **reports: DataFrame) -> DataFrame:
        """Write ``NAME.tsv`` and read it back, saving the reports concurrently."""
        write = partial(export_tsv, df, self.path(f"{name}.tsv"))
        return run_concurrently(self.spark, write, *self._snapshots(reports))[0]

    def note_codebook(self, codebook: Codebook) -> None:
        """Write the codebook alongside the encoded tables for use by downstream jobs."""
        text = json.dumps(codebook.dictionaries, ensure_ascii=False, indent=2)
        storage.write_text(self.spark, self.path(CODEBOOK_FILE), text)

    def _snapshots(self, tables: dict[str, DataFrame]) -> list[partial]:
        return [
            partial(storage.snapshot, df, self.path(f"{name}.parquet"))
            for name, df in tables.items()
        ]
