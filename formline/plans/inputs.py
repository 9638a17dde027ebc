"""Job input tables, derived from a directory of raw tables."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formline.functions.codes import Codebook
from formline.models.config import ModelConfig, read_model_config
from formline.racing import cleaning, form, pages
from formline.schemas import HISTORY, RACE_INFO, RESULTS
from formline.sources import storage
from formline.sources.outputs import Outputs
from formline.sources.tables import (
    has_table,
    raw_table_path,
    read_codebook,
    read_raw_table,
)
from formline.sources.tsv import read_numeric_tsv


class Inputs:
    """Lazy views over a data directory. A view loads the codebook only if ``coded`` is true.

    Each view is derived from its raw table. If the raw table is missing, the view falls back to
    the output of a cleaning or feature job in the same directory, so steps can run separately.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    @cached_property
    def codebook(self) -> Codebook:
        return read_codebook(self.spark, self.data_dir)

    def model_config(self, path: str | None = None) -> ModelConfig:
        """Load the model configuration and attach this directory's codebook."""
        return replace(read_model_config(self.spark, path), codebook=self.codebook)

    def coded_outputs(self, out_dir: str | None) -> Outputs:
        """Create an ``Outputs`` for encoded tables and record the codebook they use."""
        outputs = Outputs(self.spark, out_dir)
        outputs.note_codebook(self.codebook)
        return outputs

    def raw(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, name)

    def version(self, name: str) -> str:
        """Return a digest that changes whenever the raw table's files change."""
        return storage.listing_digest(
            self.spark, raw_table_path(self.spark, self.data_dir, name)
        )

    def cards(self) -> DataFrame:
        """Return all race card fetches."""
        return self.raw("race_cards")

    def pages(self, kind: str | None = None) -> DataFrame:
        """Return fetches deduplicated to one per page, optionally filtered by ``kind``."""
        return pages.deduplicate_fetches(self.raw("page_fetches"), kind)

    def results(self, coded: bool = False) -> DataFrame:
        """Return cleaned finisher rows, including duplicates, with their source ``line_id``."""
        if self._has_only_file("results", "race_results"):
            return self._file("results", RESULTS)
        raw_results = self.raw("race_results")
        return cleaning.clean_raw_results(
            raw_results, self._codes(coded), keep=["line_id"]
        )

    def race_info(self, coded: bool = False) -> DataFrame:
        if self._has_only_file("race_info", "race_headers"):
            return self._file("race_info", RACE_INFO)
        return cleaning.clean_raw_race_info(
            self.raw("race_headers"), self._codes(coded)
        )

    def history(self, coded: bool = False) -> DataFrame:
        if self._has_only_file("history", "horse_runs"):
            return self._file("history", HISTORY)
        return cleaning.clean_raw_history(self.raw("horse_runs"), self._codes(coded))

    def refreshed_history(self, coded: bool = False) -> DataFrame:
        """Return the horse histories re-scraped for race day."""
        if self._has_only_file("history_refresh", "horse_runs_refresh"):
            return self._file("history_refresh", HISTORY)
        return cleaning.clean_raw_history(
            self.raw("horse_runs_refresh"), self._codes(coded)
        )

    def entries(self) -> DataFrame:
        return cleaning.clean_raw_entries(self.raw("race_entries"))

    def runners(self, coded: bool = False) -> DataFrame:
        """Return one result per race and horse, including races without a header."""
        return form.runners(self.results(coded))

    def population(self, coded: bool = False) -> DataFrame:
        """Return runner results joined with race info, for races that have a date."""
        return form.with_race_info(self.runners(coded), self.race_info(coded))

    def features(self, coded: bool = True) -> DataFrame:
        """Return the training feature table."""
        if self._has_only_file("features", "race_results"):
            return self._file("features", form.FEATURES)
        cleaned_tables = self.results(coded), self.race_info(coded), self.history()
        return form.build_feature_table(*cleaned_tables)

    def _has_only_file(self, name: str, raw_name: str) -> bool:
        has_raw = has_table(self.spark, self.data_dir, raw_name)
        return not has_raw and has_table(self.spark, self.data_dir, name)

    def _file(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's Parquet snapshot, which may have extra columns, or fall back to TSV."""
        parquet_path = f"{self.data_dir}/{name}.parquet"
        if storage.is_complete(self.spark, parquet_path):
            return storage.read_snapshot(self.spark, parquet_path)
        return read_numeric_tsv(self.spark, f"{self.data_dir}/{name}.tsv", schema)

    def _codes(self, coded: bool) -> Codebook | None:
        return self.codebook if coded else None
