"""Maintenance jobs that update stored tables incrementally, without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formline.operators.relational import split_at_cutoffs
from formline.plans.inputs import Inputs
from formline.racing import extraction, form
from formline.racing.cleaning import clean_raw_results
from formline.racing.stores import FormStore, HistoryStore, RunnerStore
from formline.sources.outputs import Outputs


def history_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origin: str = "refresh",
) -> DataFrame:
    """Merge re-scraped histories into the store, replacing all runs of each refreshed horse.

    Writes ``history_store``. ``horse_runs`` is read only to initialize a new store. Each job run
    then merges ``horse_runs_refresh`` and tags its rows with ``origin``.
    """
    inputs = Inputs(spark, data_dir)
    store = HistoryStore(
        spark, Outputs(spark, out_dir).path("history_store"), inputs.codebook
    )
    if store.is_new():
        store.merge("base", inputs.raw("horse_runs"))
    store.merge(origin, inputs.raw("horse_runs_refresh"))
    return store.read()


def results_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert results from newly crawled pages into the runner store.

    Writes ``runner_store``. ``race_results`` is read only to initialize a new store. Each job run
    then upserts the results extracted from ``page_fetches``.
    """
    inputs = Inputs(spark, data_dir)
    store = RunnerStore(spark, Outputs(spark, out_dir).path("runner_store"))
    if store.is_new():
        store.upsert(inputs.runners(coded=True))
    raw_results = extraction.records(extraction.parse_results(inputs.pages("result")))
    cleaned_results = clean_raw_results(raw_results, inputs.codebook, keep=["row_idx"])
    store.upsert(form.runners(cleaned_results, line="row_idx"))
    return store.read()


def incremental_form_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[str] = ("2024-06-13",),
) -> DataFrame:
    """Incrementally update stored form with late-arriving results, headers and runs.

    Raw rows are split into batches by ``scraped_at`` at the given ``cut_offs``, and each batch
    recomputes form only for the affected horses. The data directory may contain only new rows or
    also include previously processed ones. Writes ``form_store``.
    """
    inputs = Inputs(spark, data_dir)
    store = FormStore(spark, Outputs(spark, out_dir).path("form_store"))
    batches_per_table = (
        split_at_cutoffs(inputs.raw(table), "scraped_at", cut_offs)
        for table in ("race_results", "race_headers", "horse_runs")
    )
    for results, headers, runs in zip(*batches_per_table):
        store.apply(results, headers, runs)
    return store.read()
