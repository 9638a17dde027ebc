"""Streaming jobs. Input files land in ``DATA_DIR/inbox/TABLE``, one directory per raw table.

Each job processes new files since its last run with the same ``out_dir`` and returns the stored
table. Set ``every`` to a trigger interval, such as ``"30 seconds"``, to keep it running instead.
Set ``files_per_batch`` to split a backlog into micro-batches and limit reprocessing on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.plans.inputs import Inputs
from formline.plans.race_day import entries_with_saved_form
from formline.plans.win_model import saved_model
from formline.sources.outputs import Outputs
from formline.sources.storage import materialize
from formline.streaming import cards, form, pages
from formline.streaming.inbox import Inbox


def _create_inbox(data_dir: str, table: str, files_per_batch: int | None) -> Inbox:
    return Inbox(f"{data_dir}/inbox/{table}", files_per_batch)


def watch_result_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally extract raw results from incoming ``page_fetches``."""
    inbox = _create_inbox(data_dir, "page_fetches", files_per_batch)
    return pages.ingest_result_pages(spark, inbox, out_dir, every)


def watch_horse_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert cleaned horse histories from incoming ``page_fetches``."""
    inbox = _create_inbox(data_dir, "page_fetches", files_per_batch)
    codebook = Inputs(spark, data_dir).codebook
    return pages.upsert_horse_histories(spark, inbox, out_dir, codebook, every)


def watch_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming ``page_fetches``, empty responses and bytes by page kind and hour."""
    inbox = _create_inbox(data_dir, "page_fetches", files_per_batch)
    return pages.monitor_fetches(spark, inbox, out_dir, every)


def watch_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain every horse's current form from incoming ``horse_runs``."""
    inbox = _create_inbox(data_dir, "horse_runs", files_per_batch)
    return form.maintain_running_form(spark, inbox, out_dir, every=every)


def watch_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join incoming ``race_results`` and ``race_headers`` into labelled training rows."""
    results_inbox = _create_inbox(data_dir, "race_results", files_per_batch)
    headers_inbox = _create_inbox(data_dir, "race_headers", files_per_batch)
    return form.join_training_population(
        spark, results_inbox, headers_inbox, out_dir, every
    )


def watch_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    recompute_form: bool = False,
) -> DataFrame:
    """Log prediction features for each incoming card version in ``race_cards``."""
    inputs = Inputs(spark, data_dir)
    inbox = _create_inbox(data_dir, "race_cards", files_per_batch)
    entries = materialize(
        entries_with_saved_form(inputs, Outputs(spark, out_dir), recompute_form)
    )
    return cards.log_card_features(
        spark, inbox, out_dir, inputs.codebook, entries, every
    )


def watch_race_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    model_dir: str | None = None,
    config_path: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    recompute_form: bool = False,
) -> DataFrame:
    """Score incoming ``race_cards`` with a saved model and maintain the current rankings."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    model = saved_model(inputs, outputs, model_dir, config_path)
    entries = materialize(entries_with_saved_form(inputs, outputs, recompute_form))
    inbox = _create_inbox(data_dir, "race_cards", files_per_batch)
    return cards.score_race_day(
        spark, inbox, out_dir, inputs.codebook, entries, model, every
    )
