"""Streaming jobs for race cards, which are fetched repeatedly as the odds change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from formline.functions.codes import Codebook
from formline.models.win import RANKING_SCHEMA, WinModel, ranking
from formline.racing import cards
from formline.schemas import FETCH_ORDER, LONG, TEXT, TIMESTAMP, extend_schema, schema
from formline.sources.loads import AppendTable, KeyedTable
from formline.sources.storage import materialize
from formline.streaming.inbox import Inbox, run_batches

REJECTED_CARDS = schema(fetch_id=LONG, fetched_at=TIMESTAMP, race_id=TEXT, problem=TEXT)


def _run_card_batches(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    codebook: Codebook,
    process_cards: Callable[[str, DataFrame, DataFrame], None],
    every: str | None,
) -> None:
    """Log rejected cards and call ``process_cards(load_name, fetches, headings)`` per batch."""
    rejected_table = AppendTable(spark, f"{folder}/rejected", REJECTED_CARDS)

    def process_batch(load_name: str, fetches: DataFrame) -> None:
        headings = materialize(cards.card_headings(fetches, codebook))
        rejected_table.append(load_name, cards.get_rejected_cards(headings))
        process_cards(load_name, fetches, headings)

    run_batches(
        inbox.stream(spark, "race_cards"), process_batch, f"{folder}/checkpoint", every
    )


def log_card_features(
    spark: SparkSession,
    inbox: Inbox,
    out_dir: str,
    codebook: Codebook,
    entries_with_form: DataFrame,
    every: str | None = None,
) -> DataFrame:
    """Build model features for each complete incoming card and append every version to a log.

    Writes the features and the rejected cards under ``out_dir/card_features``.
    """
    folder = f"{out_dir}/card_features"
    table_schema = extend_schema(cards.FEATURES, fetch_id=LONG, fetched_at=TIMESTAMP)
    feature_log = AppendTable(spark, f"{folder}/table", table_schema)

    def process_cards(load_name: str, fetches: DataFrame, headings: DataFrame) -> None:
        horses = cards.get_listed_horses(
            fetches, cards.get_accepted_conditions(headings), codebook
        )
        feature_log.append(
            load_name,
            cards.build_card_features(horses, entries_with_form, keep=FETCH_ORDER),
        )

    _run_card_batches(spark, inbox, folder, codebook, process_cards, every)
    return feature_log.read().select("fetch_id", "fetched_at", *cards.FEATURES.names)


def score_race_day(
    spark: SparkSession,
    inbox: Inbox,
    out_dir: str,
    codebook: Codebook,
    entries_with_form: DataFrame,
    model: WinModel,
    every: str | None = None,
) -> DataFrame:
    """Score incoming cards and maintain a table with the current ranking of each race.

    A newer complete card replaces all rows for its race, so horses no longer listed are removed.
    Writes the rankings and the rejected cards under ``out_dir/race_board``.
    """
    folder = f"{out_dir}/race_board"
    table_schema = extend_schema(RANKING_SCHEMA, fetch_id=LONG, fetched_at=TIMESTAMP)
    ranking_table = KeyedTable(spark, f"{folder}/table", table_schema, ["race_id"])
    fetch_order = struct(*FETCH_ORDER)

    def process_cards(load_name: str, fetches: DataFrame, headings: DataFrame) -> None:
        latest_cards = cards.live(headings)
        stored_fetches = ranking_table.receipts(only=latest_cards).select(
            "race_id", fetch_order.alias("shown")
        )
        is_newer = isnull("shown") | (fetch_order > col("shown"))
        newer_cards = latest_cards.join(stored_fetches, "race_id", "left").filter(
            is_newer
        )
        horses = cards.get_listed_horses(fetches, newer_cards, codebook)
        features = materialize(
            cards.build_card_features(horses, entries_with_form, FETCH_ORDER)
        )
        ranking_table.replace(
            load_name, ranking(model, features, FETCH_ORDER), receipts=newer_cards
        )

    _run_card_batches(spark, inbox, folder, codebook, process_cards, every)
    leading_cols = ["date", "race_id", "horse_id", "fetch_id"]
    return ranking_table.read().select(
        *leading_cols,
        *(name for name in RANKING_SCHEMA.names if name not in leading_cols),
    )
