"""Resumable end-to-end pipeline from raw tables to race rankings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formline.models.config import ModelConfig
from formline.models.win import (
    HELD_OUT_SCHEMA,
    RANKING_SCHEMA,
    WinModel,
    ranking,
    with_time_split,
)
from formline.operators.quality import table_health
from formline.operators.relational import union_labelled
from formline.plans.cleaning import LEAK_SAFE_ORDER
from formline.plans.inputs import Inputs
from formline.plans.race_day import extract_live_card_runners
from formline.plans.stages import StageCache
from formline.plans.win_model import MODEL_FOLDER, TEST_START, train_and_judge
from formline.racing import cards, form
from formline.schemas import (
    HISTORY,
    LONG,
    RACE_INFO,
    RESULTS,
    RUN_KEY,
    RUNNER_KEY,
    extend_schema,
)
from formline.session import run_concurrently
from formline.sources.storage import materialize
from formline.sources.tables import check_raw_table

_TRAINING_TABLES = ("race_results", "race_headers", "horse_runs")
_RACE_DAY_TABLES = ("race_entries", "race_cards", "horse_runs_refresh")
_REQUIRED_TABLES = (*_TRAINING_TABLES, *_RACE_DAY_TABLES)
_STAGE_KEYS = {
    "clean_race_info": ["race_id"],
    "clean_history": RUN_KEY,
    "clean_refresh": RUN_KEY,
}


def _run_training_stages(
    inputs: Inputs,
    get_cache: Callable[..., StageCache],
    config: ModelConfig,
    test_start: str,
) -> dict[str, DataFrame]:
    # The stored results retain line_id, the tiebreaker between a result and its amendment.
    results, race_info, history = run_concurrently(
        inputs.spark,
        lambda: get_cache("race_results").table(
            "clean_results",
            # Materialize because a global sort reads its input twice, first to sample range bounds.
            lambda: materialize(inputs.results(coded=True)).orderBy(*LEAK_SAFE_ORDER),
            extend_schema(RESULTS, line_id=LONG),
        ),
        lambda: get_cache("race_headers").table(
            "clean_race_info", lambda: inputs.race_info(coded=True), RACE_INFO
        ),
        lambda: get_cache("horse_runs").table(
            "clean_history", lambda: inputs.history(coded=True), HISTORY
        ),
    )
    features = get_cache(*_TRAINING_TABLES).table(
        "training_features",
        lambda: form.build_feature_table(results, race_info, history),
        form.FEATURES,
    )
    training_cache = get_cache(*_TRAINING_TABLES).depending_on(config, test_start)
    held_out_scores = training_cache.table(
        "train_win_model",
        lambda: train_and_judge(
            with_time_split(features, test_start), config, training_cache
        ),
        HELD_OUT_SCHEMA,
    )
    return {
        "clean_results": results.drop("line_id"),
        "clean_race_info": race_info,
        "clean_history": history,
        "training_features": features,
        "train_win_model": held_out_scores,
    }


def _run_race_day_stages(
    inputs: Inputs, get_cache: Callable[..., StageCache]
) -> dict[str, DataFrame]:
    refreshed_history = get_cache("horse_runs_refresh").table(
        "clean_refresh", lambda: inputs.refreshed_history(coded=True), HISTORY
    )
    upcoming_form = get_cache("horse_runs_refresh", "race_entries").table(
        "upcoming_form",
        lambda: form.horse_form(inputs.entries(), refreshed_history),
        form.UPCOMING_FORM,
    )
    stages = get_cache(*_RACE_DAY_TABLES)

    def build_features() -> DataFrame:
        horses = extract_live_card_runners(inputs.cards(), inputs.codebook, stages)
        return cards.build_card_features(
            horses, cards.entries_with_form(inputs.entries(), upcoming_form)
        )

    return {
        "clean_refresh": refreshed_history,
        "upcoming_form": upcoming_form,
        "prediction_features": stages.table(
            "prediction_features", build_features, cards.FEATURES
        ),
    }


def raw_to_ranking_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_path: str | None = None,
    test_start: str = TEST_START,
) -> DataFrame:
    """Run cleaning, feature engineering, training and race-day prediction with quality checks.

    Each of the nine stages writes ``STAGE.parquet``, and training also writes ``win_model``,
    ``win_importances`` and ``win_log_loss``. Returns row, duplicate key and null counts per stage;
    quality issues don't fail the run. A rerun with the same ``out_dir`` reuses completed stages
    whose inputs have not changed.
    """
    inputs = Inputs(spark, data_dir)
    config = inputs.model_config(config_path)
    for table in _REQUIRED_TABLES:
        check_raw_table(spark, inputs.data_dir, table)
    missing_features = [
        name for name in config.features if name not in cards.FEATURES.names
    ]
    if missing_features:
        raise ValueError(
            f"These model inputs aren't known on race day: {', '.join(missing_features)}"
        )

    stages = StageCache(spark, out_dir).depending_on(inputs.codebook)
    versions = run_concurrently(
        spark, *(partial(inputs.version, table) for table in _REQUIRED_TABLES)
    )
    versions_by_table = dict(zip(_REQUIRED_TABLES, versions))

    def get_cache(*raw_tables: str) -> StageCache:
        return stages.depending_on(*map(versions_by_table.get, raw_tables))

    training_outputs, race_day_outputs = run_concurrently(
        spark,
        lambda: _run_training_stages(inputs, get_cache, config, test_start),
        lambda: _run_race_day_stages(inputs, get_cache),
    )

    def rank_runners() -> DataFrame:
        model = WinModel.load(spark, stages.path(MODEL_FOLDER), config)
        ranked = ranking(model, race_day_outputs["prediction_features"])
        return ranked.orderBy("date", "race_id", "position")

    tables = training_outputs | race_day_outputs
    ranking_cache = get_cache(*_REQUIRED_TABLES).depending_on(config, test_start)
    tables["ranked_prediction"] = ranking_cache.table(
        "ranked_prediction", rank_runners, RANKING_SCHEMA
    )
    checks = (
        partial(table_health, df, _STAGE_KEYS.get(name, RUNNER_KEY))
        for name, df in tables.items()
    )
    return union_labelled(dict(zip(tables, run_concurrently(spark, *checks))), "stage")
