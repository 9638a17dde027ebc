"""Resumable end-to-end pipeline from downloaded pages to a meeting day's ranking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit

from formline.models.win import (
    HELD_OUT_SCHEMA,
    WinModel,
    filter_split,
    with_predicted_positions,
    with_time_split,
)
from formline.plans.cleaning import LEAK_SAFE_ORDER
from formline.plans.collection import FIRST_MONTH, LAST_MONTH
from formline.plans.collection_run import collect_raw_tables
from formline.plans.inputs import Inputs
from formline.plans.race_day import (
    MEETING_DAY,
    SAVED_FORM,
    extract_entries,
    extract_refreshed_runs,
)
from formline.plans.stages import StageCache
from formline.plans.win_model import (
    IMPORTANCES,
    MODEL_FOLDER,
    TEST_START,
    train_and_judge,
)
from formline.racing import cards, form
from formline.racing.cleaning import (
    clean_raw_history,
    clean_raw_race_info,
    clean_raw_results,
)
from formline.schemas import ENTRY_KEY
from formline.session import run_concurrently
from formline.sources.tables import check_raw_table

_OUTPUT_COLUMNS = [
    *ENTRY_KEY,
    "fetch_id",
    "umaban",
    "tansho_odds",
    "popularity",
    *form.FORM_COLUMNS,
    "pred",
]


def _run_meeting_day_stages(
    inputs: Inputs, stages: StageCache, meeting_day: str
) -> tuple[DataFrame, StageCache]:
    """Build the day's prediction features and return them with a cache for downstream stages."""
    codebook = inputs.codebook
    card_fetches = inputs.raw("meeting_cards")
    entry_cache = stages.depending_on(
        inputs.version("page_fetches"), meeting_day, codebook
    )

    def build_meeting_entries() -> DataFrame:
        population, missing_pages = extract_entries(inputs, meeting_day)
        empty_races = missing_pages.select(
            col("page_key").cast("long").alias("race_id"), "problem"
        )
        return population.unionByName(empty_races, allowMissingColumns=True)

    meeting_entries = entry_cache.table("meeting_entries", build_meeting_entries)
    entries = meeting_entries.filter(isnull("problem")).select(ENTRY_KEY)
    raw_runs = entry_cache.table(
        "horse_runs_refresh", lambda: extract_refreshed_runs(inputs, entries)
    )
    history = entry_cache.table(
        "history_refresh", lambda: clean_raw_history(raw_runs, codebook)
    )
    entries_with_form = entry_cache.table(
        SAVED_FORM, lambda: form.with_form(entries, history)
    )

    card_cache = entry_cache.depending_on(inputs.version("meeting_cards"))
    headings = card_cache.table(
        "card_headings", lambda: cards.card_headings(card_fetches, codebook)
    )
    horses = cards.get_listed_horses(card_fetches, cards.live(headings), codebook)
    features = card_cache.table(
        "prediction_features",
        lambda: cards.build_card_features(horses, entries_with_form, keep=["fetch_id"]),
    )
    races_without_entries = meeting_entries.dropna(subset="problem").select(
        "race_id", concat(lit("entries_"), "problem")
    )
    card_cache.table(
        "unranked_races",
        lambda: cards.unranked_races(entries, headings, features).union(
            races_without_entries
        ),
    )
    return features, card_cache


def crawl_to_ranking_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    test_start: str = TEST_START,
    meeting_day: str = MEETING_DAY,
    config_path: str | None = None,
    results_name: str = "results",
    race_info_name: str = "race_info",
    features_name: str = "features",
    model_name: str = MODEL_FOLDER,
    importances_name: str = IMPORTANCES,
) -> DataFrame:
    """Collect, clean and train using only downloaded pages, then rank a meeting day's runners.

    Writes the outputs of :func:`~formline.plans.collection_run.collection_run`; the cleaned
    results, race info and ``history``; the features; and the model with its feature importances
    and ``win_log_loss``. For the meeting day, reads race cards from ``meeting_cards`` and writes
    ``horse_runs_refresh``, ``history_refresh``, ``ranking``, and ``unranked_races`` with a reason
    per race. ``pred`` is null if the training set is empty. A rerun with the same ``out_dir``
    reuses completed stages whose inputs have not changed.
    """
    inputs = Inputs(spark, data_dir)
    stages = StageCache(spark, out_dir)
    config = inputs.model_config(config_path)
    codebook = inputs.codebook
    for table in ("calendar_pages", "page_fetches", "meeting_cards"):
        check_raw_table(spark, inputs.data_dir, table)

    def run_training_stages() -> tuple[DataFrame, StageCache]:
        raw_tables, collection_cache = collect_raw_tables(
            inputs, stages, first_month, last_month
        )
        cleaning_cache = collection_cache.depending_on(codebook)
        results = clean_raw_results(
            raw_tables["results"].rows, codebook, keep=["line_id"]
        )
        cleaners = {
            results_name: lambda: results.orderBy(*LEAK_SAFE_ORDER),
            race_info_name: lambda: clean_raw_race_info(
                raw_tables["race_info"].rows, codebook
            ),
            "history": lambda: clean_raw_history(raw_tables["history"].rows, codebook),
        }
        cleaned_tables = run_concurrently(
            spark, *(partial(cleaning_cache.table, *item) for item in cleaners.items())
        )
        features = cleaning_cache.table(
            features_name,
            lambda: form.build_feature_table(*cleaned_tables),
            form.FEATURES,
        )
        split_features = with_time_split(features, test_start)
        training_cache = cleaning_cache.depending_on(
            config, test_start, model_name, importances_name
        )
        train = partial(
            train_and_judge,
            split_features,
            config,
            training_cache,
            model_name,
            importances_name,
        )
        training_cache.table("held_out_scores", train, HELD_OUT_SCHEMA)
        return filter_split(split_features, "train"), training_cache

    (training_set, training_cache), (runners, card_cache) = run_concurrently(
        spark,
        run_training_stages,
        lambda: _run_meeting_day_stages(inputs, stages, meeting_day),
    )

    def rank_runners() -> DataFrame:
        if training_set.isEmpty():
            scored = runners.withColumn("pred", lit(None).cast("double"))
        else:
            scored = WinModel.load(spark, stages.path(model_name), config).score(
                runners
            )
        return with_predicted_positions(scored.select(_OUTPUT_COLUMNS)).orderBy(
            "race_id", "position"
        )

    return training_cache.depending_on(card_cache.digest).table("ranking", rank_runners)
