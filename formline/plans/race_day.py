"""Race-day jobs: extract entries, compute form and build features from live race cards."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formline.functions.codes import Codebook
from formline.functions.text import to_long
from formline.operators.relational import collect_at_most, create_empty_df, union_all
from formline.operators.skew import adaptive_skew_join
from formline.plans.inputs import Inputs
from formline.racing import cards, extraction, form
from formline.racing.cleaning import clean_raw_history
from formline.racing.extraction import records
from formline.racing.pages import filter_pages_by_key
from formline.schemas import BOOLEAN, ENTRY_KEY, RUNNER_KEY, extend_schema
from formline.session import run_concurrently
from formline.sources import storage
from formline.sources.outputs import Outputs

MEETING_DAY = "20240623"
SAVED_FORM = "upcoming_form"

# Each day is processed separately. Entries with more days than this are rejected as invalid.
_MAX_RACE_DAYS = 10_000


def extract_entries(inputs: Inputs, meeting_day: str) -> tuple[DataFrame, DataFrame]:
    """Return a meeting day's parsed entries and its races without entries, with reasons."""
    meeting_date = datetime.strptime(meeting_day, "%Y%m%d").date()
    race_list_pages = inputs.pages("race_list").filter(
        col("page_key").startswith(f"{meeting_date:%Y%m%d}")
    )
    race_ids = storage.materialize(
        records(extraction.parse_race_lists(race_list_pages))
        .select("race_id")
        .distinct()
    )
    parsed_pages = storage.materialize(
        extraction.parse_entry_lists(
            filter_pages_by_key(inputs.pages("entry"), race_ids)
        )
    )
    population = records(parsed_pages).select(
        lit(meeting_date).alias("date"),
        *(col(name).cast("long") for name in RUNNER_KEY),
    )
    return population, extraction.find_missing_keys(race_ids, parsed_pages)


def extract_refreshed_runs(inputs: Inputs, entries: DataFrame) -> DataFrame:
    """Extract raw runs from the latest page of each entered horse."""
    horse_pages = filter_pages_by_key(
        inputs.pages("horse"), entries.select("horse_id"), to_long("page_key")
    )
    return records(extraction.parse_histories(horse_pages))


def _export_population(inputs: Inputs, outputs: Outputs, meeting_day: str) -> DataFrame:
    population, races_without_entries = extract_entries(inputs, meeting_day)
    return outputs.export(
        "race_entries", population, races_without_entries=races_without_entries
    )


def prediction_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    meeting_day: str = MEETING_DAY,
) -> DataFrame:
    """List the horses entered in every race of one meeting day, given as ``yyyyMMdd``.

    Writes ``race_entries.tsv`` and ``races_without_entries``.
    """
    return _export_population(
        Inputs(spark, data_dir), Outputs(spark, out_dir), meeting_day
    )


def race_eve_preparation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    meeting_day: str = MEETING_DAY,
) -> DataFrame:
    """Build a meeting day's entries, horse histories and form directly from fetched pages.

    Writes the outputs of :func:`prediction_population`, plus ``horse_runs_refresh``,
    ``history_refresh``, ``upcoming_form`` and ``entries_without_history``. Once race cards are
    added, ``out_dir`` can serve as both the input and output directory for race-day jobs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    population = _export_population(inputs, outputs, meeting_day)
    (raw_runs,) = outputs.save(
        horse_runs_refresh=extract_refreshed_runs(inputs, population)
    )
    (history,) = outputs.save(
        history_refresh=clean_raw_history(raw_runs, inputs.codebook)
    )
    outputs.note_codebook(inputs.codebook)
    (saved_form,) = outputs.save(**{SAVED_FORM: form.with_form(population, history)})
    outputs.save(
        entries_without_history=saved_form.filter(~form.has_form()).select(ENTRY_KEY)
    )
    return saved_form.filter(form.has_form())


def _load_or_compute_form(
    outputs: Outputs,
    name: str,
    entries: DataFrame,
    add_form: Callable[[DataFrame], DataFrame],
    reuse: bool,
) -> DataFrame:
    """Return all entries with their form, persisted as a snapshot under ``name``.

    Horses with no prior runs are saved with null form, so the snapshot records every processed
    entry. With ``reuse``, form is computed only for entries missing from the snapshot.
    """
    spark = outputs.spark
    path = outputs.path(f"{name}.parquet")
    if not (reuse and storage.is_complete(spark, path)):
        return storage.snapshot(add_form(entries), path)
    saved_form = storage.read_snapshot(spark, path)
    missing_entries = entries.join(saved_form, ENTRY_KEY, "left_anti")
    if not missing_entries.isEmpty():
        saved_form = storage.snapshot(
            storage.materialize(saved_form.unionByName(add_form(missing_entries))), path
        )
    return saved_form.join(entries, ENTRY_KEY, "left_semi")


def entries_with_saved_form(
    inputs: Inputs, outputs: Outputs, recompute: bool = False
) -> DataFrame:
    """Return all entries with their form, reusing any saved form unless ``recompute`` is set."""

    def add_form(entries: DataFrame) -> DataFrame:
        return form.with_form(entries, inputs.refreshed_history())

    return _load_or_compute_form(
        outputs, SAVED_FORM, inputs.entries(), add_form, reuse=not recompute
    )


def upcoming_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute entered horses' form from the refreshed history, once for all cards of the day.

    Writes ``upcoming_form``, which race-day jobs with the same ``out_dir`` reuse.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    return entries_with_saved_form(inputs, outputs, recompute=True).filter(
        form.has_form()
    )


def prior_history_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each upcoming entry to all prior runs of the same horse."""
    inputs = Inputs(spark, data_dir)
    return form.join_prior_runs(inputs.entries(), inputs.refreshed_history())


def extract_live_card_runners(
    card_fetches: DataFrame,
    codebook: Codebook,
    outputs: Outputs,
    rejected_table: str = "rejected_cards",
) -> DataFrame:
    """Return the horses on each race's latest complete card and save the rejected cards."""
    headings = storage.materialize(cards.card_headings(card_fetches, codebook))
    outputs.save(**{rejected_table: cards.get_rejected_cards(headings)})
    return cards.get_listed_horses(card_fetches, cards.live(headings), codebook)


def prediction_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | None = None,
    recompute_form: bool = False,
    name: str = "prediction_features",
) -> DataFrame:
    """Build race-day features in the training schema, for all races or a single ``race_id``.

    A horse is included if it is both entered and listed on its race's live card (the latest fetch
    with a complete heading). Form saved in ``out_dir`` is reused where available; set
    ``recompute_form`` after refreshing the histories. Writes ``NAME.tsv``, ``upcoming_form`` and
    ``rejected_cards``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    card_fetches = inputs.cards()
    if race_id is not None:
        card_fetches = card_fetches.filter(col("race_id") == str(race_id))
    horses, entries = run_concurrently(
        spark,
        lambda: extract_live_card_runners(card_fetches, inputs.codebook, outputs),
        lambda: entries_with_saved_form(inputs, outputs, recompute_form),
    )
    return outputs.export(name, cards.build_card_features(horses, entries))


def export_race_day(
    day: str,
    entries: DataFrame,
    history: DataFrame,
    raw_refresh: DataFrame,
    card_fetches: DataFrame,
    codebook: Codebook,
    out_dir: str | None = None,
    name: str | None = None,
    reuse_form: bool = False,
) -> DataFrame:
    """Export the same features as :func:`race_day_features`, taking DataFrames as input."""
    spark = entries.sparkSession
    day_start = lit(day).cast("date").cast("timestamp_ntz")
    outputs, name = Outputs(spark, out_dir), name or f"prediction_features_{day}"
    entries = storage.materialize(entries.filter(col("date") == day_start.cast("date")))
    refreshed_runs = raw_refresh.filter(col("scraped_at") < day_start)
    refreshed_horse_ids = refreshed_runs.select(to_long("horse_id").alias("horse_id"))

    def add_form(df: DataFrame) -> DataFrame:
        return form.with_refreshed_form(
            df, history, clean_raw_history(refreshed_runs), refreshed_horse_ids
        )

    race_day_cards = cards.filter_cards_by_race(card_fetches, entries)
    horses, entries_with_form = run_concurrently(
        spark,
        lambda: extract_live_card_runners(
            race_day_cards, codebook, outputs, f"{name}_rejected_cards"
        ),
        lambda: _load_or_compute_form(
            outputs, f"{name}_form", entries, add_form, reuse_form
        ),
    )
    features = cards.build_card_features(horses, entries_with_form, keep=["refreshed"])
    return outputs.export(name, features.select(*cards.FEATURES.names, "refreshed"))


def race_day_features(
    spark: SparkSession,
    data_dir: str,
    day: str,
    out_dir: str | None = None,
    name: str | None = None,
    reuse_form: bool = False,
) -> DataFrame:
    """Build race-day features for ``day`` (``yyyy-MM-dd``) using history as of that date.

    A horse re-scraped before that day is flagged as ``refreshed`` and uses only its refreshed
    history. All other horses use ``horse_runs``. Form is recomputed by default; with
    ``reuse_form``, it is computed only for entries missing from the saved form. Writes
    ``NAME.tsv``, ``NAME_form`` and ``NAME_rejected_cards``. The default name includes the date, so
    days can share an output directory and be rerun without overwriting each other.
    """
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.entries(),
        inputs.history(),
        inputs.raw("horse_runs_refresh"),
        inputs.cards(),
    )
    return export_race_day(day, *tables, inputs.codebook, out_dir, name, reuse_form)


def successive_race_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_form: bool = False,
) -> DataFrame:
    """Export :func:`race_day_features` output for each day with entries and return the union."""
    inputs = Inputs(spark, data_dir)
    resolved_out_dir = Outputs(spark, out_dir).folder
    entries = storage.materialize(inputs.entries())
    # Clean the large history table once, for the horses entered on any day.
    horse_ids = entries.select("horse_id").distinct()
    runs = adaptive_skew_join(inputs.history(), horse_ids, ["horse_id"], "left_semi")
    tables = (
        entries,
        storage.materialize(runs),
        inputs.raw("horse_runs_refresh"),
        inputs.cards(),
    )
    dates = (
        entries.select("date")
        .distinct()
        .orderBy("date")
        .select(col("date").cast("string"))
    )
    daily_features = [
        export_race_day(
            row.date, *tables, inputs.codebook, resolved_out_dir, reuse_form=reuse_form
        )
        for row in collect_at_most(dates, _MAX_RACE_DAYS)
    ]
    return union_all(
        [
            create_empty_df(spark, extend_schema(cards.FEATURES, refreshed=BOOLEAN)),
            *daily_features,
        ]
    )


def race_card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the runners on each fetched race card into the columns used in training."""
    inputs = Inputs(spark, data_dir)
    return cards.parse_card_runners(inputs.cards(), inputs.codebook)


def race_card_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse course, weather, going and class from card headings, rejecting incomplete ones.

    Writes ``rejected_cards``.
    """
    inputs = Inputs(spark, data_dir)
    headings = storage.materialize(cards.card_headings(inputs.cards(), inputs.codebook))
    Outputs(spark, out_dir).save(rejected_cards=cards.get_rejected_cards(headings))
    return cards.get_accepted_conditions(headings).drop("fetched_at")


def entry_card_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List horses excluded from race-day features by a mismatch between entries and live cards."""
    inputs = Inputs(spark, data_dir)
    card_fetches = inputs.cards()
    conditions = storage.materialize(
        cards.live(cards.card_headings(card_fetches, inputs.codebook))
    )
    horses = cards.get_listed_horses(card_fetches, conditions, inputs.codebook)
    return cards.find_entry_mismatches(inputs.entries(), conditions, horses)


def card_odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each horse's win odds movement across successive fetches of its race card."""
    quotes = cards.extract_odds_quotes(Inputs(spark, data_dir).cards())
    return cards.summarize_odds_movement(storage.materialize(quotes))
