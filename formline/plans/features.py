"""Point-in-time features for runners in historical races."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formline.functions.text import finite_or_null
from formline.operators.quality import require_unique
from formline.operators.temporal import last_n_means, add_lookback_aggregates
from formline.plans.inputs import Inputs
from formline.racing import form, pedigree
from formline.racing.form import FORM_HORIZONS, POPULATION
from formline.schemas import RUNNER_KEY
from formline.session import run_concurrently
from formline.sources.outputs import Outputs
from formline.sources.storage import materialize


def training_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the race, horse and date of every finisher that needs features."""
    return Inputs(spark, data_dir).population().select(POPULATION)


def last_n_form(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = FORM_HORIZONS
) -> DataFrame:
    """Compute each runner's mean rank and prize over its last N runs before the race.

    Runs on the race date are excluded. Runners with no prior runs are omitted.
    """
    inputs = Inputs(spark, data_dir)
    population = inputs.population().select(POPULATION)
    return form.horse_form(population, inputs.history(), horizons)


def export_features(
    results: DataFrame,
    race_info: DataFrame,
    history: DataFrame,
    out_dir: str | None = None,
    name: str = "features",
) -> DataFrame:
    """Build features from the three cleaned tables and write ``NAME.tsv`` and ``NAME.parquet``.

    Fails if there are duplicate runner keys.
    """
    features = form.build_feature_table(results, race_info, history)
    outputs = Outputs(results.sparkSession, out_dir)
    (saved,) = outputs.save(**{name: features})
    run_concurrently(
        outputs.spark,
        lambda: outputs.export(name, saved),
        lambda: require_unique(saved, RUNNER_KEY),
    )
    return saved


def training_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "features",
) -> DataFrame:
    """Build the training table, with race conditions and pre-race form for each runner.

    Writes ``NAME.tsv`` and ``NAME.parquet``.
    """
    inputs = Inputs(spark, data_dir)
    cleaned_tables = (
        inputs.results(coded=True),
        inputs.race_info(coded=True),
        inputs.history(),
    )
    return export_features(*cleaned_tables, inputs.coded_outputs(out_dir).folder, name)


def same_surface_form(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Compute each runner's form using only prior runs on the same surface as the current race."""
    inputs = Inputs(spark, data_dir)
    population = inputs.population(coded=True).select(*POPULATION, "race_type")
    return form.surface_form(population, inputs.history(coded=True), n)


def previous_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features from each runner's previous run: rest days, finish, margin, distance change."""
    inputs = Inputs(spark, data_dir)
    return form.with_previous_run(inputs.population(), inputs.history())


def form_relative_to_field(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Compute each runner's form over its last ``n`` runs relative to the others in its race."""
    inputs = Inputs(spark, data_dir)
    population = inputs.population().select(POPULATION)
    recent_form = form.with_form(population, inputs.history(), [n])
    return form.relative_to_field(materialize(recent_form), *form.form_measures([n]))


def jockey_trainer_form(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (10, 1000)
) -> DataFrame:
    """Compute the pre-race mean rank of each runner's jockey and trainer."""
    population = Inputs(spark, data_dir).population()
    starts = population.select(*POPULATION, "rank", "jockey_id", "trainer_id")
    return form.form_by_role(materialize(starts), ["jockey", "trainer"], horizons)


def owner_trailing_year_form(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Compute the start count and win rate of each runner's owner in a trailing pre-race window."""
    starts = (
        Inputs(spark, data_dir).population().select(*POPULATION, "rank", "owner_id")
    )
    return form.owner_form(materialize(starts), days)


def sire_progeny_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progeny form for each runner's sire, so first-time runners also have form features."""
    inputs = Inputs(spark, data_dir)
    return pedigree.progeny_form(
        inputs.population(), inputs.history(), inputs.raw("horse_parents")
    )


def event_last_n_means(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (3, 10)
) -> DataFrame:
    """For each timestamped event, compute the mean value of the user's previous N events.

    Applies the lookback operator used for horse form to a different schema. Null, NaN and
    infinite values count towards N but are excluded from the mean.
    """
    events = Inputs(spark, data_dir).raw("events")
    values = events.select("user_id", "ts", finite_or_null("value").alias("value"))
    means = last_n_means(["value"], horizons)
    return add_lookback_aggregates(
        events.drop("value"), values, ["user_id"], "ts", means, ["value"]
    )
