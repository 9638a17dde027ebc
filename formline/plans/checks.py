"""Data quality checks for the raw and cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, year

from formline.functions.text import to_long
from formline.operators import quality, sketches
from formline.operators.relational import union_labelled
from formline.plans.inputs import Inputs
from formline.racing import audits
from formline.racing.form import form_measures
from formline.schemas import RESULT_IDS, RUN_KEY, RUNNER_KEY
from formline.sources.storage import materialize


def raw_table_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("race_results", "race_headers", "horse_runs"),
) -> DataFrame:
    """Profile raw string columns, reporting missing values and the inferred type of each."""
    inputs = Inputs(spark, data_dir)
    profiles = {name: quality.text_profile(inputs.raw(name)) for name in tables}
    return union_labelled(profiles, "table_name")


def strict_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in finisher rows that would fail to cast in strict mode."""
    return audits.find_invalid_numeric_cells(
        Inputs(spark, data_dir).raw("race_results")
    )


def finish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows kept or dropped by the finisher filters, by finish category."""
    inputs = Inputs(spark, data_dir)
    tables = ("race_results", "horse_runs")
    counts = {name: audits.count_finish_categories(inputs.raw(name)) for name in tables}
    return union_labelled(counts, "table_name")


def dictionary_label_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report which raw labels the codebook encodes and which it would map to null.

    If ``strict`` is set, an unknown label fails the job with an error naming the label.
    """
    inputs = Inputs(spark, data_dir)
    return audits.label_usage(
        inputs.raw("race_results"),
        inputs.raw("horse_runs"),
        inputs.codebook,
        strict=strict,
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the three cleaned tables."""
    inputs = Inputs(spark, data_dir)
    cleaned_tables = {
        "clean_results": inputs.results(coded=True).drop("line_id"),
        "clean_race_info": inputs.race_info(coded=True),
        "clean_history": inputs.history(coded=True),
    }
    profiles = {name: quality.missing_values(df) for name, df in cleaned_tables.items()}
    return union_labelled(profiles, "table_name").drop("data_type", "n_filled")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate runner and run keys, distinguishing exact duplicates from conflicting rows."""
    inputs = Inputs(spark, data_dir)
    results = inputs.results(coded=True).drop("line_id")
    duplicates = {
        "clean_results": quality.count_duplicate_versions(results, RUNNER_KEY),
        "clean_history": quality.count_duplicate_versions(
            inputs.history(coded=True), RUN_KEY
        ),
    }
    return union_labelled(duplicates, "table_name").select(
        "table_name", "race_id", "horse_id", "date", "n_duplicates", "n_versions"
    )


def value_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = "race_results",
    columns: Sequence[str] = ("finish", "sex_age", "jockey_name"),
) -> DataFrame:
    """Count occurrences of each value in the given raw columns, ranked by descending frequency."""
    return quality.value_frequencies(Inputs(spark, data_dir).raw(table), columns)


def distinct_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of races, horses, jockeys, trainers and owners in raw results."""
    raw = Inputs(spark, data_dir).raw("race_results")
    return quality.distinct_counts(
        raw.select([to_long(name).alias(name) for name in RESULT_IDS])
    )


def runs_without_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refreshed history rows with a null margin, for review before race day."""
    return (
        Inputs(spark, data_dir)
        .refreshed_history(coded=True)
        .filter(isnull("rank_diff"))
    )


def results_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile race results against horse histories to find stale or missing horse pages."""
    inputs = Inputs(spark, data_dir)
    return audits.history_coverage(inputs.population(), inputs.history())


def approx_distinct_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct horses per year and surface, with rollup subtotals."""
    history = Inputs(spark, data_dir).history(coded=True)
    runs = history.select(year("date").alias("year"), "race_type", "horse_id").dropna()
    counts = sketches.approx_distinct_rollup(runs, ["year", "race_type"], "horse_id")
    return counts.withColumnsRenamed({"n_rows": "n_runs", "n_distinct": "n_horses"})


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the continuous features, for bin edges and range checks."""
    continuous_cols = [
        "tansho_odds",
        "impost",
        "weight",
        "weight_diff",
        *form_measures(),
    ]
    # Materialize first: form is computed in many small tasks, and a single task would otherwise
    # have to merge one sketch from each.
    features = materialize(
        Inputs(spark, data_dir).features(coded=False).select(continuous_cols)
    )
    return sketches.approx_quantiles(features, continuous_cols, percents)


def approx_frequent_ids(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find IDs that account for a large share of rows (hot keys), such as placeholder horse IDs."""
    inputs = Inputs(spark, data_dir)
    id_cols = {
        "horse_runs": ["horse_id"],
        "race_results": ["jockey_id", "trainer_id", "owner_id"],
    }
    frequent_ids = {
        table: sketches.approx_frequent_values(inputs.raw(table), columns, share)
        for table, columns in id_cols.items()
    }
    return union_labelled(frequent_ids, "table_name").select(
        concat_ws(".", "table_name", "column_name").alias("source"),
        col("value").alias("id"),
        "n_estimate",
        "n_total",
    )
