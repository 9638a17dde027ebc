"""Jobs that clean raw tables into typed ones, encoded for the win model or with readable labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from formline.operators import quality
from formline.operators.ranking import with_row_number
from formline.plans.inputs import Inputs
from formline.racing import cleaning, labelled
from formline.schemas import RUN_KEY, RUNNER_KEY
from formline.sources.outputs import Outputs

# Raw results are sorted by finishing position. Sorting by these columns avoids target leakage.
LEAK_SAFE_ORDER = ("race_id", "umaban", "horse_id")


def _export_checked(
    outputs: Outputs,
    name: str,
    table: DataFrame,
    key: Sequence[str],
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Save as Parquet, then derive the TSV and quality checks from it so cleaning runs once."""
    (saved,) = outputs.save(**{name: table})
    cleaned = saved.drop("line_id")
    checks = {
        f"{name}_repeats": quality.find_duplicate_keys(cleaned, key),
        f"{name}_missing_values": quality.missing_values(cleaned),
    }
    ordered = cleaned.orderBy(*map(asc_nulls_last, sort_cols)) if sort_cols else cleaned
    outputs.export(name, ordered, **checks)
    return cleaned


def clean_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    name: str = "results",
) -> DataFrame:
    """Clean raw results into a typed table of finishers.

    Unparseable values become null, or fail the job if ``strict`` is set. Writes ``NAME.tsv``,
    sorted by race and horse number, plus ``NAME_repeats`` and ``NAME_missing_values``. The typed
    copy ``NAME.parquet`` also retains ``line_id``, which downstream jobs use to distinguish an
    original result from its amendment.
    """
    inputs = Inputs(spark, data_dir)
    raw = inputs.raw("race_results")
    results = cleaning.clean_raw_results(
        raw, inputs.codebook, strict=strict, keep=["line_id"]
    )
    return _export_checked(
        inputs.coded_outputs(out_dir), name, results, RUNNER_KEY, LEAK_SAFE_ORDER
    )


def clean_race_info(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "race_info",
) -> DataFrame:
    """Parse raw race headings into date, course, weather, going, class and venue.

    Writes ``NAME.tsv`` and ``malformed_headings``.
    """
    inputs = Inputs(spark, data_dir)
    return inputs.coded_outputs(out_dir).export(
        name,
        inputs.race_info(coded=True),
        malformed_headings=cleaning.find_malformed_headings(inputs.raw("race_headers")),
    )


def clean_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "horse_runs",
    name: str = "history",
) -> DataFrame:
    """Clean raw horse runs into a typed history table of finished runs.

    For race day, pass ``source="horse_runs_refresh"`` and a different ``name``. Writes
    ``NAME.tsv``, its typed copy ``NAME.parquet``, ``NAME_repeats`` and ``NAME_missing_values``.
    """
    inputs = Inputs(spark, data_dir)
    history = cleaning.clean_raw_history(inputs.raw(source), inputs.codebook)
    return _export_checked(inputs.coded_outputs(out_dir), name, history, RUN_KEY)


def clean_payouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode raw payout rows into one typed row per winning ticket.

    Writes ``payouts`` and ``unusable_payouts``.
    """
    raw = Inputs(spark, data_dir).raw("race_payouts")
    payouts, _ = Outputs(spark, out_dir).save(
        payouts=cleaning.clean_raw_payouts(raw),
        unusable_payouts=cleaning.find_invalid_payouts(raw),
    )
    return payouts


def leak_safe_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all finishers by race and horse number so row order can't leak finishing position."""
    results = (
        Inputs(spark, data_dir).results().select("line_id", *LEAK_SAFE_ORDER, "rank")
    )
    sort_cols = [asc_nulls_last(name) for name in (*LEAK_SAFE_ORDER, "line_id")]
    return with_row_number(results, sort_cols).select("position", *results.columns)


def clean_results_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw results for the four-class study, leaving names and labels unencoded."""
    return labelled.labelled_results(Inputs(spark, data_dir).raw("race_results"))


def race_info_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse race headings into race info, keeping the original text labels."""
    return labelled.labelled_race_info(Inputs(spark, data_dir).raw("race_headers"))


def classify_header_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify heading tokens as surface, distance, going, weather or date using a vocabulary."""
    return labelled.classify_tokens(Inputs(spark, data_dir).raw("race_headers"))


def results_with_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join labelled results with each race's condition labels and date.

    Writes the typed snapshot ``results_with_conditions`` and returns the reloaded table.
    """
    joined = labelled.with_conditions(
        clean_results_labelled(spark, data_dir), classify_header_tokens(spark, data_dir)
    )
    return Outputs(spark, out_dir).save(results_with_conditions=joined)[0]


def tsv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "race_headers",
) -> DataFrame:
    """Export a raw table as TSV and read it back.

    Writes ``TABLE_export.tsv``. The round trip is lossless except that empty strings become null.
    """
    return Outputs(spark, out_dir).export(
        f"{table}_export", Inputs(spark, data_dir).raw(table)
    )
