"""Data quality audits for values that cleaning drops, sets to null or fails to match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from formline.functions.codes import Codebook
from formline.functions.text import char_at, is_blank
from formline.operators.quality import category_counts
from formline.operators.relational import (
    first_matching_label,
    explode_labelled_records,
    union_labelled,
)
from formline.operators.skew import adaptive_skew_join
from formline.racing import fields
from formline.racing.cleaning import is_finish
from formline.racing.form import POPULATION
from formline.racing.labelled import is_plain_finish
from formline.schemas import RUN_KEY


def count_finish_categories(raw: DataFrame) -> DataFrame:
    """Count raw rows by finish category. Cleaning keeps ``digits`` and ``other_number``."""
    return category_counts(
        raw,
        {
            "missing": is_blank("finish"),
            "digits": is_plain_finish(),
            "other_number": is_finish(),
            "has_digit": col("finish").rlike("[0-9]"),
            "no_digit": lit(True),
        },
    )


def find_invalid_numeric_cells(raw_results: DataFrame) -> DataFrame:
    """Return one row per numeric cell that fails to parse, checking finishers only."""
    cell_checks = {
        name: {
            "raw_value": col(fields.RUNNER_CELLS[name]),
            "is_unreadable": parsed.isNull(),
        }
        for name, parsed in fields.parse_runner_numerics().items()
    }
    finishers = raw_results.filter(is_finish())
    checked = finishers.select(
        "line_id", explode_labelled_records("column_name", cell_checks)
    )
    return checked.filter("is_unreadable").drop("is_unreadable")


def label_usage(
    raw_results: DataFrame,
    raw_runs: DataFrame,
    codebook: Codebook,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return each raw categorical label with its code (null if unmapped) and frequency."""
    label_dfs = [
        raw_results.select(char_at("sex_age").alias("sex")),
        raw_runs.select(
            char_at("distance").alias("race_type"),
            "weather",
            col("going").alias("ground_state"),
        ),
    ]
    result_labels, run_labels = (
        df.unpivot([], df.columns, "dict_name", "label_text") for df in label_dfs
    )
    code = coalesce(
        *(
            when(
                col("dict_name") == name,
                codebook.encode(name, "label_text", strict=strict),
            )
            for df in label_dfs
            for name in df.columns
        )
    )
    return (
        result_labels.unionByName(run_labels)
        .filter(~is_blank("label_text"))
        .groupBy("dict_name", "label_text")
        .agg(count("*").alias("n_rows"))
        .select("dict_name", "label_text", code.alias("code"), "n_rows")
    )


def history_coverage(population: DataFrame, history: DataFrame) -> DataFrame:
    """Report whether each runner has a matching history record by horse, date and rank."""
    join_keys = [*RUN_KEY, "rank"]
    runners = population.select(*POPULATION, "rank")
    combined = union_labelled(
        {True: history.select(join_keys), False: runners.select(join_keys)}, "is_run"
    )
    # Pre-aggregate so that even a skewed horse partition has only one row per date and rank.
    run_counts = combined.groupBy(join_keys).agg(
        count_if("is_run").alias("n_runs"), bool_or(~col("is_run")).alias("is_asked")
    )
    date_window = Window.partitionBy("horse_id").orderBy("date")
    career_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_stats = run_counts.withColumns(
        {
            "n_same_day": F.sum("n_runs").over(date_window.rangeBetween(0, 0)),
            "last_date": F.max(when(col("n_runs") > 0, col("date"))).over(
                career_window
            ),
        }
    )
    status = first_matching_label(
        {
            "matched": col("n_runs") > 0,
            "rank_differs": col("n_same_day") > 0,
            "horse_missing": isnull("last_date"),
            "history_stale": col("last_date") < col("date"),
            "run_missing": lit(True),
        }
    )
    coverage = history_stats.filter("is_asked").select(
        *join_keys, "n_same_day", status.alias("status")
    )
    return adaptive_skew_join(runners, coverage, join_keys).select(
        *runners.columns, "n_same_day", "status"
    )
