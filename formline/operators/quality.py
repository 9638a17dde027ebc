"""Data quality checks. Each check covers all of its columns in the same pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from formline.functions.text import is_blank, is_number
from formline.operators.ranking import with_row_number
from formline.operators.relational import (
    collect_at_most,
    first_matching_label,
    explode_labelled_records,
    create_local_df,
)
from formline.operators.skew import aggregate_in_bounded_partitions

_DRIFT_DECIMALS = 6


def _summarize(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per label."""
    return df.agg(explode_labelled_records(label_col, aggregates))


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type, total, non-null and null counts, and null fraction."""
    counts = _summarize(
        df,
        "column_name",
        {
            name: {
                "data_type": lit(dtype),
                "n_rows": count("*"),
                "n_filled": count(name),
            }
            for name, dtype in df.dtypes
        },
    )
    n_null = col("n_rows") - col("n_filled")
    return counts.withColumns(
        {"n_null": n_null, "null_share": try_divide(n_null, "n_rows")}
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Count the blank, non-blank and numeric values in each string column and infer its type."""
    counts = _summarize(
        df,
        "column_name",
        {
            field.name: {
                "n_rows": count("*"),
                "n_missing": count_if(is_blank(field.name)),
                "n_filled": count_if(~is_blank(field.name)),
                "n_numbers": count_if(is_number(field.name)),
                "n_points": count_if(col(field.name).contains(".")),
            }
            for field in df.schema
            if isinstance(field.dataType, StringType)
        },
    )
    inferred_type = (
        when(col("n_filled") == 0, "empty")
        .when(col("n_numbers") < col("n_filled"), "text")
        .when(col("n_points") > 0, "float")
        .otherwise("integer")
    )
    return counts.withColumn("inferred_type", inferred_type).drop("n_points")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts, excluding the first row. Nulls compare equal."""
    key_counts = df.groupBy(*keys).agg((count("*") - 1).alias("n_duplicates"))
    return key_counts.filter(col("n_duplicates") > 0)


def count_duplicate_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`find_duplicate_keys`, plus each key's distinct row count (1 for exact copies)."""
    versions = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    key_counts = versions.groupBy(*keys).agg(
        (F.sum("_copies") - 1).alias("n_duplicates"), count("*").alias("n_versions")
    )
    return key_counts.filter(col("n_duplicates") > 0)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example if any key is duplicated."""
    example = find_duplicate_keys(df, keys).first()
    if example is not None:
        raise ValueError(
            f"{', '.join(keys)} should be unique, but found {example.asDict()}"
        )


def table_health(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the total counts of rows, duplicates by key and null cells."""
    null_count = sum(col(name).isNull().cast("int") for name in df.columns)
    aggregates = count("*").alias("_rows"), F.sum("_nulls").alias("_nulls")
    key_counts = aggregate_in_bounded_partitions(
        df.select(*keys, null_count.alias("_nulls")),
        keys,
        lambda input_df: input_df.groupBy(*keys).agg(*aggregates),
    )
    totals = {
        "n_rows": "_rows",
        "n_duplicates": col("_rows") - 1,
        "n_null_cells": "_nulls",
    }
    return key_counts.agg(
        *(coalesce(F.sum(v), lit(0)).alias(name) for name, v in totals.items())
    )


def category_counts(df: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    """Count rows by their first matching condition. Empty categories get a count of 0."""
    return _summarize(
        df.select(first_matching_label(categories).alias("category")),
        "category",
        {name: {"n_rows": count_if(col("category") == name)} for name in categories},
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per column and rank the values by descending frequency."""
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    numbered = with_row_number(counts, [desc("n_rows"), "value"], keys=["column_name"])
    return numbered.withColumn("position", col("position").cast("int"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count and the null count of each column."""
    return _summarize(
        df,
        "column_name",
        {
            name: {
                "n_distinct": count_distinct(name),
                "n_missing": count_if(col(name).isNull()),
            }
            for name in df.columns
        },
    )


def _value_ranges(
    df: DataFrame, columns: Sequence[str], bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    def count_out_of_range(name: str) -> Column:
        if name not in bounds:
            return lit(0).cast("long")
        low, high = (F.round(lit(bound), _DRIFT_DECIMALS) for bound in bounds[name])
        return count_if(~F.round(name, _DRIFT_DECIMALS).between(low, high))

    return _summarize(
        df.select([col(name).cast("double") for name in columns]),
        "feature",
        {
            name: {
                "n_rows": count("*"),
                "n_null": count_if(col(name).isNull()),
                "mean_value": avg(name),
                "min_value": F.min(name),
                "max_value": F.max(name),
                "n_outside": count_out_of_range(name),
            }
            for name in columns
        },
    )


def range_drift(
    baseline_df: DataFrame, comparison_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Profile numeric columns in two DataFrames, counting values outside the baseline range."""
    baseline_stats = _value_ranges(baseline_df, columns, {})
    rows = collect_at_most(baseline_stats, len(columns))
    bounds = {
        row.feature: (row.min_value, row.max_value)
        for row in rows
        if row.min_value is not None
    }
    return (
        create_local_df(baseline_df.sparkSession, rows, baseline_stats.schema),
        _value_ranges(comparison_df, columns, bounds),
    )
