"""Relational helpers for deduplication, unions and column validation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")


def collect_at_most(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(nulls).limit(0)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Values must not tie within a key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Values must not tie within a key."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Use an aggregate rather than a window: each task emits one row per key regardless of skew,
    # and columns unused downstream are pruned from the scan.
    ordering = order_by[0] if len(order_by) == 1 else struct(*order_by)
    aggregates = [
        agg_fn(name, ordering).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(df.columns)


def split_at_cutoffs(
    df: DataFrame, column: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into ``len(cutoffs) + 1`` ranges of ``column``. Each cutoff starts a new range.

    Cutoffs must be in ascending order. Rows with a null ``column`` go to the first range.
    """
    value = col(column)
    dtype = df.schema[column].dataType
    at_or_after = [
        value.isNotNull() & (value >= lit(cutoff).cast(dtype)) for cutoff in cutoffs
    ]
    bounds = pairwise([lit(True), *at_or_after, lit(False)])
    return [df.where(start & ~end) for start, end in bounds]


def strip_header_spaces(df: DataFrame) -> DataFrame:
    """Remove all whitespace from column names, so headers that differ only in spacing match."""
    return df.toDF(*("".join(name.split()) for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column with each source's label."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def append_batches(batches: Iterable[DataFrame], batch_col: str = "batch") -> DataFrame:
    """Union batches, numbered from 1. Columns may be missing, reordered or spaced differently."""
    return union_labelled(
        dict(enumerate(map(strip_header_spaces, batches), start=1)), batch_col
    )


def explode_labelled_records(
    label_col: str, records: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return an expression that explodes one wide row into one labelled row per record."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *(value.alias(name) for name, value in record.items()),
        )
        for label, record in records.items()
    ]
    return inline(array(*structs))


def all_not_null(columns: Sequence[str]) -> Column:
    """Test that no column is null. Unlike ``dropna``, this merges with a join's null filter."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
