"""Test helpers for comparing DataFrames and running SQL against a data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from formline.operators.skew import HOT_KEY_ROWS_SETTING


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def read_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def evaluate(
    spark: SparkSession, expression: Column, inputs: Sequence, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, exposed as the column ``cell``."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"at int, cell {data_type}")
    return [
        value
        for _, value in sorted(collect_rows(df.coalesce(1).select("at", expression)))
    ]


def _row_sort_key(row: Sequence) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [
        repr(value) if not isinstance(value, float) else "" for value in row
    ], floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(tuple, expected)
    )
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def area_under_roc(is_positive: pd.Series, score: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    n_positive = is_positive.sum()
    u_statistic = (
        score.rank()[is_positive.astype(bool)].sum() - n_positive * (n_positive + 1) / 2
    )
    return u_statistic / (n_positive * (len(score) - n_positive))


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(actual: DataFrame, data_dir: Path | str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    rows = expected.fetchall()
    assert rows, "A comparison without rows would prove nothing"
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, rows)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def as_if_large(hot_key_threshold: int) -> dict[str, object]:
    """Return settings that force hot-key handling and multiple partitions on small tables."""
    return {
        HOT_KEY_ROWS_SETTING: hot_key_threshold,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
