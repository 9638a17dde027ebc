"""Feature encoding: quantile binning, and one-hot encoding for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    floor,
    lit,
    posexplode,
)

from formline.operators.ranking import with_row_number, with_exclusive_running_total
from formline.operators.relational import collect_at_most
from formline.operators.skew import adaptive_skew_join
from formline.sources.storage import materialize


def _unpivot_non_null(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(ids), list(columns), "column_name", "value").dropna(
        subset="value"
    )


def indicator_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table with one indicator per column and distinct non-null value.

    No level is dropped. ``indicator`` is the indicator's name. ``indicator_idx`` is its zero-based
    index, ordered by position in ``columns`` and then by value in code point order.
    """
    levels = _unpivot_non_null(df, [], columns).distinct()
    column_position = array_position(lit(list(columns)), col("column_name"))
    indexed_levels = with_row_number(levels, [column_position, "value"])
    return materialize(
        indexed_levels.select(
            "column_name",
            "value",
            concat_ws("_", "column_name", "value").alias("indicator"),
            (col("position") - 1).cast("int").alias("indicator_idx"),
        )
    )


def sparse_indicators(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One-hot encode ``columns`` in long format: one row per input row and active indicator."""
    unpivoted_df = _unpivot_non_null(df, ids, columns)
    indicators = indicator_table(df, columns)
    encoded_df = adaptive_skew_join(unpivoted_df, indicators, ["column_name", "value"])
    return encoded_df.select(*ids, "indicator", "indicator_idx")


def quantile_edges(df: DataFrame, n_bins: int) -> dict[str, list[float]]:
    """Return the lower bounds of up to ``n_bins`` equal-frequency bins for each double column.

    Quantiles are computed exactly over all rows, so the edges depend only on the values. Equal
    values share a bin, and nulls are not assigned to any bin.
    """
    # Every value is hashed with its column key, and an index is cheaper to hash than a name.
    exploded_df = df.select(posexplode(array(*df.columns)).alias("column_no", "value"))
    value_counts = materialize(
        exploded_df.dropna(subset="value").groupBy("column_no", "value").count()
    )
    cumulative_counts = with_exclusive_running_total(
        value_counts, ["column_no"], ["value"], "count", "before"
    )
    bin_idx = floor(col("before") * n_bins / max(df.count(), 1))
    lower_bounds = cumulative_counts.groupBy("column_no", bin_idx).min("value")
    edges: list[list[float]] = [[] for _ in df.columns]
    for column_idx, _, value in sorted(
        collect_at_most(lower_bounds, n_bins * len(edges))
    ):
        edges[column_idx].append(value)
    return dict(zip(df.columns, edges))
