"""Approximate aggregations in which each task emits a fixed-size sketch instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from formline.operators.relational import explode_labelled_records


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's percentiles with a relative rank error of at most ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    aggregates = {
        name: {
            "n_values": count(name),
            "values": percentile_approx(
                col(name).cast("double"), probabilities, accuracy
            ),
        }
        for name in columns
    }
    return (
        df.agg(explode_labelled_records("feature", aggregates))
        .select("*", posexplode(lit(list(percentiles))).alias("at", "percent"))
        .select("feature", "percent", "n_values", get("values", "at").alias("value"))
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find every value that makes up at least the fraction ``support`` of a column's non-nulls.

    Frequency estimates are accurate to within ``support / 10``, so values slightly below the
    threshold may also be returned, but none below ``support / 2``.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
    top_k = math.ceil(2 / support)
    n_counters = math.ceil(35 / support)
    aggregates = {
        name: {
            "n_total": count(name),
            "top": expr(
                f"approx_top_k(`{name}`, {top_k}, {n_counters}) FILTER (WHERE `{name}` IS NOT NULL)"
            ),
        }
        for name in columns
    }
    return (
        df.agg(explode_labelled_records("column_name", aggregates))
        .select("column_name", inline("top").alias("value", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= 0.75 * support * col("n_total"))
    )


def approx_distinct_rollup(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return exact ``n_rows`` and estimated ``n_distinct`` per group, subtotal and grand total.

    Subtotals merge the per-group theta sketches instead of rescanning the rows. A sketch keeps the
    8,192 smallest hashes, so it is exact up to that cardinality, has about 1% error above it, and
    is unaffected by row order or duplicates.
    """
    size_log2 = 13
    sketches = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(value_col, size_log2).alias("sketch"),
    )
    return sketches.rollup(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(theta_union_agg("sketch", size_log2)).alias("n_distinct"),
    )
