"""Row numbers, ranks and running totals that never sort a large group in a single task.

A window function sends each group to one task. These operators instead range-partition a large
group by its sort order into slices. Each slice is numbered independently and then offset by the
total of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from formline.operators.skew import SALTS, split_off_hot_keys, adaptive_skew_join
from formline.sources.storage import materialize

SortOrder = Sequence[Column | str]

_SLICE_KEYS = ["_group", "_slice"]


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    # Using the input partition ID as the last range key splits even large runs of identical rows.
    # Range boundaries are nondeterministic, so materialize the slices before they are read twice.
    partitioned = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_slice"
    )
    return materialize(
        partitioned.sortWithinPartitions(*keys, *order_by).withColumns(
            {
                "_group": struct(lit(True), *keys),
                "_slice": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )


def _with_slice_offsets(sliced_df: DataFrame, weight: Column) -> DataFrame:
    slice_totals = sliced_df.groupBy(_SLICE_KEYS).agg(
        F.sum(weight).alias("_total"), F.min("_serial").alias("_first_serial")
    )
    offset = F.sum("_total").over(Window.partitionBy("_group").orderBy("_slice")) - col(
        "_total"
    )
    # Sorted groups share partitions only at their boundaries, so there is at most one row per group
    # plus one per shuffle partition. Materializing gives Spark a size for picking a join strategy.
    return adaptive_skew_join(
        sliced_df, materialize(slice_totals.withColumn("_offset", offset)), _SLICE_KEYS
    )


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str = "position",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, either globally or within groups of any size."""
    with_offsets = _with_slice_offsets(
        _range_partition_and_sort(df, keys, order_by), lit(1)
    )
    row_number = col("_offset") + col("_serial") - col("_first_serial") + 1
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``weight_col`` over the preceding rows, within groups of any size."""
    with_offsets = _with_slice_offsets(
        _range_partition_and_sort(df, keys, order_by), col(weight_col)
    )
    running_total = F.sum(weight_col).over(
        Window.partitionBy(_SLICE_KEYS).orderBy("_serial")
    )
    return with_offsets.select(
        *df.columns,
        (col("_offset") + running_total - col(weight_col)).alias(output_col),
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, for any number of groups of any size."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    ordinary_df, hot_df = split_off_hot_keys(df, keys)
    ordinary_df = ordinary_df.withColumn(output_col, row_number)
    return (
        ordinary_df
        if hot_df is None
        else ordinary_df.unionByName(
            with_row_number(hot_df, order_by, output_col, keys)
        )
    )


def with_group_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "position"
) -> DataFrame:
    """Add an ascending SQL ``RANK`` per group. Ties share a rank and nulls get a null rank."""
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    rank = when(col(value_col).isNotNull(), F.rank().over(window)).cast("long")
    ordinary_df, hot_df = split_off_hot_keys(df, keys)
    ordinary_df = ordinary_df.withColumn(output_col, rank)
    if hot_df is None:
        return ordinary_df
    hot_df = hot_df.withColumn("_key", struct(*keys))
    value_counts = (
        hot_df.filter(col(value_col).isNotNull()).groupBy("_key", value_col).count()
    )
    value_ranks = with_exclusive_running_total(
        value_counts, ["_key"], [value_col], "count", output_col
    ).select("_key", value_col, (col(output_col) + 1).alias(output_col))
    return ordinary_df.unionByName(
        adaptive_skew_join(hot_df, value_ranks, ["_key", value_col], "left").drop(
            "_key"
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task
    before the shuffle. Above that threshold, a salted first pass does the same.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return input_df.withColumn(output_col, row_number).filter(col(output_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", spark_partition_id() % SALTS)
        df = limit_per_group(salted, *keys, "_salt").drop("_salt", output_col)
    return limit_per_group(df, *keys)


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1. Each task emits at most ``n`` rows."""
    row_number = (monotonically_increasing_id() + 1).cast("int")
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(row_number.alias(output_col), "*")
