"""Hot key detection, and joins and aggregations that stay balanced under data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from formline.sources.storage import materialize

HOT_KEY_ROWS_SETTING = "spark.formline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Number of salt buckets per hot key.
SALTS = 256
# Maximum estimated size at which a table is broadcast instead of shuffled.
BROADCAST_BYTES_SETTING = "spark.formline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Target rows per task for sorts and aggregations that are partitioned by row count.
TASK_ROWS_SETTING = "spark.formline.taskRows"
DEFAULT_TASK_ROWS = 400_000
# Estimated size of a narrow numeric row in a join's hash table.
_ROW_BYTES = 64
# Expected number of sampled rows for a key exactly at the threshold.
_MIN_SAMPLED_ROWS_PER_HOT_KEY = 200
# A key above this fraction of all rows is hot once it exceeds a tenth of the threshold.
_DOMINANT_SHARE = 1 / 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is spread across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Any number of hot values of ``keys``, held as a materialized DataFrame of their hashes."""

    keys: Sequence[str]
    hashes: DataFrame

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that flags rows with a hot key."""
        hashed_df = df.withColumn("_key_hash", xxhash64(*self.keys))
        flags = self.hashes.withColumn(output_col, lit(True))
        flagged_df = adaptive_skew_join(hashed_df, flags, ["_key_hash"], "left")
        return flagged_df.drop("_key_hash").fillna(False, output_col)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys, or ``None`` if there are none. ``df`` should be cheap to scan.

    Key counts are estimated from a sample. The estimate only selects which of two exact plans
    handles a key, so it never affects results. Null is treated like any other key.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _MIN_SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = df.select(xxhash64(*keys).alias("_key_hash")).sample(fraction, 0)
    key_counts = sample.groupBy("_key_hash").count()
    sample_size, max_count = key_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    scaled_threshold = threshold * fraction
    cutoff = min(
        scaled_threshold, max(scaled_threshold / 10, sample_size * _DOMINANT_SHARE)
    )
    if max_count <= cutoff:
        return None
    return HotKeys(
        keys, materialize(key_counts.filter(col("count") > cutoff).drop("count"))
    )


def split_off_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into ordinary-key rows and hot-key rows (``None`` if no key is hot)."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    flagged_df = hot_keys.mark(df, "_is_hot")
    is_hot = col("_is_hot")
    return flagged_df.filter(~is_hot).drop("_is_hot"), flagged_df.filter(is_hot).drop(
        "_is_hot"
    )


def broadcast_if_small(
    df: DataFrame, extra_bytes: Column | None = None, otherwise: str | None = None
) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit. ``df`` should be cheap to scan.

    ``extra_bytes`` is the size of a row's strings and arrays. A larger DataFrame is left to be
    shuffled, with the join hint ``otherwise`` if one is given.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    variable_bytes = (
        lit(0) if extra_bytes is None else zeroifnull(extra_bytes.cast("long"))
    )
    if (df.agg(F.sum(variable_bytes + _ROW_BYTES)).first()[0] or 0) <= max_bytes:
        return broadcast(df)
    return df.hint(otherwise) if otherwise else df


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    return math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_for_fan_out(
    df: DataFrame, keys: Sequence[str], n_output_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` before a fan-out step, sized for ``n_output_rows`` if known.

    Adaptive query execution (AQE) coalesces partitions by input size, which ignores the fan-out.
    It does not override an explicit partition count.
    """
    spark = df.sparkSession
    return df.repartition(
        max(_get_shuffle_partitions(spark), _estimate_task_count(spark, n_output_rows)),
        *keys,
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to bound task size.

    Spark sizes tasks by compressed bytes, which underestimates the memory narrow rows need, and
    never exceeds the session's shuffle partition count. Small DataFrames are returned unchanged.
    """
    spark = df.sparkSession
    n_tasks = _estimate_task_count(spark, n_rows)
    if n_tasks <= min(
        _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(n_tasks, *keys)


def aggregate_in_bounded_partitions(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate by nearly unique ``keys``, with a bounded number of keys per task.

    By default, partial aggregation would make each scan task hold nearly all of its rows. Only
    hot keys benefit from it, so only they are still aggregated before the shuffle.
    """
    n_rows = df.count()
    if repartition_by_row_count(df, keys, n_rows) is df:
        return agg_fn(df)
    ordinary_df, hot_df = split_off_hot_keys(df, keys)
    aggregated = agg_fn(repartition_by_row_count(ordinary_df, keys, n_rows))
    return aggregated if hot_df is None else aggregated.unionByName(agg_fn(hot_df))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Run a salted inner join, for high fan-out joins with few ``right`` rows per key.

    For hot keys, ``left`` rows are salted and ``right`` rows are replicated to every salt value.
    """

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = hot_keys.mark(df, "_is_hot") if hot_keys else df
        return flagged_df.withColumn("_salt", salt).drop("_is_hot")

    n_salts = when(col("_is_hot"), SALTS).otherwise(1) if hot_keys else lit(1)
    salted = with_salt(left, pmod(F.hash(*left.columns), n_salts))
    replicated = with_salt(right, explode(sequence(lit(0), n_salts - 1)))
    join_keys = [*keys, "_salt"]
    return (
        repartition_for_fan_out(salted, join_keys)
        .join(repartition_for_fan_out(replicated, join_keys), join_keys)
        .drop("_salt")
    )


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions AQE can always split.

    Spark splits a skewed join only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That excludes the most common case: joining rows
    to an aggregate over the same keys. Adding a hash of the keys as a join key forces dedicated
    shuffles without changing the result. A side known to be small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    left_types = {field.name: field.dataType for field in left.schema}
    if any(
        right.schema[key].dataType.simpleString() != left_types[key].simpleString()
        for key in keys
    ):
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides"
        )
    joined = left.withColumn("_digest", key_hash).join(
        right.withColumn("_digest", key_hash), [*keys, "_digest"], how
    )
    return joined.drop("_digest")
