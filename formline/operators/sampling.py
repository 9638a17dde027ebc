"""Seeded sampling with exact per-class quotas, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from formline.operators.relational import collect_at_most
from formline.sources.storage import materialize, scratch_scope

ClassSizes = Mapping[Hashable, int]

MAX_CLASSES = 1000
_BUCKET_BITS = 14


def _lookup_by_class(label_col: str, values: Mapping[Hashable, Column]) -> Column:
    return coalesce(
        *(when(col(label_col).eqNullSafe(k), value) for k, value in values.items())
    )


def _find_cutoff_buckets(
    hashed_df: DataFrame, label_col: str, quota_fn: Callable[[ClassSizes], ClassSizes]
) -> list[Row]:
    """Find the bucket where each class reaches its quota and how many rows to take from it."""
    with scratch_scope(hashed_df.sparkSession):
        histogram = materialize(hashed_df.groupBy(label_col, "_bucket").count())
        sizes = dict(
            collect_at_most(histogram.groupBy(label_col).sum("count"), MAX_CLASSES)
        )
        quotas = {
            key: lit(min(n, sizes.get(key, 0))) for key, n in quota_fn(sizes).items()
        }
        if not quotas:
            return []
        n_preceding = F.sum("count").over(
            Window.partitionBy(label_col).orderBy("_bucket")
        ) - col("count")
        remaining_quotas = histogram.withColumn(
            "_places", _lookup_by_class(label_col, quotas) - n_preceding
        )
        return collect_at_most(
            remaining_quotas.filter("_places BETWEEN 1 AND count"), MAX_CLASSES
        )


def exact_stratified_filter(
    df: DataFrame,
    label_col: str,
    id_col: str,
    quota_fn: Callable[[ClassSizes], ClassSizes],
    seed: int,
) -> Column:
    """Return a predicate that selects exactly ``quota_fn(class sizes)`` rows of each class.

    Rows are ordered by a seeded hash of their unique ``id_col`` and selected up to the class's
    cutoff. A 16,384-bucket histogram of the hashes locates the bucket containing that cutoff, and
    only this bucket is sorted. The full rows are never shuffled.
    """
    row_hash = xxhash64(lit(seed).cast("long"), id_col)
    sort_key = struct(row_hash.alias("lot"), col(id_col).alias("id"))
    hashed_df = df.select(
        label_col,
        sort_key.alias("_ticket"),
        shiftright(row_hash, 64 - _BUCKET_BITS).alias("_bucket"),
    )
    cutoffs = _find_cutoff_buckets(hashed_df, label_col, quota_fn)
    if not cutoffs:
        return lit(False)

    cutoff_bucket = _lookup_by_class(
        label_col, {row[label_col]: lit(row["_bucket"]) for row in cutoffs}
    )
    remaining_quota = _lookup_by_class(
        label_col, {row[label_col]: lit(row["_places"]) for row in cutoffs}
    )
    cutoff_df = (
        hashed_df.filter(col("_bucket") == cutoff_bucket)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(label_col).orderBy("_ticket")),
        )
        .filter(col("_place") == remaining_quota)
        .select(label_col, "_ticket.*")
    )
    sort_key_type = hashed_df.schema["_ticket"].dataType
    cutoff_keys = {
        key: struct(lit(cutoff_hash), lit(cutoff_id)).cast(sort_key_type)
        for key, cutoff_hash, cutoff_id in collect_at_most(cutoff_df, MAX_CLASSES)
    }
    return coalesce(sort_key <= _lookup_by_class(label_col, cutoff_keys), lit(False))


def with_stratified_split(
    df: DataFrame, label_col: str, id_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` per class (rounded half up), else ``train``."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}"
        )
    exact_fraction = Fraction(str(test_fraction))

    def compute_quotas(sizes: ClassSizes) -> ClassSizes:
        return {
            key: int(size * exact_fraction + Fraction(1, 2))
            for key, size in sizes.items()
        }

    is_test = exact_stratified_filter(df, label_col, id_col, compute_quotas, seed)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def undersample(
    df: DataFrame,
    label_col: str,
    id_col: str,
    majority: Hashable,
    minority: Hashable,
    seed: int,
) -> Column:
    """Return a predicate that downsamples only class ``majority``, to the size of ``minority``."""
    is_sampled = exact_stratified_filter(
        df, label_col, id_col, lambda sizes: {majority: sizes.get(minority, 0)}, seed
    )
    return ~col(label_col).eqNullSafe(majority) | is_sampled
