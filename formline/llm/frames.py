"""Column and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)

from formline.operators.skew import broadcast_if_small
from formline.sources.storage import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def unused_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sample_by_id(df: DataFrame, max_ids: int) -> DataFrame:
    """Sample the rows of the ``max_ids`` ids with the lowest hashes, independent of partitioning."""
    n_rows = df.count()
    if n_rows <= max_ids:
        return df
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    # About 2 * max_ids ids hash below this bound if ids are unique. Otherwise it may need to grow.
    bound = 2.0**64 * max_ids / n_rows
    while True:
        hashes = (
            df.filter(id_hash <= bound)
            .select(id_hash.alias("draw"))
            .distinct()
            .orderBy("draw")
        )
        n_ids, cutoff = hashes.limit(max_ids).agg(count("*"), F.max("draw")).first()
        if n_ids == max_ids or bound >= 2**63:
            return df.filter(id_hash <= lit(cutoff))
        bound *= 16


def prepare_text_join(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Add a join hint to a narrow, materialized table so joining it to texts never sorts them.

    If the table is small enough to broadcast, the texts are not shuffled either.
    """
    return broadcast_if_small(df, extra_bytes, otherwise="shuffle_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving all columns of ``docs``.

    All rows with a matching id are dropped. The comparison is null-safe.
    """
    id_col = unused_name(docs, "unwanted_id")
    ids = materialize(excluded.select(col("doc_id").alias(id_col)))
    return docs.join(
        prepare_text_join(ids), col("doc_id").eqNullSafe(col(id_col)), "left_anti"
    )
