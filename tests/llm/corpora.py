"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formline.operators.skew import BROADCAST_BYTES_SETTING

# Force small tables to use the join strategies and partitioning of large tables.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 5,
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n\n",
    "\x00",
    "a",
    " \t\x0b\x0c\r ",
    "İı ſ K É é",
    "😀     \x85 \x1c",
    "é ﻿ 馬が走る\r\n馬が走る\r\n",
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words. Texts with different seeds are unlikely to share a word trigram."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source, lang)``. Trailing fields are optional."""
    return table(spark, rows, "doc_id long, text string, source string, lang string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("own") for name in (*names, "_digest", "with.dot")}
    )
