"""Helpers for applying Python functions to a partition's Arrow batches in small chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use dozens of bytes per character. This size keeps them in the CPU cache.
_CHUNK_BYTES = 256 * 1024
_MAX_ROWS_PER_BATCH = 256
_OUTPUT_BYTES = 4 * 1024 * 1024


class EncodedTokens(NamedTuple):
    """Dictionary-encoded words or lines: each token's source row and index into ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def _dictionary_encode(
    token_lists: pa.Array, predicate: Callable[[pa.Array], pa.Array]
) -> EncodedTokens:
    tokens = token_lists.flatten()
    mask = predicate(tokens)
    encoded = tokens.filter(mask).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(mask)
    return EncodedTokens(
        row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def split_words(texts: pa.Array) -> EncodedTokens:
    """Split into words on space, tab, line feed, vertical tab, form feed and carriage return."""
    return _dictionary_encode(
        pc.ascii_split_whitespace(texts), lambda words: pc.not_equal(words, "")
    )


def split_lines(texts: pa.Array) -> EncodedTokens:
    """Split into lines, dropping those that are empty or contain only ASCII whitespace."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines, lambda line: pc.not_equal(pc.ascii_trim_whitespace(line), "")
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``np.unique`` on hash values."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield small chunks of whole rows as (other columns, ``text``). Null text becomes empty."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        texts = batch["text"]
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
        for start, stop in pairwise(
            [0, *split_indices, len(batch)] if len(batch) else []
        ):
            yield other_columns[start:stop], texts[start:stop].fill_null("")


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns defined in ``schema_ddl``.

    ``func`` must return one sequence per new column, each with one value per input text.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    schema = StructType([*df.drop("text").schema, *added_schema])
    names = schema.names
    types = to_arrow_schema(added_schema).types

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for other_columns, texts in iter_text_chunks(batches):
            new_columns = [
                pa.array(values, dtype) for values, dtype in zip(func(texts), types)
            ]
            yield pa.RecordBatch.from_arrays(
                [*other_columns.columns, *new_columns], names
            )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, buffering only small batches."""
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names
    types = to_arrow_schema(schema).types

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_ROWS_PER_BATCH):
                chunk = batch.slice(start, _MAX_ROWS_PER_BATCH)
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, (str, bytes)) else 64 for value in row
            )
            if buffer_size >= _OUTPUT_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)
