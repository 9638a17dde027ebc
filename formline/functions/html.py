"""Column functions for parsing HTML pages stored as bytes or decoded text.

Spark cannot decode EUC-JP or parse malformed HTML, so a single Arrow UDF parses each page into
arrays of text and links. Selecting tables, columns and IDs from those arrays runs in the JVM.

Pages are much larger than the rows Spark's default batch size assumes, so these functions cap the
session's Arrow batches at 4 MB unless a limit is already configured.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, get
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from formline.functions import markup
from formline.functions.text import ColumnOrName, first_digits
from formline.session import set_default_arrow_batch_bytes

PAGE_ENCODING = "euc_jp"

_BATCH_BYTES = 4 * 1024 * 1024
# Parsed cells use several times more memory as Python objects than they do in Arrow.
_MAX_PAGES_PER_BATCH = 64

# Pickle the parser module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def _make_batch_parser(
    parse: Callable[[Any], Any], arrow_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    def parse_chunk(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse(page.as_py()) if page.is_valid else None for page in pages],
            arrow_type,
        )

    def parse_batch(pages: pa.Array) -> pa.Array:
        offsets = range(0, max(len(pages), 1), _MAX_PAGES_PER_BATCH)
        return pa.concat_arrays(
            [parse_chunk(pages.slice(i, _MAX_PAGES_PER_BATCH)) for i in offsets]
        )

    return parse_batch


def _apply_page_parser(
    page: ColumnOrName, parse: Callable[[Any], Any], return_type: str
) -> Column:
    set_default_arrow_batch_bytes(SparkSession.active(), _BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    parse_batch = _make_batch_parser(parse, to_arrow_type(spark_type))
    # Mark the UDF nondeterministic, or predicate pushdown would reparse the page for each filter.
    return arrow_udf(parse_batch, spark_type).asNondeterministic()(page)


def page_text(page: ColumnOrName, encoding: str = PAGE_ENCODING) -> Column:
    """Decode the entire page to text, replacing invalid bytes with U+FFFD."""
    return _apply_page_parser(page, lambda raw: markup.decode(raw, encoding), "string")


def page_tables(
    page: ColumnOrName,
    css_class: str | None = None,
    encoding: str = PAGE_ENCODING,
    *,
    positions: int | None = None,
) -> Column:
    """Parse the page's tables into ``headers`` and data ``rows``, optionally filtered by CSS class.

    Leading rows with only ``th`` cells are header rows; the last one supplies ``headers``, with
    spaces removed. Each data row has ``cells`` indexed by grid position and its links' ``hrefs``.

    Set ``positions`` to N if cells are accessed only by header or within the first N positions.
    Later cells remain aligned with their headers, but merged cells are repeated only as needed
    for that alignment, regardless of their ``colspan``.
    """

    def parse(raw: bytes | str) -> list:
        tables = []
        for table in markup.tables(markup.content(raw, encoding), css_class):
            headers, rows = [], []
            grid = list(markup.iter_grid_rows(table))
            expanded_rows = markup.expand_merged_cells(
                [spans for _, _, spans in grid], positions
            )
            for (row, raw_cells, _), texts in zip(grid, expanded_rows):
                if (
                    not rows
                    and raw_cells
                    and all(kind in "hH" for _, kind, _ in raw_cells)
                ):
                    headers = [text and text.replace(" ", "") for text in texts]
                else:
                    rows.append((texts, markup.hrefs(row)))
            tables.append((headers, rows))
        return tables

    row_type = "struct<cells: array<string>, hrefs: array<string>>"
    return _apply_page_parser(
        page, parse, f"array<struct<headers: array<string>, rows: array<{row_type}>>>"
    )


def table_columns(
    page: ColumnOrName, css_class: str, encoding: str = PAGE_ENCODING
) -> Column:
    """Return the cells of the first table with ``css_class``, grouped by start column in row order.

    Merged cells appear once, with their ``text`` and ``hrefs``. Returns null if no table matches.
    """

    def parse(raw: bytes | str) -> list | None:
        for table in markup.tables(markup.content(raw, encoding), css_class):
            columns: dict[int, list] = {}
            for _, raw_cells, _ in markup.iter_grid_rows(table):
                for start_column, _, inner_html in raw_cells:
                    cell = (markup.cell_text(inner_html), markup.hrefs(inner_html))
                    columns.setdefault(start_column, []).append(cell)
            return [columns.get(i, []) for i in range(max(columns, default=-1) + 1)]
        return None

    return _apply_page_parser(
        page, parse, "array<array<struct<text: string, hrefs: array<string>>>>"
    )


def element_links(
    page: ColumnOrName, selector: str, encoding: str = PAGE_ENCODING
) -> Column:
    """Extract the hrefs inside each element matching ``tag``, ``tag.cls`` or ``.cls``."""

    def parse(raw: bytes | str) -> list:
        elements = markup.iter_elements(markup.content(raw, encoding), selector)
        return [markup.hrefs(inner_html) for _, inner_html in elements]

    return _apply_page_parser(page, parse, "array<array<string>>")


def texts_within(
    page: ColumnOrName, selector: str, *tags: str, encoding: str = PAGE_ENCODING
) -> Column:
    """Extract the text of the given tags inside the first matching element, preserving whitespace.

    Returns one array per tag, or null if no element matches.
    """

    def parse(raw: bytes | str) -> tuple | None:
        for _, parent in markup.iter_elements(markup.content(raw, encoding), selector):
            return tuple(
                [markup.text(inner) for _, inner in markup.iter_elements(parent, tag)]
                for tag in tags
            )
        return None

    return _apply_page_parser(
        page, parse, ", ".join(f"{tag} array<string>" for tag in tags)
    )


def header_index(headers: ColumnOrName, header: str) -> Column:
    """Return the zero-based index of a header for use with ``F.get``, or -1 if it is missing."""
    return (array_position(headers, header) - 1).cast("int")


def extract_link_id(
    hrefs: ColumnOrName, path: str, n_digits: int, *, anywhere: bool = False
) -> Column:
    """Extract the ID from the first href starting with ``path`` (containing it if ``anywhere``)."""
    matching_hrefs = F.filter(
        hrefs, lambda href: href.contains(path) if anywhere else href.startswith(path)
    )
    return first_digits(get(matching_hrefs, 0), n_digits)
