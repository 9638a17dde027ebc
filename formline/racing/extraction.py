"""Parse stored pages into raw tables.

Every ``parse_*`` function returns one row per page, replacing ``content`` with ``records`` (the
extracted rows) and ``problem`` (the rejection reason, if any). Each page is parsed once for both
:func:`records` and :func:`get_rejected_pages`, and a malformed page never fails the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import update_wrapper
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from formline.functions import html
from formline.functions.text import (
    first_digits,
    first_match,
    is_blank,
    serialize_list,
    remove_spaces,
    extract_words,
)
from formline.operators.relational import first_matching_label
from formline.schemas import (
    FETCH_ORDER,
    PAGE_KEY,
    PAYOUT_CELLS,
    RESULT_HEADERS,
    RUN_HEADERS,
)

# Maps each ID column to the URL path that contains it and its number of digits.
ID_LINKS = {
    "horse_id": ("/horse/", 10),
    "jockey_id": ("/jockey/", 5),
    "trainer_id": ("/trainer/", 5),
    "owner_id": ("/owner/", 6),
}
_HORSE_ID_DIGITS = ID_LINKS["horse_id"][1]


def records(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Explode the parsed records into rows, appending the given page-level columns."""
    return parsed.select(inline("records"), *page_columns)


def get_rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that produced no records, with the rejection reason."""
    return parsed.filter(col("problem").isNotNull()).drop("records")


def find_missing_keys(expected_keys: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the keys in single-column ``expected_keys`` that have no records, with the reason."""
    statuses = parsed.select("page_key", coalesce("problem", lit("")).alias("problem"))
    joined = expected_keys.toDF("page_key").join(statuses, "page_key", "left")
    return joined.fillna("no_page", "problem").filter(col("problem") != "")


class _ParseSpec(NamedTuple):
    """Parser expressions. ``rows`` and ``problems`` can reference the extracted ``found`` column."""

    found: Column
    rows: Column
    problems: Mapping[str, Column]

    def judged(self, extracted: DataFrame) -> DataFrame:
        no_rows = size("records") == 0
        rejection_rules = {
            "empty_page": col("is_empty"),
            **self.problems,
            "no_rows": no_rows,
        }
        with_records = extracted.withColumn("records", self.rows)
        return with_records.withColumn(
            "problem", first_matching_label(rejection_rules)
        ).drop("found")


def _read(pages: DataFrame, extractors: Mapping[str, Column]) -> DataFrame:
    return pages.withColumns({**extractors, "is_empty": is_blank("content")}).drop(
        "content"
    )


class Parser:
    """Decorator that turns a ``_ParseSpec`` factory into a transformation on a pages DataFrame."""

    def __init__(self, spec_factory: Callable[[], _ParseSpec]) -> None:
        update_wrapper(self, spec_factory)
        self.reading = spec_factory

    def __call__(self, pages: DataFrame) -> DataFrame:
        spec = self.reading()
        return spec.judged(_read(pages, {"found": spec.found})).drop("is_empty")


def parse_together(pages: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Apply several parsers in one pass. Get each result with :func:`select_parser_output`."""
    specs = {name: parser.reading() for name, parser in parsers.items()}
    # Extracting in a single projection uses one Python worker per task instead of one per parser.
    extracted = _read(pages, {name: spec.found for name, spec in specs.items()})
    for name, spec in specs.items():
        parsed = spec.judged(extracted.withColumn("found", col(name)))
        extracted = parsed.withColumn(name, struct("records", "problem")).drop(
            "records", "problem"
        )
    return extracted.drop("is_empty")


def select_parser_output(parsed: DataFrame, name: str) -> DataFrame:
    return parsed.select(*PAGE_KEY, *FETCH_ORDER, f"{name}.records", f"{name}.problem")


def _build_id_records(
    links: Column,
    extract_id: Callable[[Column], Column],
    id_name: str,
    *leading_columns: Column,
) -> Column:
    ids = array_distinct(array_compact(transform(links, extract_id)))
    return transform(
        ids, lambda id_value: struct(*leading_columns, id_value.alias(id_name))
    )


def _build_row_records(
    rows: Column, key_name: str, extract_fields: Callable[[Column], list[Column]]
) -> Column:
    key = col("page_key").alias(key_name)
    return transform(
        rows, lambda row, idx: struct(key, idx.alias("row_idx"), *extract_fields(row))
    )


def _cells_by_header(row: Column, headers: Mapping[str, str]) -> list[Column]:
    return [
        get(row["cells"], html.header_index("found.headers", header)).alias(name)
        for name, header in headers.items()
    ]


@Parser
def parse_calendars() -> _ParseSpec:
    """Extract the meeting dates linked from each monthly calendar table as ``kaisai_date``."""
    meeting_dates = _build_id_records(
        col("found"),
        lambda href: first_match(href, "kaisai_date=([0-9]{8})"),
        "kaisai_date",
    )
    links = get(html.element_links("content", "table.Calendar_Table"), 0)
    return _ParseSpec(links, meeting_dates, {"no_calendar_table": isnull("found")})


def meeting_day_of_list() -> Column:
    """Return the ``yyyyMMdd`` meeting date that prefixes a race list's page key."""
    return substring("page_key", 1, 8)


@Parser
def parse_race_lists() -> _ParseSpec:
    """Extract ``race_id`` from the first link of each list item. Later links point to videos."""
    races = _build_id_records(
        col("found"),
        lambda hrefs: first_match(get(hrefs, 0), "race_id=([0-9]{12})"),
        "race_id",
        meeting_day_of_list().alias("kaisai_date"),
    )
    return _ParseSpec(html.element_links("content", ".RaceList_DataItem"), races, {})


@Parser
def parse_entry_lists() -> _ParseSpec:
    """Extract ``horse_id`` from the first link of each horse cell on a race's entry page."""
    horses = _build_id_records(
        col("found"),
        lambda hrefs: first_digits(get(hrefs, 0), _HORSE_ID_DIGITS),
        "horse_id",
        col("page_key").alias("race_id"),
    )
    return _ParseSpec(html.element_links("content", "td.Horse_Info"), horses, {})


@Parser
def parse_results() -> _ParseSpec:
    """Extract every results table row, including non-finishers, with the four IDs in its links.

    IDs are extracted per row, so a missing link nulls that ID without misaligning the others.
    """

    def extract_fields(row: Column) -> list[Column]:
        ids = [
            html.extract_link_id(row["hrefs"], *link).alias(name)
            for name, link in ID_LINKS.items()
        ]
        return [*ids, *_cells_by_header(row, RESULT_HEADERS)]

    table = get(html.page_tables("content", "race_table_01", positions=0), 0)
    rows = _build_row_records(col("found.rows"), "race_id", extract_fields)
    return _ParseSpec(table, rows, {"no_results_table": isnull("found")})


@Parser
def parse_race_headings() -> _ParseSpec:
    """Extract a result page's ``title`` and tokenize its two lines of conditions into ``info1``
    (course, weather, going, start) and ``info2`` (date, meeting, class)."""
    title = get("found.h1", 0)
    course_line = get("found.p", 0)
    meeting_line = get("found.p", 1)
    heading = struct(
        col("page_key").alias("race_id"),
        title.alias("title"),
        extract_words(remove_spaces(course_line), keep_colons=True).alias("info1"),
        extract_words(meeting_line).alias("info2"),
    )
    is_complete = title.isNotNull() & meeting_line.isNotNull()
    return _ParseSpec(
        html.texts_within("content", "div.data_intro", "h1", "p"),
        when(is_complete, array(heading)),
        {"no_heading": isnull("found"), "incomplete_heading": ~is_complete},
    )


def with_stored_lists(headings: DataFrame) -> DataFrame:
    """Serialize the headings' token arrays to the string format used in raw tables."""
    return headings.withColumns(
        {name: serialize_list(name) for name in ("info1", "info2")}
    )


@Parser
def parse_payouts() -> _ParseSpec:
    """Extract all payout rows on a result page, indexed consecutively across its tables."""

    def extract_fields(row: Column) -> list[Column]:
        return [
            get(row["cells"], idx).alias(name) for idx, name in enumerate(PAYOUT_CELLS)
        ]

    rows = _build_row_records(flatten("found.rows"), "race_id", extract_fields)
    tables = html.page_tables("content", "pay_table", positions=len(PAYOUT_CELLS))
    return _ParseSpec(tables, rows, {"no_payout_table": size("found") == 0})


@Parser
def parse_histories() -> _ParseSpec:
    """Extract a horse's past runs from the first table with both a date and a finish header."""

    def has_run_headers(table: Column) -> Column:
        headers = table["headers"]
        return array_contains(headers, RUN_HEADERS["run_date"]) & array_contains(
            headers, RUN_HEADERS["finish"]
        )

    table = get(F.filter(html.page_tables("content", positions=0), has_run_headers), 0)
    rows = _build_row_records(
        col("found.rows"), "horse_id", lambda row: _cells_by_header(row, RUN_HEADERS)
    )
    return _ParseSpec(table, rows, {"no_past_runs_table": isnull("found")})


@Parser
def parse_pedigrees() -> _ParseSpec:
    """Extract a horse's ancestors. Parents are ``generation`` 1, and sires have even slots."""

    def build_generation_records(cells: Column, column_idx: Column) -> Column:
        return transform(
            cells,
            lambda cell, slot: struct(
                col("page_key").alias("horse_id"),
                (column_idx + 1).alias("generation"),
                slot.alias("slot"),
                first_digits(get(cell["hrefs"], 0), _HORSE_ID_DIGITS).alias(
                    "ancestor_id"
                ),
                cell["text"].alias("ancestor_name"),
            ),
        )

    columns = html.table_columns("content", "blood_table")
    ancestors = flatten(transform("found", build_generation_records))
    return _ParseSpec(columns, ancestors, {"no_pedigree_table": isnull("found")})
