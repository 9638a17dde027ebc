"""Collection jobs that extract raw tables from calendars and downloaded pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formline.functions.text import parse_compact_date
from formline.operators.relational import split_at_cutoffs, last_per_key, union_labelled
from formline.plans.inputs import Inputs
from formline.racing import extraction, frontier, pages
from formline.racing.extraction import find_missing_keys, records, get_rejected_pages
from formline.racing.pedigree import extract_parent_links
from formline.schemas import FETCH_ORDER, PAGE_KEY
from formline.sources.outputs import Outputs
from formline.sources.storage import materialize
from formline.sources.tables import has_table

FIRST_MONTH = "2023-01"
LAST_MONTH = "2024-06"


def parse_calendars_for_months(inputs: Inputs, months: DataFrame) -> DataFrame:
    """Parse the calendar pages for the given months."""
    calendars = pages.filter_pages_by_key(
        inputs.raw("calendar_pages"), months.select("page_key")
    )
    return extraction.parse_calendars(calendars)


def parse_race_lists_for_days(
    race_list_pages: DataFrame, meeting_days: DataFrame
) -> DataFrame:
    """Parse the race list pages for the given meeting days."""
    matched_pages = pages.filter_pages_by_key(
        race_list_pages, meeting_days, extraction.meeting_day_of_list()
    )
    return extraction.parse_race_lists(matched_pages)


def collect_meeting_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Extract the meeting dates linked from the calendar pages for a range of months.

    Writes ``unreadable_months``.
    """
    months = frontier.month_range(spark, first_month, last_month)
    calendars = materialize(parse_calendars_for_months(Inputs(spark, data_dir), months))
    Outputs(spark, out_dir).save(
        unreadable_months=find_missing_keys(months.select("page_key"), calendars)
    )
    return (
        records(calendars)
        .distinct()
        .withColumn("meeting_date", parse_compact_date("kaisai_date"))
    )


def collect_race_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Extract the race IDs for each meeting day in a range of months, for downstream collection.

    Writes ``race_ids`` and ``lists_without_races``, and returns the reloaded ``race_ids``.
    """
    inputs = Inputs(spark, data_dir)
    days = records(
        parse_calendars_for_months(
            inputs, frontier.month_range(spark, first_month, last_month)
        )
    )
    race_lists = materialize(parse_race_lists_for_days(inputs.pages("race_list"), days))
    race_ids, _ = Outputs(spark, out_dir).save(
        race_ids=records(race_lists).distinct(),
        lists_without_races=get_rejected_pages(race_lists),
    )
    return race_ids


def fetch_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    site: str = "https://racing.example",
) -> DataFrame:
    """Build the crawl frontier, the list of URLs to fetch next.

    Archived result and horse pages are skipped, but pages for entered horses are always refetched
    because their form must be current on race day. Writes ``frontier``.
    """
    inputs = Inputs(spark, data_dir)
    months = frontier.month_range(spark, first_month, last_month)
    days = materialize(records(parse_calendars_for_months(inputs, months)))
    races = records(parse_race_lists_for_days(inputs.pages("race_list"), days))
    entries = inputs.raw("race_entries")
    pending_urls = frontier.build_frontier(
        months,
        always={
            "race_list": days,
            "horse": entries.select("horse_id"),
            "card": entries.select("race_id"),
        },
        unless_stored={
            "result": races.select("race_id"),
            "horse": inputs.raw("race_results").select("horse_id"),
        },
        fetches=inputs.raw("page_fetches"),
        site=site,
    )
    return Outputs(spark, out_dir).save(frontier=pending_urls)[0]


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[str] = ("2024-06-01",),
) -> DataFrame:
    """Merge downloads into the page archive and return each archived page's size and hash.

    Result pages are insert-only and all other pages are upserted, so any crawl can be merged
    idempotently. Downloads are loaded in batches split at ``cut_offs``, so an interruption loses
    at most one batch. Writes ``archive``, and each batch's load outcomes as ``archive_outcomes``.
    """
    outputs = Outputs(spark, out_dir)
    archive = pages.PageArchive(spark, outputs.path("archive"))
    batches = split_at_cutoffs(
        Inputs(spark, data_dir).raw("page_fetches"), "fetched_at", cut_offs
    )
    outcomes = [materialize(archive.load(batch)) for batch in batches]
    outputs.save(
        archive_outcomes=union_labelled(dict(enumerate(outcomes, start=1)), "load")
    )
    return archive.read().select(*PAGE_KEY, "fetch_id", *pages.fingerprint())


def decode_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every download from EUC-JP and flag empty or corrupt pages.

    Writes ``page_texts``.
    """
    fetches = Inputs(spark, data_dir).raw("page_fetches")
    (decoded,) = Outputs(spark, out_dir).save(page_texts=pages.decode_fetches(fetches))
    return pages.decoding_report(fetches, decoded)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of every HTML table in the stored pages, for exploring unknown layouts."""
    return pages.extract_table_rows(Inputs(spark, data_dir).pages())


def extract_raw_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the results tables from stored result pages, including the IDs in their links.

    Writes ``race_results.tsv`` and ``pages_without_results``.
    """
    parsed = materialize(
        extraction.parse_results(Inputs(spark, data_dir).pages("result"))
    )
    Outputs(spark, out_dir).export(
        "race_results",
        records(parsed),
        pages_without_results=get_rejected_pages(parsed),
    )
    return records(parsed)


def extract_raw_race_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each race's title and two lists of condition tokens from stored result pages.

    Writes ``race_headers.tsv``, with the lists serialized as strings, and
    ``pages_without_heading``.
    """
    parsed = materialize(
        extraction.parse_race_headings(Inputs(spark, data_dir).pages("result"))
    )
    serialized = extraction.with_stored_lists(records(parsed))
    Outputs(spark, out_dir).export(
        "race_headers", serialized, pages_without_heading=get_rejected_pages(parsed)
    )
    return records(parsed)


def extract_raw_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "horse_runs",
) -> DataFrame:
    """Extract each horse's past runs from its latest page.

    Writes ``NAME.tsv`` and ``pages_without_runs``.
    """
    parsed = materialize(
        extraction.parse_histories(Inputs(spark, data_dir).pages("horse"))
    )
    Outputs(spark, out_dir).export(
        name, records(parsed), pages_without_runs=get_rejected_pages(parsed)
    )
    return records(parsed)


def extract_pedigrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each horse's ancestors from the merged cells of its pedigree page.

    Writes ``pedigrees`` and ``pages_without_pedigree``.
    """
    parsed = materialize(
        extraction.parse_pedigrees(Inputs(spark, data_dir).pages("pedigree"))
    )
    pedigrees, _ = Outputs(spark, out_dir).save(
        pedigrees=records(parsed), pages_without_pedigree=get_rejected_pages(parsed)
    )
    return pedigrees


def extract_payouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the payout tables from stored result pages.

    Writes ``race_payouts`` and ``pages_without_payouts``.
    """
    parsed = materialize(
        extraction.parse_payouts(Inputs(spark, data_dir).pages("result"))
    )
    payouts, _ = Outputs(spark, out_dir).save(
        race_payouts=records(parsed), pages_without_payouts=get_rejected_pages(parsed)
    )
    return payouts


def parents_from_pedigrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract one row per horse with its sire and dam from pedigree pages, for the ancestry jobs.

    Also reads ``pedigree_fetches``, the output of a separate crawl, if it exists in ``data_dir``.
    Uses the latest page per horse across both sources. Writes ``horse_parents``.
    """
    inputs = Inputs(spark, data_dir)
    fetch_tables = [
        "page_fetches",
        *filter(partial(has_table, spark, data_dir), ["pedigree_fetches"]),
    ]
    parsed = {
        name: extraction.parse_pedigrees(
            pages.deduplicate_fetches(inputs.raw(name), "pedigree")
        )
        for name in fetch_tables
    }
    latest = last_per_key(
        union_labelled(parsed, "crawl"), PAGE_KEY, [*FETCH_ORDER, "crawl"]
    )
    return Outputs(spark, out_dir).save(
        horse_parents=extract_parent_links(materialize(records(latest)))
    )[0]
