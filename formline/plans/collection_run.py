"""Resumable collection pipeline that builds the raw tables for a range of months."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from formline.operators import quality
from formline.operators.relational import union_labelled
from formline.plans.collection import (
    FIRST_MONTH,
    LAST_MONTH,
    parse_calendars_for_months,
    parse_race_lists_for_days,
)
from formline.plans.inputs import Inputs
from formline.plans.stages import StageCache
from formline.racing import extraction
from formline.racing.extraction import records
from formline.racing.frontier import month_range
from formline.racing.pages import PageArchive, filter_pages_by_key
from formline.schemas import RUNNER_KEY
from formline.session import run_concurrently

_LINES_PER_RACE = 1_000_000


def _with_line_ids(results: DataFrame) -> DataFrame:
    race_offset = col("race_id").cast("long") * _LINES_PER_RACE
    return results.withColumn("line_id", race_offset + col("row_idx"))


class _RawTableSource(NamedTuple):
    """Extraction settings for a raw table, including the table name that cleaning jobs read."""

    kind: str
    parse: extraction.Parser
    stored_as: str
    finish: Callable[[DataFrame], DataFrame] = lambda df: df


_SOURCES = {
    "results": _RawTableSource(
        "result", extraction.parse_results, "race_results", _with_line_ids
    ),
    "race_info": _RawTableSource(
        "result",
        extraction.parse_race_headings,
        "race_headers",
        extraction.with_stored_lists,
    ),
    "payouts": _RawTableSource("result", extraction.parse_payouts, "race_payouts"),
    "history": _RawTableSource("horse", extraction.parse_histories, "horse_runs"),
    "pedigrees": _RawTableSource("pedigree", extraction.parse_pedigrees, "pedigrees"),
}


class _CollectedTable(NamedTuple):
    """The requested keys, parsed pages and output rows of one raw table."""

    wanted: DataFrame
    parsed: DataFrame
    rows: DataFrame

    def counts(self) -> DataFrame:
        metric_dfs = {
            "n_wanted": self.wanted,
            "n_stored": self.parsed,
            "n_parsed": self.parsed.filter(isnull("problem")),
            "n_rows": self.rows,
        }
        labels = union_labelled(
            {name: df.select() for name, df in metric_dfs.items()}, "tally"
        )
        return labels.agg(
            *(count_if(col("tally") == name).alias(name) for name in metric_dfs)
        )


def _extract_tables_for_kind(
    stages: StageCache, archive: PageArchive, wanted: DataFrame, kind: str
) -> dict[str, _CollectedTable]:
    """Parse the requested pages of one kind in a single pass and write all derived tables."""
    parsers = {
        name: source.parse for name, source in _SOURCES.items() if source.kind == kind
    }
    all_parsed = stages.table(
        f"parsed_{kind}_pages",
        lambda: extraction.parse_together(
            filter_pages_by_key(archive.read(kind), wanted), parsers
        ),
    )

    def write_table(name: str) -> _CollectedTable:
        source = _SOURCES[name]
        parsed = extraction.select_parser_output(all_parsed, name)
        extracted = records(parsed, "fetched_at").withColumnRenamed(
            "fetched_at", "scraped_at"
        )
        saved = stages.table(source.stored_as, lambda: source.finish(extracted))
        return _CollectedTable(wanted, parsed, saved)

    return _map_concurrently(wanted.sparkSession, list(parsers), write_table)


def _map_concurrently(
    spark: SparkSession, names: Sequence[str], action: Callable
) -> dict:
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )


def collect_raw_tables(
    inputs: Inputs, stages: StageCache, first_month: str, last_month: str
) -> tuple[dict[str, _CollectedTable], StageCache]:
    """Run the collection stages and return the raw tables and a cache for downstream stages."""
    spark = inputs.spark
    archive = PageArchive(spark, stages.path("archive"))
    archive.load(inputs.raw("page_fetches"), inputs.version("page_fetches"))
    stages = stages.depending_on(
        archive.loads(), inputs.version("calendar_pages"), first_month, last_month
    )

    def build_race_ids() -> DataFrame:
        days = records(
            parse_calendars_for_months(
                inputs, month_range(spark, first_month, last_month)
            )
        )
        return records(
            parse_race_lists_for_days(archive.read("race_list"), days)
        ).distinct()

    race_ids = stages.table("race_ids", build_race_ids).select("race_id").distinct()
    tables = _extract_tables_for_kind(stages, archive, race_ids, "result")
    results = tables["results"].rows
    horse_ids = stages.table(
        "horse_ids", lambda: results.select("horse_id").dropna().distinct()
    )
    tables_by_kind = _map_concurrently(
        spark,
        ["horse", "pedigree"],
        partial(_extract_tables_for_kind, stages, archive, horse_ids),
    )
    tables |= tables_by_kind["horse"] | tables_by_kind["pedigree"]

    missing_keys = {
        name: extraction.find_missing_keys(table.wanted, table.parsed)
        for name, table in tables.items()
    }
    checks = {
        "results_missing_values": lambda: quality.missing_values(results),
        "results_repeats": lambda: quality.find_duplicate_keys(results, RUNNER_KEY),
        "missing_pages": lambda: union_labelled(missing_keys, "table_name"),
    }
    _map_concurrently(
        spark, list(checks), lambda name: stages.table(name, checks[name])
    )
    return tables, stages


def collection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Run the collection pipeline for a range of months and return page and row counts per table.

    Writes ``archive``, ``race_ids`` and the raw tables ``race_results``, ``race_headers``,
    ``race_payouts``, ``horse_runs`` and ``pedigrees``, so ``out_dir`` can be used as the
    ``data_dir`` for cleaning and training. Quality checks are written to
    ``results_missing_values``, ``results_repeats`` and ``missing_pages``. A rerun with the same
    ``out_dir`` reuses completed stages unless the downloads or the month range have changed.
    """
    inputs = Inputs(spark, data_dir)
    stages = StageCache(spark, out_dir)
    tables, _ = collect_raw_tables(inputs, stages, first_month, last_month)
    return union_labelled(
        {name: table.counts() for name, table in tables.items()}, "table_name"
    )
