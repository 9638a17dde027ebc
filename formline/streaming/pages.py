"""Streaming jobs for pages fetched by a crawler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    octet_length,
    year,
)

from formline.functions.codes import Codebook
from formline.functions.text import is_blank
from formline.operators.relational import create_empty_df
from formline.racing import extraction
from formline.racing.cleaning import clean_raw_history
from formline.racing.pages import deduplicate_fetches
from formline.schemas import RAW_TABLES
from formline.sources.loads import AppendTable, KeyedTable
from formline.sources.storage import materialize
from formline.streaming.inbox import Inbox, run_batches

_LINEAGE_COLUMNS = ("kind", "page_key", "fetched_at")


def _upsert_page_stream(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    kind: str,
    parse: Callable[[DataFrame], DataFrame],
    extract_rows: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> DataFrame:
    """Deduplicate the fetches of one page kind and upsert their parsed rows by page key.

    Each page's receipt records the selected fetch, so lower-priority fetches are never parsed.
    """
    empty_parsed = parse(create_empty_df(spark, RAW_TABLES["page_fetches"]))
    table = KeyedTable(
        spark, f"{folder}/table", extract_rows(empty_parsed).schema, ["page_key"]
    )
    rejected_table = AppendTable(
        spark, f"{folder}/set_aside", extraction.get_rejected_pages(empty_parsed).schema
    )

    def process_batch(load_name: str, fetches: DataFrame) -> None:
        stored_fetches = table.receipts(only=fetches.select("page_key"))
        parsed = materialize(parse(deduplicate_fetches(fetches, kept=stored_fetches)))
        # Write the main table last: once it commits the load, a replay has nothing left to parse.
        rejected_table.append(load_name, extraction.get_rejected_pages(parsed))
        table.replace(load_name, extract_rows(parsed), receipts=parsed)

    fetch_stream = inbox.stream(spark, "page_fetches")
    filtered_stream = fetch_stream.filter((col("kind") == kind) & ~is_blank("content"))
    run_batches(filtered_stream, process_batch, f"{folder}/checkpoint", every)
    return table.read().drop(*_LINEAGE_COLUMNS)


def ingest_result_pages(
    spark: SparkSession, inbox: Inbox, out_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally extract raw results from incoming pages.

    A later fetch of a known race is skipped; an earlier fetch that arrives late replaces the
    race's rows. Writes to ``out_dir/result_ingest``, which also logs pages with no results table.
    """

    def extract_rows(parsed: DataFrame) -> DataFrame:
        return extraction.records(parsed, "fetch_id", *_LINEAGE_COLUMNS)

    folder = f"{out_dir}/result_ingest"
    return _upsert_page_stream(
        spark, inbox, folder, "result", extraction.parse_results, extract_rows, every
    )


def upsert_horse_histories(
    spark: SparkSession,
    inbox: Inbox,
    out_dir: str,
    codebook: Codebook,
    every: str | None = None,
) -> DataFrame:
    """Upsert cleaned run histories as horse pages are refetched.

    A newer fetch replaces all of the horse's runs; an older fetch that arrives late is ignored.
    Writes to ``out_dir/history_upsert``.
    """

    def extract_rows(parsed: DataFrame) -> DataFrame:
        raw_runs = extraction.records(parsed, "fetch_id", *_LINEAGE_COLUMNS)
        return clean_raw_history(
            raw_runs, codebook, keep=[*_LINEAGE_COLUMNS, "fetch_id", "row_idx"]
        )

    folder = f"{out_dir}/history_upsert"
    return _upsert_page_stream(
        spark, inbox, folder, "horse", extraction.parse_histories, extract_rows, every
    )


def monitor_fetches(
    spark: SparkSession, inbox: Inbox, out_dir: str, every: str | None = None
) -> DataFrame:
    """Count fetches, empty responses and bytes per page kind and hour.

    The streaming state is one small row per kind and hour. Writes to ``out_dir/fetch_monitor``.
    """
    # Build the hour from its fields, since truncation would go through the session time zone.
    fields = (extract("fetched_at") for extract in (year, month, day, hour))
    hour_start = make_timestamp_ntz(*fields, lit(0), lit(0))
    hourly_metrics = (
        inbox.stream(spark, "page_fetches")
        .groupBy("kind", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("n_fetches"),
            count_if(is_blank("content")).alias("n_empty"),
            F.sum(coalesce(octet_length("content"), lit(0))).alias("n_bytes"),
        )
    )
    folder = f"{out_dir}/fetch_monitor"
    table = KeyedTable(
        spark, f"{folder}/table", hourly_metrics.schema, ["kind", "hour_start"]
    )
    run_batches(
        hourly_metrics,
        _make_consuming_sink(table),
        f"{folder}/checkpoint",
        every,
        "update",
    )
    return table.read()


def _make_consuming_sink(table: KeyedTable) -> Callable[[str, DataFrame], None]:
    """Return an upsert sink that also consumes batches that are already committed.

    Spark only saves a batch's state if its rows are read.
    """

    def process_batch(load_name: str, batch_df: DataFrame) -> None:
        if load_name in table.loads():
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.replace(load_name, batch_df)

    return process_batch
