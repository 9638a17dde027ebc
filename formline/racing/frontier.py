"""Build the crawl frontier (the URLs to fetch next). This module does not download pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    date_format,
    format_string,
    lit,
    when,
    year,
)

from formline.functions.text import is_blank
from formline.operators.relational import union_labelled
from formline.schemas import PAGE_KEY

# URL path templates for each page kind.
CALENDAR_PATH = "/top/calendar.html?year=%d&month=%d"
PAGE_PATHS = {
    "race_list": "/top/race_list.html?kaisai_date=%s",
    "result": "/race/%s",
    "horse": "/horse/%s",
    "card": "/race/shutuba.html?race_id=%s",
}


def month_range(spark: SparkSession, first_month: str, last_month: str) -> DataFrame:
    """Return ``year``, ``month`` and ``page_key`` for an inclusive range of ``yyyy-MM`` months."""
    first, last = (
        datetime.strptime(month, "%Y-%m").date() for month in (first_month, last_month)
    )
    n_months = max(0, 12 * (last.year - first.year) + last.month - first.month + 1)
    month_start = add_months(lit(first), col("id").cast("int"))
    return spark.range(0, n_months, numPartitions=1).select(
        year(month_start).alias("year"),
        F.month(month_start).alias("month"),
        date_format(month_start, "yyyyMM").alias("page_key"),
    )


def _build_page_path() -> Column:
    return coalesce(
        *(
            when(col("kind") == kind, format_string(path, "page_key"))
            for kind, path in PAGE_PATHS.items()
        )
    )


def _union_keys_by_kind(keys_by_kind: dict[str, DataFrame]) -> DataFrame:
    renamed = {kind: df.toDF("page_key").dropna() for kind, df in keys_by_kind.items()}
    return union_labelled(renamed, "kind")


def build_frontier(
    months: DataFrame,
    always: dict[str, DataFrame],
    unless_stored: dict[str, DataFrame],
    fetches: DataFrame,
    site: str,
) -> DataFrame:
    """Return ``kind``, ``page_key`` and ``url`` for each month's calendar and each page to fetch.

    ``always`` and ``unless_stored`` map a page kind to a single-column DataFrame of keys. A page
    is considered stored if any of its fetches has content.
    """
    stored = fetches.filter(
        col("kind").isin(list(unless_stored)) & ~is_blank("content")
    )
    labelled_keys = union_labelled(
        {
            "always": _union_keys_by_kind(always),
            "wanted": _union_keys_by_kind(unless_stored),
            "stored": stored.select(PAGE_KEY),
        },
        "claim",
    )
    should_fetch = bool_or(col("claim") == "always") | bool_and(
        col("claim") == "wanted"
    )
    pending = (
        labelled_keys.groupBy(PAGE_KEY)
        .agg(should_fetch.alias("is_due"))
        .filter("is_due")
    )
    calendars = months.select(
        lit("calendar").alias("kind"),
        "page_key",
        format_string(CALENDAR_PATH, "year", "month").alias("path"),
    )
    pages = calendars.unionByName(
        pending.select(*PAGE_KEY, _build_page_path().alias("path"))
    )
    return pages.select(*PAGE_KEY, concat(lit(site), "path").alias("url"))
