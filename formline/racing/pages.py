"""Deduplicate, archive and decode fetched pages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    get,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    split,
    struct,
    substring_index,
    when,
)

from formline.functions.html import page_tables, page_text
from formline.functions.text import is_blank
from formline.operators.skew import broadcast_if_small, adaptive_skew_join
from formline.schemas import PAGE_KEY, RAW_TABLES, TEXT, extend_schema
from formline.sources.loads import KeyedTable
from formline.sources.storage import materialize

# Results are final once published, so the earliest fetch is kept. Other pages go stale.
IMMUTABLE_KIND = "result"


def fetch_priority() -> Column:
    """Return a sort key for a page's fetches, where the highest value is the one to keep."""
    since_epoch = col("fetched_at") - lit("1970-01-01").cast("timestamp_ntz")
    latest = struct(since_epoch.alias("time"), col("fetch_id").alias("id"))
    earliest = struct((-since_epoch).alias("time"), bitwise_not("fetch_id").alias("id"))
    return when(col("kind") == IMMUTABLE_KIND, earliest).otherwise(latest)


def deduplicate_fetches(
    fetches: DataFrame, kind: str | None = None, kept: DataFrame | None = None
) -> DataFrame:
    """Keep one non-empty fetch per page: the earliest for results, the latest for other kinds.

    If previously stored fetches are passed as ``kept``, only new or higher-priority fetches are
    returned. Priorities are compared on a narrow projection, so page content is never sorted and
    is shuffled only if very many pages have duplicates. ``fetch_id`` must be unique.
    """
    candidates = fetches.filter(~is_blank("content"))
    if kind is not None:
        candidates = candidates.filter(col("kind") == kind)

    def build_sort_key(is_stored: bool) -> Column:
        return struct(
            fetch_priority().alias("precedence"), lit(is_stored).alias("is_kept")
        )

    priorities = candidates.select(*PAGE_KEY, build_sort_key(False).alias("standing"))
    if kept is not None:
        priorities = priorities.union(kept.select(*PAGE_KEY, build_sort_key(True)))
    page_stats = priorities.groupBy(PAGE_KEY).agg(
        F.max("standing").alias("best"), count("*").alias("n")
    )
    duplicates = materialize(page_stats.filter(col("n") > 1).drop("n"))
    duplicates = broadcast_if_small(
        duplicates, octet_length(concat(*PAGE_KEY)), "shuffle_hash"
    )
    is_top_priority = isnull("best") | (build_sort_key(False) == col("best"))
    joined = adaptive_skew_join(candidates, duplicates, PAGE_KEY, "left")
    return joined.filter(is_top_priority).select(fetches.columns)


def fingerprint() -> list[Column]:
    """Return the content's byte length and SHA-256, to compare pages without shuffling them."""
    return [
        octet_length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    ]


class PageArchive:
    """Stores one unmodified fetch per kind and page key, partitioned by kind."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = extend_schema(RAW_TABLES["page_fetches"], shelf=TEXT)
        self._table = KeyedTable(
            spark, path, schema, ["page_key", "kind"], partition_by=["shelf"]
        )

    @staticmethod
    def _shelf(kind: Column) -> Column:
        # Kinds come from the input data, so only path-safe values get their own partition.
        return when(kind.rlike(r"\A[a-z][a-z0-9_]{0,99}\z"), kind).otherwise(
            "other-kinds"
        )

    def loads(self) -> list[str]:
        return self._table.loads()

    def load(self, fetches: DataFrame, digest: str | None = None) -> DataFrame:
        """Upsert fetches and return each page's outcome, ``stored`` or ``skipped``.

        Only pages that change the archive are written, so loads are idempotent. If a ``digest``
        of the fetches is given, repeating the last load also skips recomputation.
        """
        load_name = self._table.name_for("crawl", digest or uuid.uuid4().hex)
        incoming_keys = fetches.select(PAGE_KEY).distinct()
        if load_name not in self.loads():
            updates = deduplicate_fetches(
                fetches, kept=self._table.read(only=incoming_keys)
            )
            self._table.replace(
                load_name, updates.withColumn("shelf", self._shelf(col("kind")))
            )
        stored = self._table.read_load(load_name).select(
            *PAGE_KEY, lit("stored").alias("outcome")
        )
        return incoming_keys.join(stored, PAGE_KEY, "left").fillna("skipped", "outcome")

    def read(self, kind: str | None = None) -> DataFrame:
        pages = self._table.read()
        if kind is not None:
            partition_filter = col("shelf") == self._shelf(lit(kind))
            pages = pages.filter(partition_filter & (col("kind") == kind))
        return pages.drop("shelf")


def filter_pages_by_key(
    pages: DataFrame, keys: DataFrame, key_expr: Column | None = None
) -> DataFrame:
    """Semi-join pages to single-column ``keys`` on ``key_expr``, which defaults to the page key."""
    keyed = pages.withColumn(
        "wanted", col("page_key") if key_expr is None else key_expr
    )
    return keyed.join(keys.toDF("wanted"), "wanted", "left_semi").select(pages.columns)


def decode_fetches(fetches: DataFrame) -> DataFrame:
    """Return the non-empty fetches, replacing ``content`` with its decoded ``text``."""
    pages = fetches.filter(~is_blank("content"))
    return pages.withColumn("text", page_text("content")).drop("content")


def decoding_report(fetches: DataFrame, decoded: DataFrame) -> DataFrame:
    """Report each fetch's decoding status (``empty``, ``damaged`` or ``ok``) and page title.

    Text length and hash are populated only for ``ok`` fetches.
    """
    # EUC-JP can't encode the replacement character, so it always indicates invalid bytes.
    is_valid = ~col("text").contains("�")
    after_title_tag = get(split("text", "<title>", 2), 1)
    title = substring_index(after_title_tag, "</title>", 1)
    non_empty = decoded.select(
        "fetch_id",
        when(is_valid, "ok").otherwise("damaged").alias("status"),
        when(is_valid, length("text").cast("long")).alias("n_chars"),
        when(is_valid, sha2("text", 256)).alias("text_sha256"),
        when(after_title_tag.contains("</title>"), title).alias("title"),
    )
    empty = fetches.filter(is_blank("content")).select(
        "fetch_id", lit("empty").alias("status")
    )
    return non_empty.unionByName(empty, allowMissingColumns=True)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Explode all HTML tables on the pages into data rows, each with its table's headers."""
    return (
        pages.select(*PAGE_KEY, page_tables("content").alias("tables"))
        .select(*PAGE_KEY, posexplode("tables").alias("table_idx", "table"))
        .select("*", posexplode("table.rows").alias("row_idx", "row"))
        .select(
            *PAGE_KEY, "table_idx", "row_idx", "table.headers", "row.cells", "row.hrefs"
        )
    )
