"""Filtering captures by block and allow lists as those stood when each page was fetched.

Domains change hands, so today's list misjudges an old crawl. A list is kept here as dated entries.
Each holds until the next one for the same pattern, which makes it a validity interval, and an
as-of join finds the intervals that cover a capture's time. It all runs in built-in functions.

A pattern is a domain, which includes its subdomains, with or without a path, which includes all
below it: ``example.com`` or ``example.com/forum``. Time is cut into periods, and joins are on
pattern and period, so a capture meets only the few intervals of its own period, however long a
pattern's history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    col,
    concat,
    explode,
    flatten,
    floor,
    lead,
    least,
    lit,
    lower,
    max_by,
    nullif,
    octet_length,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from formline.llm.frames import let, unused_name
from formline.operators.skew import broadcast_if_small, adaptive_skew_join
from formline.sources.storage import materialize

# What an entry can do. Of entries for one pattern and instant, the last in this order counts.
ACTIONS = ("remove", "allow", "block")
PERIOD_DAYS = 7

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\:?#\s]*)(?::\d*)?([/\\][^?#\s]*)?"
)
_IP_ADDRESS = r"^(\[.*\]|[0-9.]+)$"


def extract_host(url: Column | str) -> Column:
    """An address's host in lower case, without user, port or final dot; null if it has none."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def _host_labels(url: Column | str) -> Column:
    def split(host: Column) -> Column:
        return when(host.rlike(_IP_ADDRESS), array(host)).otherwise(
            F.split(host, r"\.")
        )

    return let(extract_host(url), split)


def _path_segments(url: Column | str) -> Column:
    return array_remove(F.split(regexp_extract(url, _URL_PATTERN, 2), r"[/\\]"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return array_join(concat(array(array_join(labels, ".")), segments), "/")


def _candidate_patterns(url: str, max_labels: int, max_segments: int) -> Column:
    """Every pattern that covers an address, as far as the list has patterns of that depth."""

    def combine(labels: Column, segments: Column) -> Column:
        widths = sequence(lit(1), least(size(labels), lit(max_labels)))
        depths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def under(n: Column) -> Column:
            return transform(
                depths,
                lambda d: _build_pattern(
                    F.slice(labels, -n, n), F.slice(segments, 1, d)
                ),
            )

        return when(labels.isNotNull(), flatten(transform(widths, under)))

    return let(
        _host_labels(url),
        lambda labels: let(_path_segments(url), lambda path: combine(labels, path)),
    )


def _time_bucket(moment: str, period_days: int) -> Column:
    return floor(unix_seconds(moment) / (period_days * 86_400))


def build_validity_intervals(
    entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Turn ``pattern``, ``action``, ``category`` and ``listed_at`` into intervals.

    Each ``block`` or ``allow`` holds from ``valid_from`` up to but not at ``valid_to``, which is
    null while it lasts. A ``remove`` only ends the interval before it. Patterns are normalised like
    addresses. An entry without a date, a host or a known action is ignored.
    """
    rank = array_position(lit(list(ACTIONS)), lower("action"))
    changes = (
        entries.filter(
            extract_host("pattern").isNotNull()
            & col("listed_at").isNotNull()
            & (rank > 0)
        )
        .groupBy(
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            col("listed_at").cast("timestamp").alias("valid_from"),
        )
        .agg(
            F.max(struct(rank, lower("action").alias("action"), "category")).alias(
                "entry"
            )
        )
    )
    # Only the last change of each period has to look beyond it, to the first of the next.
    period = _time_bucket("valid_from", period_days)
    in_period = Window.partitionBy("pattern", period).orderBy("valid_from")
    linked = changes.withColumns(
        {
            "valid_to": lead("valid_from").over(in_period),
            "first": F.first("valid_from").over(in_period),
        }
    )
    following = lead("first").over(Window.partitionBy("pattern").orderBy("valid_from"))
    is_last = col("valid_to").isNull()
    closed = linked.filter(~is_last).unionByName(
        linked.filter(is_last).withColumn("valid_to", following)
    )
    return closed.filter(col("entry.action") != "remove").select(
        "pattern", "entry.action", "entry.category", "valid_from", "valid_to"
    )


def _join_active_entries(
    probes: DataFrame, intervals: DataFrame, period_days: int
) -> DataFrame:
    """The as-of join: each probe of ``pattern`` and ``at`` with the interval that covers it."""
    probes = probes.withColumn("period", _time_bucket("at", period_days))
    first = _time_bucket("valid_from", period_days)
    last = _time_bucket("valid_to", period_days)
    lasting = intervals.filter(last.isNull() | (last > first))
    carried = adaptive_skew_join(
        probes.select("pattern", "period").distinct(), lasting, ["pattern"]
    )
    carried = carried.filter(
        (first < col("period")) & (last.isNull() | (col("period") <= last))
    )
    by_period = intervals.withColumn("period", first).unionByName(carried)
    has_begun = col("valid_from") <= col("at")
    lasts = col("valid_to").isNull() | (col("at") < col("valid_to"))
    return adaptive_skew_join(probes, by_period, ["pattern", "period"]).filter(
        has_begun & lasts
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Add to every capture the list entry that decides it, and whether it is ``blocked``.

    ``entries`` are as for :func:`validity_intervals`, and ``list_entry`` is one of its rows or
    null. Of the entries in force at the fetch time, that with the longest domain decides, and then
    that with the longest path, so an ``allow`` can make an exception to a ``block``. Hosts match in
    any case and paths exactly, by whole segments; scheme, port, query and fragment are ignored.
    ``period_days`` changes no result.

    A capture without a host or a time matches nothing and is not blocked. Repeated rows are each
    returned. Columns named ``list_entry`` or ``blocked`` are replaced.
    """
    intervals = materialize(build_validity_intervals(entries, period_days))
    n_labels = size(_host_labels("pattern"))
    n_segments = size(_path_segments("pattern"))
    max_labels, max_segments = intervals.agg(F.max(n_labels), F.max(n_segments)).first()
    visit = struct(col(url).alias("url"), col(fetched_at).cast("timestamp").alias("at"))
    covering = explode(_candidate_patterns("url", max_labels or 1, max_segments or 0))
    probes = (
        captures.select(visit.alias("visit"))
        .select("visit.*")
        .withColumn("pattern", covering)
    )
    listed = broadcast_if_small(intervals.select("pattern"), octet_length("pattern"))
    probes = materialize(
        adaptive_skew_join(probes, listed.distinct(), ["pattern"], "left_semi")
    )

    key = unused_name(captures, "visit")
    entry = unused_name(captures, "deciding_entry")
    deciding = materialize(
        _join_active_entries(probes, intervals, period_days)
        .groupBy(struct("url", "at").alias(key))
        .agg(
            max_by(struct(*intervals.columns), struct(n_labels, n_segments)).alias(
                entry
            )
        )
    )
    verdict = {
        "list_entry": col(entry),
        "blocked": col(entry).action.eqNullSafe("block"),
    }
    judged = captures.join(deciding, visit == col(key), "left")
    return judged.withColumns(verdict).drop(key, entry)
