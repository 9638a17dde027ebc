"""Point-in-time operators: what was known about an entity strictly before a given moment.

Each takes ``rows``, which need an answer, and ``events``, which supply it. Both have the entity
``keys`` and the ``time`` column. Events at the same instant as a row never count, and neither do
events with a null key or time.

:func:`look_back` merges both tables into one *timeline* per entity, on which each row stands as a
*question*. Counting the events along it turns "the last n before this row" into a range of counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from formline.operators.ranking import (
    with_group_row_number,
    top_n_per_group,
    with_exclusive_running_total,
)
from formline.operators.relational import all_not_null
from formline.operators.skew import (
    salted_join,
    find_hot_keys,
    get_hot_key_threshold,
    repartition_by_row_count,
    split_off_hot_keys,
    adaptive_skew_join,
)
from formline.sources.storage import materialize, materialize_together

N_EARLIER = "n_earlier"

_POSITION_UPPER_BOUND = 1 << 50
_PAIR_BLOCK_SIZE = 256


class LastN(NamedTuple):
    """An aggregate over the last ``n`` earlier events, such as ``LastN(5, F.avg("rank"))``."""

    n: int
    aggregate: Column


def last_n_means(
    values: Sequence[str], horizons: Sequence[int], name: str = "{value}_{n}"
) -> dict[str, LastN]:
    """The mean of each value over each horizon, ordered by horizon and then by value."""
    return {
        name.format(value=value, n=n): LastN(n, avg(value))
        for n in horizons
        for value in values
    }


def _compute_window_measures(
    lines: DataFrame, groups: Sequence[str], measures: Mapping[str, LastN]
) -> DataFrame:
    """The questions among the lines with their measures, given the count of events up to each.

    A sliding frame is aggregated anew for every line it is evaluated on. Placing questions far
    beyond all events, with frames that reach back as far, leaves the frames of events empty, so
    only questions cost anything.
    """
    shift = when(col("_is_event"), 0).otherwise(_POSITION_UPPER_BOUND)
    by_place = Window.partitionBy(*groups).orderBy("_place")
    framed = {
        name: aggregate.over(
            by_place.rangeBetween(1 - n - _POSITION_UPPER_BOUND, -_POSITION_UPPER_BOUND)
        )
        for name, (n, aggregate) in measures.items()
    }
    placed = lines.withColumn("_place", col(N_EARLIER) + shift)
    return placed.withColumns(framed).filter(~col("_is_event"))


@dataclass(frozen=True)
class _PointInTimeAggregator:
    """Two plans over one timeline of events and questions. A question carries its ``_row``."""

    keys: Sequence[str]
    time: str
    tie_break: Sequence[str]
    measures: Mapping[str, LastN]

    @property
    def instant(self) -> list[str]:
        return [*self.keys, self.time]

    def for_ordinary_keys(self, timeline: DataFrame) -> DataFrame:
        """One shuffle by entity. Rows ride along whole, so nothing is joined back."""
        # A question stands before the events of its own instant, and before those without a time.
        so_far = (
            Window.partitionBy(*self.keys)
            .orderBy(asc_nulls_last(self.time), "_is_event", *self.tie_break)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        is_unanswerable = ~col("_is_event") & ~all_not_null(self.instant)
        count = when(is_unanswerable, 0).otherwise(count_if("_is_event").over(so_far))
        counted = timeline.withColumn(N_EARLIER, count)
        return self._answers(
            _compute_window_measures(counted, self.keys, self.measures)
        )

    def for_hot_keys(self, timeline: DataFrame) -> DataFrame:
        """Answer once per instant, with each entity's events cut into overlapping blocks."""
        dated = timeline.filter(all_not_null(self.instant))
        per_instant = dated.groupBy(self.instant).agg(
            count_if("_is_event").alias("_n_events"),
            bool_or(~col("_is_event")).alias("_is_asked"),
        )
        instants = with_exclusive_running_total(
            per_instant, self.keys, [self.time], "_n_events", N_EARLIER
        )
        asked = instants.filter("_is_asked").select(*self.instant, N_EARLIER)
        if self.measures:
            asked = self._measured_by_block(
                asked, dated.filter("_is_event").drop("_row"), instants
            )
        questions = timeline.filter(~col("_is_event")).select(*self.instant, "_row")
        answered = adaptive_skew_join(questions, asked, self.instant, "left")
        return self._answers(answered.fillna(0, N_EARLIER))

    def _measured_by_block(
        self, asked: DataFrame, events: DataFrame, instants: DataFrame
    ) -> DataFrame:
        depth = max(measure.n for measure in self.measures.values())
        block_size = max(2 * depth, get_hot_key_threshold(events.sparkSession) // 8)
        own_block = floor(col(N_EARLIER) / block_size)
        last_block_to_reach_it = floor((col(N_EARLIER) + depth - 1) / block_size)

        # No question can reach further into an instant than its last ``depth`` events.
        newest_first = [desc_nulls_last(name) for name in (self.time, *self.tie_break)]
        event_lines = (
            top_n_per_group(events, self.instant, newest_first, depth, "_from_end")
            .join(instants, self.instant)
            .withColumn(
                N_EARLIER, col(N_EARLIER) + col("_n_events") - col("_from_end") + 1
            )
            .withColumn("_block", explode(sequence(own_block, last_block_to_reach_it)))
        )
        question_lines = asked.withColumns(
            {"_block": own_block, "_is_event": lit(False)}
        )
        lines = event_lines.unionByName(question_lines, allowMissingColumns=True)
        measured = _compute_window_measures(
            lines, [*self.keys, "_block"], self.measures
        )
        return measured.select(*self.instant, N_EARLIER, *self.measures)

    def _answers(self, questions: DataFrame) -> DataFrame:
        return questions.select("_row.*", N_EARLIER, *self.measures)


def add_lookback_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, LastN],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add to every row ``n_earlier``, its entity's number of earlier events, and the measures.

    Events are ordered by ``time`` and then ``tie_break``, larger meaning later and null lowest.
    A measure covers the last ``n`` of them, or all when there are fewer, and is what its
    aggregate gives for no input when there are none. Rows are never paired with events: the work
    is a sort of both tables, and an entity of any size is spread over many tasks.

    Both tables are computed once, and stored apart so that events aren't padded to the width of the
    rows. Entities are sized from the key columns, and the number of sorting tasks from the lengths.
    """
    if any(measure.n < 1 for measure in measures.values()):
        raise ValueError("A measure has to cover at least one event")
    plan = _PointInTimeAggregator(keys, time, tie_break, measures)
    rows, events = materialize_together(rows, events)
    questions = rows.select(
        *plan.instant,
        lit(False).alias("_is_event"),
        struct(*rows.columns).alias("_row"),
    )
    happenings = events.withColumn("_is_event", lit(True))
    timeline = happenings.unionByName(questions, allowMissingColumns=True)
    ordinary, hot = split_off_hot_keys(timeline, keys)
    answers = plan.for_ordinary_keys(
        repartition_by_row_count(ordinary, keys, timeline.count())
    )
    return answers if hot is None else answers.unionByName(plan.for_hot_keys(hot))


def add_trailing_sums(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    amounts: Mapping[str, Column],
    days: int | None = None,
) -> DataFrame:
    """Add to every row the sums of ``amounts`` over the ``days`` days before it, or over all.

    An empty period gives 0. Events are summed per entity and day first, so the window holds at
    most one line per calendar day, however large the entity.
    """
    instant = [*keys, day]
    amounts_by_event = events.select(
        *instant, *(v.alias(name) for name, v in amounts.items())
    )
    daily = (
        amounts_by_event.unionByName(rows.select(instant), allowMissingColumns=True)
        .filter(all_not_null(instant))
        .groupBy(instant)
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )
    period = (
        Window.partitionBy(*keys)
        .orderBy("_day_no")
        .rangeBetween(Window.unboundedPreceding if days is None else -days, -1)
    )
    sums = daily.withColumn("_day_no", unix_date(day)).select(
        *instant, *(F.sum(name).over(period).alias(name) for name in amounts)
    )
    return adaptive_skew_join(rows, sums, instant, "left").select(
        *rows.columns, *(coalesce(name, lit(0)).alias(name) for name in amounts)
    )


def join_prior_events(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    suffix: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """List each row's earlier events, with ``recency`` counting from 1 for the latest.

    Event columns whose names the rows also use get the ``suffix``. Both sides are numbered before
    they meet, so the long result is neither sorted nor shuffled, and an entity's events are
    joined in blocks that go to different tasks.
    """
    events = materialize(events.filter(all_not_null([*keys, time])))
    numbered = with_group_row_number(
        events, keys, [time, *tie_break], "_number"
    ).withColumnsRenamed(
        {name: name + suffix for name in rows.columns if name not in keys}
    )
    in_blocks = numbered.withColumn("_block", ceil(col("_number") / _PAIR_BLOCK_SIZE))
    reached = sequence(lit(1).cast("long"), ceil(col(N_EARLIER) / _PAIR_BLOCK_SIZE))
    askers = (
        add_lookback_aggregates(rows, events.select(*keys, time), keys, time, {})
        .filter(col(N_EARLIER) > 0)
        .withColumn("_block", explode(reached))
    )
    return (
        salted_join(askers, in_blocks, [*keys, "_block"], find_hot_keys(rows, keys))
        .filter(col("_number") <= col(N_EARLIER))
        .withColumn("recency", col(N_EARLIER) - col("_number") + 1)
        .drop("_block", "_number", N_EARLIER)
    )
