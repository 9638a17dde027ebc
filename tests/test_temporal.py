from __future__ import annotations

import random
import threading
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from formline.operators.skew import HOT_KEY_ROWS_SETTING
from formline.operators.temporal import (
    LastN,
    join_prior_events,
    last_n_means,
    add_lookback_aggregates,
    add_trailing_sums,
)
from formline.racing import form
from formline.racing.cleaning import clean_raw_history
from formline.sources import storage
from tests.builders import HORSE_ID, build_raw_table
from tests.helpers import assert_same_rows, executed_plan, collect_rows, settings

EVENTS_SCHEMA = "key long, day date, value double"
ROWS_SCHEMA = "id long, key long, day date"


def generate_random_tables(seed):
    """Generate skewed query rows and events.

    About a third of the records share one key and a third share one day. Some keys and days
    are null.
    """
    rng = random.Random(seed)

    def random_key_and_day():
        key = rng.choice([0, rng.randrange(30), rng.choice([None, *range(30)])])
        offset = rng.choice([20, rng.randrange(60), rng.choice([None, *range(60)])])
        return key, None if offset is None else date(2023, 1, 1) + timedelta(offset)

    events = [
        (*random_key_and_day(), rng.choice([None, 0.0, 0.1, 2.5, 7.0, 1e25]))
        for _ in range(400)
    ]
    return [(row_id, *random_key_and_day()) for row_id in range(200)], events


def get_prior_events(row, events):
    """Return events with the row's key and a strictly earlier day, most recent first."""
    _, key, day = row
    prior_events = [
        e for e in events if None not in (key, day, e[1]) and e[0] == key and e[1] < day
    ]
    return sorted(
        prior_events, key=lambda e: (e[1], -1 if e[2] is None else e[2]), reverse=True
    )


def mean(events):
    values = [value for _, _, value in events if value is not None]
    return fmean(values) if values else None


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("horizons", [(1,), (2, 7), (3, 1500)])
def test_last_n_means_match_brute_force(spark, horizons):
    rows, events = generate_random_tables(seed=len(horizons))
    result_df = add_lookback_aggregates(
        spark.createDataFrame(rows, ROWS_SCHEMA),
        spark.createDataFrame(events, EVENTS_SCHEMA),
        ["key"],
        "day",
        last_n_means(["value"], horizons),
        ["value"],
    )
    expected = [
        (
            *row,
            len(get_prior_events(row, events)),
            *(mean(get_prior_events(row, events)[:n]) for n in horizons),
        )
        for row in rows
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("either_plan")
def test_join_prior_events_matches_brute_force(spark):
    rows, events = generate_random_tables(seed=5)
    events *= 3
    joined_df = join_prior_events(
        spark.createDataFrame(rows, ROWS_SCHEMA),
        spark.createDataFrame(events, EVENTS_SCHEMA),
        ["key"],
        "day",
        "_then",
        ["value"],
    )
    expected = [
        (row[0], recency, day, value)
        for row in rows
        for recency, (_, day, value) in enumerate(
            get_prior_events(row, events), start=1
        )
    ]
    assert_same_rows(joined_df.select("id", "recency", "day_then", "value"), expected)


@pytest.mark.parametrize("days", [1, 14, None])
def test_trailing_sums_match_brute_force(spark, days):
    rows, events = generate_random_tables(seed=6)
    counts_df = add_trailing_sums(
        spark.createDataFrame(rows, ROWS_SCHEMA),
        spark.createDataFrame(events, EVENTS_SCHEMA),
        ["key"],
        "day",
        {"n": lit(1)},
        days,
    )
    expected = [
        (
            *row,
            sum(
                days is None or (row[2] - e[1]).days <= days
                for e in get_prior_events(row, events)
            ),
        )
        for row in rows
    ]
    assert_same_rows(counts_df, expected)


def test_results_are_identical_regardless_of_plan_or_future_events(spark):
    rows, events = generate_random_tables(seed=7)
    cut_off = date(2023, 2, 1)
    query_df = spark.createDataFrame(rows, ROWS_SCHEMA).filter(col("day") <= cut_off)
    modified_events = [(k, d, 99.9 if d and d >= cut_off else v) for k, d, v in events]

    def compute_means(event_rows, n_partitions, hot_key_threshold):
        events_df = spark.createDataFrame(event_rows, EVENTS_SCHEMA).repartition(
            n_partitions
        )
        means = last_n_means(["value"], [5, 50])
        with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_threshold}):
            return sorted(
                collect_rows(
                    add_lookback_aggregates(
                        query_df, events_df, ["key"], "day", means, ["value"]
                    )
                )
            )

    assert compute_means(events, 1, 10_000) == compute_means(
        modified_events[::-1], 7, 20
    )


def test_unskewed_keys_use_one_shuffle_and_no_join(spark):
    rows, events = generate_random_tables(seed=8)
    input_dfs = spark.createDataFrame(rows, ROWS_SCHEMA), spark.createDataFrame(
        events, EVENTS_SCHEMA
    )
    plan = executed_plan(
        add_lookback_aggregates(
            *input_dfs, ["key"], "day", last_n_means(["value"], [3, 1000])
        )
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan


def test_partition_count_scales_with_input_size(spark):
    def run_lookback(n_events):
        events_df = spark.range(n_events).select((col("id") % 1000).alias("key"), "id")
        return add_lookback_aggregates(
            events_df, events_df, ["key"], "id", {"latest": LastN(3, F.max("id"))}
        )

    with settings(spark, {"spark.formline.taskRows": 1000}):
        assert [run_lookback(n).rdd.getNumPartitions() for n in (6_000, 12_000)] == [
            12,
            24,
        ]
        result_df = run_lookback(6_000)
        assert executed_plan(result_df).count("Exchange") == 1
    expected = [
        (n % 1000, n, n // 1000, n - 1000 if n >= 1000 else None) for n in range(6_000)
    ]
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_across_tasks(spark):
    events_df = spark.range(200_000).select(
        lit(1).alias("key"), col("id").alias("time"), "id"
    )
    aggregates = {"latest": LastN(3, F.max("id"))}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = add_lookback_aggregates(
            events_df.drop("id"), events_df, ["key"], "time", aggregates
        )
        assert "hashpartitioning(key" in executed_plan(result_df.limit(1))
        assert "_block" in executed_plan(result_df.limit(1))
        assert (
            result_df.filter("n_earlier = time AND latest = time - 1").count()
            == 199_999
        )


def test_horizon_must_be_positive(spark):
    empty_df = spark.createDataFrame([], EVENTS_SCHEMA)
    with pytest.raises(ValueError, match="at least one"):
        add_lookback_aggregates(
            empty_df, empty_df, ["key"], "day", last_n_means(["value"], [0])
        )


def test_horse_form_matches_hand_computed_values(spark):
    runs = [
        (1, "8", None),
        (2, "1", "600"),
        (3, "中", ""),
        (4, "2", "300"),
        (5, "6", "-"),
    ]
    raw_runs = [
        {"run_date": f"2023/{month}/5", "finish": finish, "prize": prize}
        for month, finish, prize in [*runs, (6, "1", "900")]
    ]
    days = [date(2023, 1, 5), date(2023, 4, 5), date(2023, 6, 5), date(2023, 7, 1)]
    races_df = spark.createDataFrame(
        [(int(HORSE_ID), day) for day in days], "horse_id long, date date"
    )
    history_df = clean_raw_history(build_raw_table(spark, "horse_runs", raw_runs))
    expected = [
        (days[0], None, None, None, None),
        (days[1], 4.5, 300.0, 4.5, 300.0),
        (days[2], 3.0, 300.0, 4.25, 225.0),
        (days[3], 3.0, 400.0, 3.6, 360.0),
    ]
    assert_same_rows(
        form.with_form(races_df, history_df, [3, 5]).drop("horse_id"), expected
    )
    assert_same_rows(
        form.horse_form(races_df, history_df, [3, 5]).drop("horse_id"), expected[1:]
    )


def test_each_input_is_evaluated_once_with_hot_key(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def compute_key(row_id):
        udf_calls.add(1)
        return max(row_id, 60)

    df = spark.range(0, 100, 1, 1).select(
        compute_key("id").alias("key"), col("id").alias("time")
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: 20}):
        result_df = add_lookback_aggregates(
            df, df, ["key"], "time", {"previous": LastN(1, F.max("time"))}
        )
        assert "Union" in executed_plan(result_df)
    assert udf_calls.value == 200


def test_event_snapshot_excludes_query_columns(spark):
    events_df = spark.range(0, 9, 1, 1).select(
        lit(1).alias("key"), col("id").alias("time")
    )
    query_df = events_df.filter("time = 5").withColumn("note", lit("kept"))
    result_df = add_lookback_aggregates(
        query_df, events_df, ["key"], "time", {"previous": LastN(1, F.max("time"))}
    )
    snapshot_dfs = [spark.read.parquet(path) for path in result_df.inputFiles()]
    columns_by_row_count = {df.count(): df.columns for df in snapshot_dfs}
    assert columns_by_row_count == {9: events_df.columns, 1: query_df.columns}
    assert_same_rows(result_df, [(1, 5, "kept", 5, 4)])


def test_snapshots_are_written_concurrently_and_deleted_on_scope_exit(
    spark, monkeypatch
):
    barrier = threading.Barrier(2, timeout=10)
    snapshot_dirs = []
    original_write = storage.write_snapshot

    def spy_write_snapshot(table, folder):
        barrier.wait()
        snapshot_dirs.append(folder)
        original_write(table, folder)

    monkeypatch.setattr(storage, "write_snapshot", spy_write_snapshot)
    events_df = spark.range(0, 3, 1, 1).select(
        lit(1).alias("key"), col("id").alias("time")
    )
    with storage.scratch_scope(spark):
        result_df = add_lookback_aggregates(events_df, events_df, ["key"], "time", {})
        assert_same_rows(result_df, [(1, n, n) for n in range(3)])
    assert [storage.exists(spark, folder) for folder in snapshot_dirs] == [False, False]
