from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    least,
    length,
    lit,
    repeat,
    row_number,
    when,
    xxhash64,
)

from formline.operators import (
    encoding,
    graph,
    metrics,
    quality,
    ranking,
    relational,
    sampling,
    skew,
)
from tests.helpers import assert_same_rows, executed_plan, collect_rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key (half the rows), many null keys and tied or null values."""
    rng = random.Random(3)
    keys = [None, "hot", "hot", "hot"]
    rows = [
        (i, rng.choice([*keys, str(i % 40), str(i % 7)]), rng.choice([None, *range(9)]))
        for i in range(600)
    ]
    return spark.createDataFrame(rows, "id long, key string, value int").cache()


class TestRanking:
    def test_global_row_numbers_are_consecutive(self, skewed):
        order_by = [desc_nulls_last("value"), "id"]
        expected_df = skewed.withColumn(
            "n", row_number().over(Window.orderBy(*order_by))
        )
        numbered_df = ranking.with_row_number(skewed, order_by)
        assert_same_rows(numbered_df, expected_df)
        assert "SinglePartition" not in executed_plan(numbered_df)

    def test_row_numbers_are_offset_across_partitions(self, spark):
        duplicates_df = spark.range(0, 5000, 1, 8).select(lit("same").alias("value"))
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            numbered_df = ranking.with_row_number(duplicates_df, ["value"])
        assert len(numbered_df.inputFiles()) > 4
        assert sorted(position for _, position in collect_rows(numbered_df)) == list(
            range(1, 5001)
        )

    @pytest.mark.usefixtures("either_plan")
    def test_group_row_numbers_match_window_function(self, skewed):
        window = Window.partitionBy("key").orderBy("value", "id")
        assert_same_rows(
            ranking.with_group_row_number(skewed, ["key"], ["value", "id"]),
            skewed.withColumn("n", row_number().over(window)),
        )

    @pytest.mark.usefixtures("either_plan")
    def test_ties_share_a_rank(self, skewed):
        rows = collect_rows(skewed)

        def compute_rank(key, value):
            return 1 + sum(k == key and v is not None and v < value for _, k, v in rows)

        assert_same_rows(
            ranking.with_group_rank(skewed, ["key"], "value"),
            [
                (i, key, v, None if v is None else compute_rank(key, v))
                for i, key, v in rows
            ],
        )

    @pytest.mark.parametrize("limit", [1000, 1])
    def test_top_n_per_group(self, spark, skewed, limit):
        window = Window.partitionBy("key").orderBy("id")
        numbered_df = skewed.withColumn("n", row_number().over(window))
        with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit}):
            top_df = ranking.top_n_per_group(skewed, ["key"], ["id"], 3)
            assert_same_rows(top_df, numbered_df.filter("n <= 3"))
            assert ("Partial" if limit > 3 else "_salt") in executed_plan(top_df)

    def test_global_top_n(self, skewed):
        top_df = ranking.top_n_rows(skewed.select("id"), [desc("id")], 3)
        assert collect_rows(top_df) == [(1, 599), (2, 598), (3, 597)]
        assert "TakeOrderedAndProject" in executed_plan(top_df)

    def test_empty_input_returns_no_rows(self, skewed):
        assert ranking.with_row_number(skewed.filter("id < 0"), ["id"]).isEmpty()


class TestSkew:
    def test_only_keys_above_threshold_are_hot(self, spark, skewed):
        assert skew.find_hot_keys(skewed, ["key"]) is None
        with settings(spark, {skew.HOT_KEY_ROWS_SETTING: 50}):
            non_hot_df, hot_df = skew.split_off_hot_keys(skewed, ["key"])
        assert set(collect_rows(hot_df.select("key"))) == {("hot",), (None,)}
        assert_same_rows(non_hot_df.union(hot_df), skewed)

    def test_handles_many_hot_keys_without_broadcast(self, spark):
        key = when(col("id") < 15_000, col("id") % 1500).otherwise(col("id"))
        df = spark.range(16_000).select("id", key.alias("key"))
        conf = {
            skew.HOT_KEY_ROWS_SETTING: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with settings(spark, conf):
            _, hot_df = skew.split_off_hot_keys(df, ["key"])
            assert hot_df.select("key").distinct().count() == 1500
            numbered_df = ranking.with_group_row_number(df, ["key"], ["id"])
            assert "Broadcast" not in executed_plan(numbered_df)
        expected = [(i, i // 1500 + 1 if i < 15_000 else 1) for i in range(16_000)]
        assert_same_rows(numbered_df.select("id", "position"), expected)

    def test_broadcasts_only_below_size_threshold(self, spark):
        text_df = spark.range(10).withColumn("text", repeat(lit("x"), 100))
        conf = {
            skew.BROADCAST_BYTES_SETTING: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with settings(spark, conf):
            for extra_bytes, is_small in ((None, True), (length("text"), False)):
                joined_df = spark.range(9).join(
                    skew.broadcast_if_small(text_df, extra_bytes), "id"
                )
                assert ("Broadcast" in executed_plan(joined_df)) == is_small

    def test_dominant_key_is_hot_below_threshold(self, spark):
        df = spark.range(45_000).select(least("id", lit(30_000)).alias("key"))
        assert skew.split_off_hot_keys(df, ["key"])[1].count() == 15_000

    def test_join_to_aggregate_splits_skewed_partitions(self, spark):
        key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500)
        df = spark.range(0, 100_000, 1, 8).select(
            key.alias("key"), xxhash64("id").alias("x")
        )
        counts_df = df.groupBy("key").count()
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.shuffle.partitions": 32,
        }
        with settings(spark, conf):
            assert "skew=true" not in executed_plan(df.join(counts_df, "key", "left"))
            assert "skew=true" in executed_plan(
                skew.adaptive_skew_join(df, counts_df, ["key"], "left")
            )

    def test_rejects_mismatched_join_key_types(self, skewed):
        with pytest.raises(TypeError, match="same types"):
            skew.adaptive_skew_join(
                skewed, skewed.select(col("id").cast("int")), ["id"]
            )


class TestSampling:
    @staticmethod
    def classes(spark, sizes, n_partitions=4):
        labels = [label for label, size in sizes.items() for _ in range(size)]
        df = spark.createDataFrame(list(enumerate(labels)), "id long, label string")
        return df.repartition(n_partitions)

    def test_stratified_split_is_exact_per_class(self, spark):
        sizes = {"one": 1, "two": 2, "five": 5, None: 15, "many": 40_001}
        split_df = sampling.with_stratified_split(
            self.classes(spark, sizes), "label", "id", 0.3, 0
        )
        test_counts = Counter(
            label for _, label, split in collect_rows(split_df) if split == "test"
        )
        assert test_counts == Counter(
            {label: (3 * size + 5) // 10 for label, size in sizes.items()}
        )
        assert (
            0.28
            < split_df.filter("id < 20000 AND split = 'test'").count() / 20_000
            < 0.32
        )

    def test_split_depends_on_seed_not_partitioning(self, spark):
        def collect_test_rows(seed, n_partitions):
            df = self.classes(spark, {"a": 300, "b": 700}, n_partitions)
            split_df = sampling.with_stratified_split(df, "label", "id", 0.3, seed)
            return set(collect_rows(split_df.filter("split = 'test'")))

        assert (
            collect_test_rows(0, 1)
            == collect_test_rows(0, 7)
            != collect_test_rows(1, 7)
        )

    @pytest.mark.parametrize(
        ("n_few", "n_many", "n_kept"), [(30, 500, 30), (30, 9, 9), (0, 9, 0)]
    )
    def test_undersamples_only_the_specified_class(self, spark, n_few, n_many, n_kept):
        df = self.classes(spark, {"few": n_few, "other": 50, "many": n_many})
        sampled_df = df.filter(
            sampling.undersample(df, "label", "id", "many", "few", 71)
        )
        counts = Counter(label for _, label in collect_rows(sampled_df))
        assert counts == Counter(few=n_few, other=50, many=n_kept)


class TestGraph:
    def test_find_chain_roots_handles_long_chains_and_cycles(self, spark):
        chain = [(n, n + 1) for n in range(300)]
        cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
        nodes_df = spark.createDataFrame(
            [*chain, *cycles, (999, None)], "node long, parent long"
        )
        expected = [(n, 300, 300 - n) for n in range(300)] + [
            (n, None, None) for n, _ in cycles
        ]
        assert_same_rows(
            graph.find_chain_roots(nodes_df, "node", "parent"),
            [*expected, (999, 999, 0)],
        )

    def test_identical_parents_yield_two_paths(self, spark):
        nodes_df = spark.createDataFrame(
            [(1, 2, 2), (2, 1, None)], "node int, sire int, dam int"
        )
        paths_df = graph.ancestor_paths(nodes_df, "node", ["sire", "dam"], 2)
        assert_same_rows(paths_df, [(1, 2, 1), (1, 1, 2), (2, 2, 2)] * 2 + [(2, 1, 1)])


class TestRelational:
    def test_unions_batches_by_column_name(self, spark):
        batches = [
            spark.createDataFrame([("1", "5")], ["着 順", "馬 番"]),
            spark.createDataFrame([("9", "6", "2")] * 2, ["人 気", "馬番", "着順"]),
        ]
        union_df = relational.append_batches(batches)
        assert union_df.columns == ["batch", "着順", "馬番", "人気"]
        assert_same_rows(
            union_df, [(1, "1", "5", None), (2, "2", "6", "9"), (2, "2", "6", "9")]
        )

    def test_deduplication_preserves_nulls_in_selected_row(self, spark):
        df = spark.createDataFrame(
            [("a", 1, 7), ("a", 2, None)], "key string, n int, value int"
        )
        assert collect_rows(relational.last_per_key(df, ["key"], ["n"])) == [
            ("a", 2, None)
        ]
        assert collect_rows(relational.first_per_key(df, ["key"], ["n"])) == [
            ("a", 1, 7)
        ]

    def test_periods_cover_every_row_once(self, spark):
        df = spark.createDataFrame([(None,), (1,), (2,), (3,), (4,)], "n int")
        periods = relational.split_at_cutoffs(df, "n", ["2", "4"])
        assert [collect_rows(period) for period in periods] == [
            [(None,), (1,)],
            [(2,), (3,)],
            [(4,)],
        ]

    def test_collect_at_most_raises_above_limit(self, spark):
        with pytest.raises(ValueError, match="at most 3"):
            relational.collect_at_most(spark.range(4), 3)


class TestQuality:
    def test_repeated_null_keys_count_as_duplicates(self, spark):
        df = spark.createDataFrame([(None, 1)] * 3 + [(1, None)], "key int, value int")
        assert collect_rows(quality.table_health(df, ["key"])) == [(4, 2, 4)]
        with pytest.raises(ValueError, match="should be unique"):
            quality.require_unique(df, ["key"])

    def test_empty_input_reports_zero_counts(self, spark):
        empty_df = spark.createDataFrame([], "key string")
        assert collect_rows(quality.table_health(empty_df, ["key"])) == [(0, 0, 0)]
        assert collect_rows(quality.missing_values(empty_df)) == [
            ("key", "string", 0, 0, 0, None)
        ]
        assert collect_rows(quality.text_profile(empty_df)) == [
            ("key", 0, 0, 0, 0, "empty")
        ]
        assert collect_rows(quality.distinct_counts(empty_df)) == [("key", 0, 0)]

    def test_drift_ignores_rounding_noise(self, spark):
        baseline_df = spark.createDataFrame(
            [(1.0, None), (3.0, None)], "a double, b int"
        )
        current_df = spark.createDataFrame(
            [(3.0000001, 5), (0.5, 7), (None, 9)], "a double, b int"
        )
        _, drift_df = quality.range_drift(baseline_df, current_df, ["a", "b"])
        assert_same_rows(
            drift_df,
            [("a", 3, 1, 1.75000005, 0.5, 3.0000001, 1), ("b", 3, 0, 7.0, 5.0, 9.0, 0)],
        )


def test_indicators_follow_code_point_order(spark):
    rows = [
        (1, "😀", "x"),
        (2, "￮", None),
        (3, "", "x"),
        (4, None, None),
        (5, "B", "X"),
    ]
    df = spark.createDataFrame(rows, "id int, z string, a string")
    assert_same_rows(
        encoding.sparse_indicators(df, ["id"], ["z", "a"]),
        [(3, "z_", 0), (5, "z_B", 1), (2, "z_￮", 2), (1, "z_😀", 3)]
        + [(5, "a_X", 4), (1, "a_x", 5), (3, "a_x", 5)],
    )


def test_log_loss_is_finite_when_true_class_has_zero_probability(spark):
    scored_df = spark.createDataFrame([(1, 0.0), (0, 0.25)], "won int, p double")
    (loss,) = scored_df.agg(metrics.log_loss("won", "p")).first()
    assert loss == pytest.approx(-(math.log(1e-15) + math.log(0.75)) / 2)
    assert metrics.constant_log_loss(0.5, 0.25) == pytest.approx(
        -math.log(0.25 * 0.75) / 2
    )


def test_calibration_bins_are_equal_frequency_despite_ties(spark):
    rows = [(i, int(i >= 3), 0.5 if i < 4 else 0.8) for i in range(5)]
    scored_df = spark.createDataFrame(rows, "id int, won int, p double")
    bins_df = metrics.calibration_bins(scored_df, "won", "p", ["id"], 2)
    assert_same_rows(bins_df, [(1, 3, 0.5, 0, 0.0), (2, 2, 0.65, 2, 1.0)])
