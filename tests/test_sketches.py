"""Tests that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

import bisect

from pyspark.sql.functions import col

from formline.operators import sketches
from formline.plans import checks, sql
from tests.helpers import connect_duckdb, collect_rows


def test_distinct_runners(spark, large_sample_dir):
    exact_counts = connect_duckdb(large_sample_dir).sql(
        f"""SELECT year(date), race_type, count(*), count(DISTINCT horse_id)
            FROM ({sql.build_query("clean_history")})
            WHERE horse_id IS NOT NULL AND date IS NOT NULL AND race_type IS NOT NULL
            GROUP BY ROLLUP (year(date), race_type)"""
    )
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    estimates = collect_rows(checks.approx_distinct_runners(spark, large_sample_dir))
    assert len(estimates) == len(expected)
    for year, surface, n_runs, n_horses in estimates:
        expected_runs, expected_horses = expected[year, surface]
        assert n_runs == expected_runs
        assert abs(n_horses - expected_horses) <= max(2, 0.05 * expected_horses)


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    input_df = spark.range(0, 90_000, 1, 1).select(
        "id", (col("id") < 12_000).alias("group")
    )
    duplicated_df = input_df.union(input_df).repartition(5)

    def estimate_distinct(df):
        return set(
            collect_rows(
                sketches.approx_distinct_rollup(df, ["group"], "id").drop("n_rows")
            )
        )

    assert estimate_distinct(input_df) == estimate_distinct(duplicated_df)
    assert estimate_distinct(input_df.filter("id < 0")) == set()


def test_feature_quantiles(spark, sample_dir):
    features = connect_duckdb(sample_dir).sql(sql.build_query("training_features"))
    values_by_column = dict(zip(features.columns, zip(*features.fetchall())))
    estimates = collect_rows(checks.approx_feature_quantiles(spark, sample_dir))
    assert len(estimates) == 12 * 7
    for feature, percentile, n_values, value in estimates:
        values = sorted(x for x in values_by_column[feature] if x is not None)
        min_rank = bisect.bisect_left(values, value - 1e-9) + 1
        max_rank = bisect.bisect_right(values, value + 1e-9)
        tolerance = 0.001 * n_values + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_values * percentile / 100 <= max_rank + tolerance
        )


def test_frequent_ids(spark, sample_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(checks.approx_frequent_ids(spark, sample_dir))
    }
    assert ("horse_runs.horse_id", "9999999999") in estimates
    person_id_columns = [
        f"race_results.{role}_id" for role in ("jockey", "trainer", "owner")
    ]
    for source in ["horse_runs.horse_id", *person_id_columns]:
        table, column = source.split(".")
        count_query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(connect_duckdb(sample_dir).sql(count_query).fetchall())
        total = sum(counts.values())
        for value, count in counts.items():
            if (source, value) in estimates:
                n_estimate, n_total = estimates[source, value]
                assert n_total == total and count >= 0.01 * total
                assert abs(n_estimate - count) <= 0.002 * total
            else:
                assert count < 0.02 * total


def test_all_null_columns(spark):
    df = spark.createDataFrame([(None, None)], "text string, number double")
    assert sketches.approx_frequent_values(df, ["text"], 0.02).isEmpty()
    assert collect_rows(sketches.approx_quantiles(df, ["number"], [50])) == [
        ("number", 50, 0, None)
    ]
