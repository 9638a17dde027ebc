"""Tests for ratings, pedigree, betting and audits against small, hand-computed examples."""

from __future__ import annotations

import math
from datetime import date

from formline.racing import audits, betting, pedigree, ratings
from tests.builders import build_raw_table
from tests.helpers import assert_same_rows, executed_plan, settings

RUNNERS_SCHEMA = "race_id long, horse_id long, rank int"


def test_ratings_reward_beating_rivals_and_ignore_walkovers(spark):
    runners_df = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 2), (1, 3, 2), (2, 4, 1)], RUNNERS_SCHEMA
    )
    after_one_iteration = [(1, 1, 1600.0), (2, 1, 1450.0), (3, 1, 1450.0)]
    after_two_iterations = [(1, 1, 1575.0), (2, 1, 1462.5), (3, 1, 1462.5)]
    assert_same_rows(
        ratings.compute_strength_ratings(runners_df, 1), after_one_iteration
    )
    assert_same_rows(
        ratings.compute_strength_ratings(runners_df, 2), after_two_iterations
    )


def test_rating_iterations_reuse_shuffle_exchanges(spark):
    runners_df = spark.createDataFrame([(1, 1, 1), (1, 2, 2)], RUNNERS_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            executed_plan(ratings.compute_strength_ratings(runners_df, 3)).count(
                "ReusedExchange"
            )
            == 4
        )


def test_repeated_ancestor_is_counted_once_per_path(spark):
    links = [("foal", "sire", "dam"), ("dam", "sire", ""), ("orphan", None, None)]
    rows = [dict(zip(("horse_id", "sire_id", "dam_id"), link)) for link in links]
    parents_df = build_raw_table(spark, "horse_parents", rows)
    assert_same_rows(
        pedigree.find_ancestors(parents_df, 5),
        [
            ("foal", "sire", 1, 2, 0.75),
            ("foal", "dam", 1, 1, 0.5),
            ("dam", "sire", 1, 1, 0.5),
        ],
    )
    assert_same_rows(
        pedigree.trace_sire_lines(parents_df).drop("looped"),
        [("foal", "sire", 1, 2), ("dam", "sire", 1, 2), ("orphan", "orphan", 0, 1)],
    )


def test_paths_to_ancestors_are_never_shuffled(spark):
    rows = [
        {"horse_id": str(n), "sire_id": str(2 * n), "dam_id": str(2 * n + 1)}
        for n in range(1, 64)
    ]
    ancestors_df = pedigree.find_ancestors(
        build_raw_table(spark, "horse_parents", rows), 5
    )
    shuffles = [
        line
        for line in executed_plan(ancestors_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("ancestor" in line for line in shuffles)
    path_lengths = {n: n.bit_length() - 1 for n in range(2, 64)}
    assert_same_rows(
        ancestors_df.filter("horse_id = '1'"),
        [("1", str(n), length, 1, 0.5**length) for n, length in path_lengths.items()],
    )


def test_joint_favourites_are_all_predicted_to_win(spark):
    targets_and_odds = [(1, 2.0), (0, 2.0), (0, 4.0), (0, None), (1, 0.0)]
    runners_df = spark.createDataFrame(
        [(1, "test", *row) for row in targets_and_odds],
        "race_id long, split string, target int, tansho_odds double",
    )
    log_loss = -math.log(0.4 * 0.6 * 0.8) / 3
    assert_same_rows(
        betting.market_metrics(runners_df), [("test", 3, log_loss, 1, 1, 0, 1, 2 / 3)]
    )


def test_top_picks_break_ties_by_lowest_horse_id(spark):
    rows = [
        (1, 8, 2, 0.4, 2.0),
        (1, 7, 1, 0.4, 3.5),
        (2, 7, 1, 0.9, None),
        (3, 7, 5, 0.9, None),
    ]
    scored_df = spark.createDataFrame(
        rows, f"{RUNNERS_SCHEMA}, pred double, tansho_odds double"
    )
    assert_same_rows(
        betting.top_picks(scored_df).select("race_id", "horse_id", "hit", "returned"),
        [(1, 7, True, 350.0), (2, 7, True, None), (3, 7, False, 0.0)],
    )


def test_history_coverage_reports_each_status(spark):
    earlier_date, race_date, later_date = (date(2023, month, 1) for month in (1, 2, 3))
    runs = [
        (1, race_date, 3),
        (1, race_date, 9),
        (2, race_date, 9),
        (3, None, 3),
        (4, earlier_date, 3),
        (5, later_date, 3),
    ]
    history_df = spark.createDataFrame(runs, "horse_id long, date date, rank int")
    starts = [(1, horse_id, 3, race_date) for horse_id in range(1, 6)]
    population_df = spark.createDataFrame(starts, f"{RUNNERS_SCHEMA}, date date")
    statuses = [
        "matched",
        "rank_differs",
        "horse_missing",
        "history_stale",
        "run_missing",
    ]
    assert_same_rows(
        audits.history_coverage(population_df, history_df).select(
            "horse_id", "n_same_day", "status"
        ),
        zip(range(1, 6), [2, 1, 0, 0, 0], statuses),
    )


def test_box_bets_are_settled_without_enumerating_tickets(spark):
    runners = [(1, n, 1 / n, n) for n in range(1, 13)] + [(2, 7, 0.5, 1)]
    scored_df = spark.createDataFrame(
        runners, "race_id long, umaban int, pred double, popularity int"
    )
    # Synthetic data: for each bet type, tickets after the first are malformed or match no pick.
    tickets = {
        "馬連": ["2-11", "11-2", "2→11", "2-2", "02-11", "1-2-3", "2-13", "2-11-", "2"],
        "三連単": ["3→1→2", "3-1-2", "3→1→1", "3→1"],
    }
    payouts = [
        (race_id, bet_type, ticket, 500, 1)
        for race_id in (1, 2)
        for bet_type in tickets
        for ticket in tickets[bet_type]
    ]
    payout_schema = (
        "race_id long, bet_type string, ticket string, payout long, popularity int"
    )
    returns_df = betting.box_returns(
        scored_df, spark.createDataFrame(payouts, payout_schema), (2, 3, 14)
    )
    assert_same_rows(
        returns_df.filter("picker = 'model'").drop("picker", "return_rate"),
        [
            ("馬連", 2, 1, 1, 0, 0),
            ("馬連", 3, 1, 3, 0, 0),
            ("馬連", 14, 1, 66, 1, 500),
            ("三連単", 3, 1, 6, 1, 500),
            ("三連単", 14, 1, 1320, 1, 500),
        ],
    )
    generate_nodes = [
        line for line in executed_plan(returns_df).splitlines() if "Generate" in line
    ]
    assert all("box_size" in line for line in generate_nodes)
