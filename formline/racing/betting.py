"""Betting market metrics and flat-stake backtests."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    array_position,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from formline.operators.metrics import binary_confusion_metrics, log_loss
from formline.operators.ranking import top_n_per_group
from formline.operators.relational import explode_labelled_records, union_all
from formline.operators.skew import adaptive_skew_join
from formline.sources.storage import materialize

# Payouts are quoted per this many yen.
STAKE = 100
# Single-horse bet types: win and place.
SINGLE_BETS = ("単勝", "複勝")
# Bet type -> (horses per ticket, whether order matters), for bets on horse numbers.
TICKET_SHAPES = {
    "単勝": (1, False),
    "複勝": (1, False),
    "馬連": (2, False),
    "ワイド": (2, False),
    "馬単": (2, True),
    "三連複": (3, False),
    "三連単": (3, True),
}


def market_metrics(runners: DataFrame) -> DataFrame:
    """Compute implied-probability log loss and confusion metrics for favourites, per ``split``."""
    with_odds = runners.filter(col("tansho_odds") > 0)
    implied_prob = 1 / col("tansho_odds")
    race_odds = with_odds.groupBy("race_id").agg(
        F.sum(implied_prob).alias("book"), F.min("tansho_odds").alias("shortest_odds")
    )
    is_favourite = col("tansho_odds") == col("shortest_odds")
    return (
        adaptive_skew_join(with_odds, race_odds, ["race_id"])
        .groupBy("split")
        .agg(
            count("*").alias("n_rows"),
            log_loss("target", implied_prob / col("book")).alias("log_loss"),
            *binary_confusion_metrics(col("target") == 1, is_favourite),
        )
    )


def flat_returns(runners: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute returns of flat win and place bets on every runner, by bet type and popularity."""
    tickets = payouts.filter(col("bet_type").isin(*SINGLE_BETS)).drop("popularity")
    settled_markets = tickets.select("race_id", "bet_type").distinct()
    selections = runners.dropna(subset=["umaban", "popularity"]).select(
        "race_id", "popularity", col("umaban").cast("string").alias("ticket")
    )
    bets = adaptive_skew_join(selections, settled_markets, ["race_id"])
    return (
        adaptive_skew_join(bets, tickets, ["race_id", "bet_type", "ticket"], "left")
        .groupBy("bet_type", "popularity")
        .agg(
            count("*").alias("n_bets"),
            count("payout").alias("n_hits"),
            coalesce(F.sum("payout"), lit(0)).alias("total_payout"),
        )
        .withColumn("return_rate", col("total_payout") / (STAKE * col("n_bets")))
    )


def top_picks(scored: DataFrame) -> DataFrame:
    """Return the runner with the highest ``pred`` in each race and the payout of a win bet on it."""
    sort_key = struct("pred", bitwise_not("horse_id"))
    pick = max_by(struct("horse_id", "pred", "tansho_odds", "rank"), sort_key)
    is_hit = col("pick.rank") == 1
    return (
        scored.groupBy("race_id")
        .agg(count("*").alias("n_runners"), pick.alias("pick"))
        .select(
            "race_id",
            "n_runners",
            "pick.horse_id",
            "pick.pred",
            "pick.tansho_odds",
            is_hit.alias("hit"),
            when(is_hit, STAKE * col("pick.tansho_odds"))
            .otherwise(0.0)
            .alias("returned"),
        )
    )


def _get_top_horse_numbers(scored: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` horse numbers as ``picks``, per race and ``picker`` (model or market)."""
    ranking_exprs = {
        "model": {"standing": -F.max("pred")},
        "market": {"standing": F.min("popularity").cast("double")},
    }
    by_horse_number = scored.dropna(subset="umaban").groupBy("race_id", "umaban")
    candidates = by_horse_number.agg(explode_labelled_records("picker", ranking_exprs))
    top_horses = top_n_per_group(
        candidates, ["race_id", "picker"], [asc_nulls_last("standing"), "umaban"], n
    )
    sorted_picks = sort_array(collect_list(struct("position", "umaban")))
    return top_horses.groupBy("race_id", "picker").agg(
        sorted_picks["umaban"].alias("picks")
    )


def _map_ticket_shape(build_expr: Callable[[int, bool], Column]) -> Column:
    """Apply ``build_expr`` to the :data:`TICKET_SHAPES` entry for each row's ``bet_type``."""
    shapes = TICKET_SHAPES.items()
    return coalesce(
        *(when(col("bet_type") == bet, build_expr(*shape)) for bet, shape in shapes)
    )


def _compute_box_stakes(
    picks: DataFrame, winning_tickets: DataFrame, box_size: Column
) -> DataFrame:
    """Count the races and tickets bet on, deriving ticket counts from the number of boxed horses."""
    n_boxed = least("n_picks", "box_size").cast("long")

    def count_tickets(n_horses: int, is_ordered: bool) -> Column:
        n_permutations = math.prod(n_boxed - i for i in range(n_horses))
        return (
            n_permutations
            if is_ordered
            else floor(n_permutations / math.factorial(n_horses))
        )

    return (
        adaptive_skew_join(
            picks, winning_tickets.select("race_id", "bet_type").distinct(), ["race_id"]
        )
        .groupBy("picker", "bet_type", size("picks").alias("n_picks"))
        .agg(count("*").alias("n_races"))
        .withColumn("box_size", box_size)
        .withColumn("n_tickets", col("n_races") * _map_ticket_shape(count_tickets))
        .filter(col("n_tickets") > 0)
    )


def _find_box_hits(
    picks: DataFrame, winning_tickets: DataFrame, box_size: Column
) -> DataFrame:
    """Aggregate winning tickets that are in canonical format and contain only distinct picks."""
    picked_numbers = col("picks").cast("array<string>")
    matched_numbers = col("named")
    sorted_numbers = array_intersect(
        sort_array("picks").cast("array<string>"), matched_numbers
    )

    def format_ticket(n_horses: int, is_ordered: bool) -> Column:
        text = (
            array_join(matched_numbers, "→")
            if is_ordered
            else array_join(sorted_numbers, "-")
        )
        return when(size(matched_numbers) == n_horses, text)

    pick_positions = transform(
        matched_numbers, lambda number: array_position(picked_numbers, number)
    )
    return (
        adaptive_skew_join(winning_tickets, picks, ["race_id"])
        .withColumn("named", array_intersect(split("ticket", "[-→]"), picked_numbers))
        .filter(col("ticket") == _map_ticket_shape(format_ticket))
        .groupBy("picker", "bet_type", array_max(pick_positions).alias("smallest_box"))
        .agg(count("payout").alias("n_hits"), F.sum("payout").alias("total_payout"))
        .withColumn("box_size", box_size)
        .filter(col("smallest_box") <= col("box_size"))
    )


def box_returns(
    scored: DataFrame, payouts: DataFrame, box_sizes: Sequence[int]
) -> DataFrame:
    """Compute returns of flat box bets on each race's top picks, by picker, bet type and box size.

    A race is included only if it has payouts for the bet type. Each winning ticket is matched
    against the picks once, then counted for every box large enough to contain it. Losing tickets
    are counted without being enumerated, so larger boxes don't increase the row count.
    """
    if not box_sizes or min(box_sizes) < 1:
        raise ValueError("A box holds at least one horse")
    winning_tickets = payouts.filter(col("bet_type").isin(*TICKET_SHAPES)).drop(
        "popularity"
    )
    input_dfs = materialize(
        _get_top_horse_numbers(scored, max(box_sizes))
    ), materialize(winning_tickets)
    box_size = explode(lit(sorted(set(box_sizes))))
    metric_cols = ("n_races", "n_tickets", "n_hits", "total_payout")
    return (
        union_all(
            [
                _compute_box_stakes(*input_dfs, box_size),
                _find_box_hits(*input_dfs, box_size),
            ]
        )
        .groupBy("picker", "bet_type", "box_size")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
        .withColumn("return_rate", col("total_payout") / (STAKE * col("n_tickets")))
    )
