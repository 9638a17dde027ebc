"""Iterative horse ratings based on finishing positions, adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from formline.operators.skew import adaptive_skew_join
from formline.schemas import RUNNER_KEY
from formline.sources.storage import materialize

START_RATING = 1500.0
# The difference in rating points between beating every opponent and losing to all of them.
SCORE_SPREAD = 400.0

_FIELD_KEY = ["is_race", "field_id"]
# Iterations within a query reuse the edge shuffles. Lineage is truncated between queries.
_ITERATIONS_PER_QUERY = 5


def _score_starts(runners: DataFrame) -> DataFrame:
    """Return each runner's opponent count and the fraction it beat, counting ties as half.

    Runners without opponents are dropped.
    """
    runners = runners.select(*RUNNER_KEY, "rank")
    # Pre-aggregate so the window processes one row per finishing position, regardless of ties.
    race_window = Window.partitionBy("race_id")
    n_opponents = F.sum("count").over(race_window) - 1
    n_behind = F.sum("count").over(race_window.orderBy(desc("rank"))) - col("count")
    rank_stats = (
        runners.groupBy("race_id", "rank")
        .count()
        .withColumns(
            {"n_rivals": n_opponents, "n_beaten": n_behind + (col("count") - 1) / 2}
        )
        .filter(col("n_rivals") > 0)
    )
    return adaptive_skew_join(runners, rank_stats, ["race_id", "rank"]).select(
        *RUNNER_KEY, "n_rivals", (col("n_beaten") / col("n_rivals")).alias("score")
    )


def _build_weighted_edges(starts: DataFrame) -> DataFrame:
    """Express one iteration as a linear map, with an edge from each horse to each of its fields.

    The updated rating is the sum, over the horse's edges, of ``weight`` times the field's total
    rating plus ``constant``. The opponents' total is the field's total minus the horse's own
    rating, which avoids a pairwise self-join. That rating is subtracted through a self-edge to a
    field containing only the horse.
    """
    horse_stats = starts.groupBy("horse_id").agg(
        (count("*") + 1).alias("divisor"),
        F.sum(-1 / col("n_rivals")).alias("weight"),
        (START_RATING + SCORE_SPREAD * F.sum(col("score") - 0.5)).alias("constant"),
    )
    self_edges = horse_stats.withColumns(
        {"is_race": lit(False), "field_id": col("horse_id")}
    )
    race_edges = adaptive_skew_join(
        starts, horse_stats.select("horse_id", "divisor"), ["horse_id"]
    ).select(
        "horse_id",
        "divisor",
        (1 / col("n_rivals")).alias("weight"),
        lit(0.0).alias("constant"),
        lit(True).alias("is_race"),
        col("race_id").alias("field_id"),
    )
    coefficients = [
        (col(name) / col("divisor")).alias(name) for name in ("weight", "constant")
    ]
    return race_edges.unionByName(self_edges).select(
        "horse_id", *_FIELD_KEY, *coefficients
    )


def _update_ratings(ratings: DataFrame, edges: DataFrame) -> DataFrame:
    rated_edges = adaptive_skew_join(edges, ratings, ["horse_id"])
    field_totals = rated_edges.groupBy(_FIELD_KEY).agg(F.sum("rating").alias("total"))
    return (
        adaptive_skew_join(edges, field_totals, _FIELD_KEY)
        .groupBy("horse_id")
        .agg(
            count_if("is_race").alias("n_races"),
            F.sum(col("weight") * col("total") + col("constant")).alias("rating"),
        )
    )


def compute_strength_ratings(runners: DataFrame, iterations: int) -> DataFrame:
    """Rate each horse by its mean performance, smoothed with one extra race at the initial rating.

    A performance is the opponents' mean rating plus an adjustment for the fraction beaten. All
    ratings are updated simultaneously, ``iterations`` times.
    """
    if iterations < 1:
        raise ValueError("Ratings need at least one iteration")
    edges = materialize(_build_weighted_edges(materialize(_score_starts(runners))))
    # Spark infers this filter for all iterations but the last, which would otherwise reshuffle.
    edges = edges.filter(col("horse_id").isNotNull())
    ratings = edges.filter(~col("is_race")).select(
        "horse_id", lit(START_RATING).alias("rating")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_QUERY == 0:
            ratings = materialize(ratings.drop("n_races"))
        ratings = _update_ratings(ratings, edges)
    return ratings
