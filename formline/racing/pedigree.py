"""Extract sire and dam relationships and derive ancestry features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    isnull,
    lit,
    nullif,
    shiftright,
    struct,
    try_divide,
    when,
)

from formline.functions.text import is_digits
from formline.operators.graph import ancestor_paths, find_chain_roots
from formline.operators.skew import adaptive_skew_join
from formline.operators.temporal import add_trailing_sums
from formline.racing.form import POPULATION, is_win

PARENTS = ("sire_id", "dam_id")


def extract_parent_links(pedigrees: DataFrame) -> DataFrame:
    """Return the name, sire and dam of every horse on a pedigree page, including ancestors.

    A horse appears on all of its descendants' pages. If they conflict, ``is_disputed`` is true and
    the most frequent value is used, with ties broken by the greatest value. Nulls are ignored.
    """
    position_key = ["horse_id", "generation", "slot"]
    children = pedigrees.select(*position_key, col("ancestor_id").alias("foal_id"))
    parents_by_child_slot = pedigrees.select(
        "horse_id",
        (col("generation") - 1).alias("generation"),
        shiftright("slot", 1).alias("slot"),
        get(lit(list(PARENTS)), col("slot") % 2).alias("fact"),
        "ancestor_id",
    )
    child_id = when(col("generation") == 0, col("horse_id")).otherwise(col("foal_id"))
    parents = parents_by_child_slot.join(children, position_key, "left").select(
        child_id, "fact", "ancestor_id"
    )
    names = pedigrees.select("ancestor_id", lit("horse_name"), "ancestor_name")
    observations = parents.union(names).toDF("horse_id", "fact", "value").dropna()

    attributes = ("horse_name", *PARENTS)
    value_counts = {
        name: when(col("fact") == name, struct("count", "value")) for name in attributes
    }
    return (
        observations.groupBy(observations.columns)
        .count()
        .groupBy("horse_id")
        .agg(
            *(
                F.max(value_count)["value"].alias(name)
                for name, value_count in value_counts.items()
            ),
            (greatest(*map(count, value_counts.values())) > 1).alias("is_disputed"),
        )
    )


def _normalize_parent_ids(parents: DataFrame) -> DataFrame:
    return parents.select(
        "horse_id", *(nullif(name, lit("")).alias(name) for name in PARENTS)
    )


def find_ancestors(parents: DataFrame, generations: int) -> DataFrame:
    """Return each horse's ancestors with their nearest generation, path count and blood share."""
    paths = ancestor_paths(
        _normalize_parent_ids(parents), "horse_id", PARENTS, generations
    )
    return paths.groupBy("horse_id", col("ancestor").alias("ancestor_id")).agg(
        F.min("length").alias("generation"),
        count("*").alias("n_paths"),
        F.sum(F.pow(0.5, "length")).alias("blood_share"),
    )


def trace_sire_lines(parents: DataFrame) -> DataFrame:
    """Return each horse's earliest known sire, its depth and the number of horses in that line."""
    sire_lines = find_chain_roots(_normalize_parent_ids(parents), "horse_id", "sire_id")
    line_sizes = sire_lines.groupBy("end").agg(count("*").alias("line_size"))
    return adaptive_skew_join(sire_lines, line_sizes, ["end"], "left").select(
        "horse_id",
        col("end").alias("founder_id"),
        col("depth").cast("int"),
        "line_size",
        isnull("end").alias("looped"),
    )


def progeny_form(
    population: DataFrame, history: DataFrame, parents: DataFrame
) -> DataFrame:
    """For each runner, aggregate the prior runs of all its sire's offspring, including its own."""
    sires = parents.filter(is_digits("horse_id", 10) & is_digits("sire_id", 10)).select(
        *(col(name).try_cast("long") for name in ("horse_id", "sire_id"))
    )
    base = adaptive_skew_join(
        population.select(POPULATION), sires, ["horse_id"], "left"
    )
    progeny_runs = adaptive_skew_join(history, sires, ["horse_id"])
    sum_exprs = {"n_runs": lit(1), "n_wins": is_win(), "rank_sum": col("rank")}
    return add_trailing_sums(base, progeny_runs, ["sire_id"], "date", sum_exprs).select(
        *POPULATION,
        "sire_id",
        "n_runs",
        "n_wins",
        try_divide("rank_sum", "n_runs").alias("mean_rank"),
    )
