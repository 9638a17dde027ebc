"""Horse-level analytics: careers, earnings, strength ratings and ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.plans.inputs import Inputs
from formline.racing import careers, pedigree, ratings


def latest_runs_per_horse(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each horse's ``n`` most recent finished runs."""
    return careers.get_latest_runs(Inputs(spark, data_dir).history(), n)


def horse_career_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each horse's full history into run and win counts and mean rank, prize and margin."""
    return careers.summarize_careers(Inputs(spark, data_dir).history())


def top_earning_horses(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Rank the top ``n`` horses by total prize money."""
    return careers.get_top_earners(Inputs(spark, data_dir).history(), n)


def horse_strength_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Rate horses by their finishing positions, adjusted for opponent strength."""
    return ratings.compute_strength_ratings(
        Inputs(spark, data_dir).runners(), iterations
    )


def pedigree_ancestors(
    spark: SparkSession, data_dir: str, generations: int = 5
) -> DataFrame:
    """Expand parent links into pedigrees, showing the ancestors that appear more than once."""
    return pedigree.find_ancestors(
        Inputs(spark, data_dir).raw("horse_parents"), generations
    )


def sire_line_founders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each horse's sire line to its earliest known sire, flagging cycles."""
    return pedigree.trace_sire_lines(Inputs(spark, data_dir).raw("horse_parents"))
