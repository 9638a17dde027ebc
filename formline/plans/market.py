"""Betting market analysis: predictive performance of the odds and historical returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.models.win import with_time_split
from formline.plans.inputs import Inputs
from formline.plans.win_model import TEST_START
from formline.racing import betting
from formline.racing.cleaning import clean_raw_payouts
from formline.sources.storage import materialize


def market_baseline_metrics(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Measure how well the odds alone predict winners, as a baseline for the win model."""
    labelled = with_time_split(Inputs(spark, data_dir).population(), test_start)
    labelled_odds = labelled.select("race_id", "split", "target", "tansho_odds")
    return betting.market_metrics(materialize(labelled_odds))


def returns_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flat-stake win and place returns by betting rank, using the official payouts."""
    inputs = Inputs(spark, data_dir)
    return betting.flat_returns(
        inputs.runners(), clean_raw_payouts(inputs.raw("race_payouts"))
    )
