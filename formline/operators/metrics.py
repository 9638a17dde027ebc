"""Classification metrics computed as aggregates over scored rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    ln,
    when,
)

from formline.functions.text import ColumnOrName, as_column
from formline.operators.ranking import with_row_number

_MIN_PROBABILITY = 1e-15


def log_loss(target: ColumnOrName, probability: ColumnOrName) -> Column:
    """Return the mean negative log of the true-class probability, clipped below at 1e-15."""
    probability = as_column(probability)
    true_class_prob = when(as_column(target) == 1, probability).otherwise(
        1 - probability
    )
    return avg(-ln(greatest(true_class_prob, lit(_MIN_PROBABILITY))))


def constant_log_loss(positive_rate: float, probability: float) -> float:
    """Return the log loss of a constant prediction on data with the given positive rate."""
    outcomes = ((positive_rate, probability), (1 - positive_rate, 1 - probability))
    return -sum(rate * math.log(max(prob, _MIN_PROBABILITY)) for rate, prob in outcomes)


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the fraction of rows predicted correctly."""
    return avg((as_column(actual) == as_column(predicted)).cast("int"))


def binary_confusion_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the four binary confusion matrix counts and the accuracy."""
    return [
        count_if(predicted & actual).alias("true_pos"),
        count_if(predicted & ~actual).alias("false_pos"),
        count_if(~predicted & actual).alias("false_neg"),
        count_if(~predicted & ~actual).alias("true_neg"),
        accuracy(actual, predicted).alias("accuracy"),
    ]


def calibration_bins(
    scored_df: DataFrame,
    target: str,
    probability: str,
    tie_break: Sequence[str],
    n_bins: int,
) -> DataFrame:
    """Compare the mean score with the positive rate in equal-frequency score bins."""
    total = max(scored_df.count(), 1)
    order_by = [probability, *tie_break]
    numbered = with_row_number(scored_df.select(target, *order_by), order_by)
    bin_id = expr(f"CAST({n_bins} * (position - 1) DIV {total} + 1 AS INT)")
    # Clamp the mean: floating-point error from summing equal scores could break the bin order.
    mean = greatest(F.min(probability), least(avg(probability), F.max(probability)))
    return numbered.groupBy(bin_id.alias("band")).agg(
        count("*").alias("n_rows"),
        mean.alias("mean_score"),
        F.sum(target).alias("n_positive"),
        avg(target).alias("positive_rate"),
    )
