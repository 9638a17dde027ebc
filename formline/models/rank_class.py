"""Four-class logistic regression for finishing position: first, second, third or lower."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, count, lit, when

from formline.operators.encoding import indicator_table
from formline.operators.metrics import accuracy
from formline.operators.relational import collect_at_most, create_local_df
from formline.operators.sampling import undersample, with_stratified_split
from formline.operators.skew import adaptive_skew_join
from formline.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, schema
from formline.session import run_concurrently
from formline.sources.storage import materialize

logger = logging.getLogger(__name__)

CLASSES = (1, 2, 3, 4)
WINNERS, ALSO_RANS = CLASSES[0], CLASSES[-1]
NUMERIC_FEATURES = (
    "wakuban",
    "umaban",
    "impost",
    "tansho_odds",
    "popularity",
    "age",
    "weight",
    "weight_diff",
)
CATEGORICAL_FEATURES = ("jockey_name", "sex")

# Fraction of each class held out for testing, and the seeds for splitting and undersampling.
TEST_SHARE = 0.3
SPLIT_SEED = 0
SAMPLING_SEED = 71
# Fraction of the training rows held out to tune regularisation, and the seed for that split.
VALIDATION_SHARE = 0.25
VALIDATION_SEED = 1


@dataclass(frozen=True)
class SolverConfig:
    """The L2 penalty and stopping criteria. The stopping criteria use MLlib's defaults.

    A nonzero penalty is needed to keep the coefficient finite for a jockey with no wins.
    """

    penalty: float = 0.01
    max_iterations: int = 100
    tolerance: float = 1e-6


def with_class_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``rank_class`` and a train/test ``split`` that is exactly stratified by class."""
    rank_class = when(col("rank").isin(*CLASSES), col("rank")).otherwise(ALSO_RANS)
    labelled_df = df.withColumn("rank_class", rank_class)
    return with_stratified_split(labelled_df, "rank_class", "line_id", test_share, seed)


def is_training() -> Column:
    return col("split") == "train"


def balanced_training_filter(df: DataFrame, seed: int = SAMPLING_SEED) -> Column:
    """Return a training-row filter that undersamples also-rans to the number of winners."""
    train_df = df.filter(is_training())
    return is_training() & undersample(
        train_df, "rank_class", "line_id", ALSO_RANS, WINNERS, seed
    )


def _with_indicator_vector(
    df: DataFrame, indicators: DataFrame, column: str, first_idx: int, n_levels: int
) -> DataFrame:
    """Replace a string column with a sparse one-hot vector. Nulls get an extra, dropped level."""
    levels = indicators.filter(col("column_name") == column).select(
        col("value").alias(column), (col("indicator_idx") - first_idx).alias("level")
    )
    indexed_df = (
        adaptive_skew_join(df, levels, [column], "left")
        .drop(column)
        .fillna(n_levels, "level")
        .withMetadata(
            "level", {"ml_attr": {"type": "nominal", "num_vals": n_levels + 1}}
        )
    )
    encoder = OneHotEncoder(inputCol="level", outputCol=column).fit(indexed_df)
    return encoder.transform(indexed_df).drop("level")


@dataclass(frozen=True)
class RankDataset:
    """The encoded dataset shared by both regressions, with its feature vector metadata.

    Each vector contains the numeric features followed by the one-hot indicators.
    """

    rows: DataFrame
    indicators: DataFrame
    width: int

    @classmethod
    def prepare(cls, labelled_results: DataFrame) -> RankDataset:
        """Drop results with missing numeric features, then label, split and encode the rest."""
        input_df = labelled_results.select(
            "line_id", "rank", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
        complete_df = materialize(input_df.dropna(subset=list(NUMERIC_FEATURES)))
        df, indicators = run_concurrently(
            complete_df.sparkSession,
            lambda: with_class_split(complete_df),
            lambda: indicator_table(complete_df, CATEGORICAL_FEATURES),
        )
        level_counts = indicators.groupBy("column_name").count()
        n_levels = dict(collect_at_most(level_counts, len(CATEGORICAL_FEATURES)))
        n_indicators = 0
        encoded_columns = [
            column for column in CATEGORICAL_FEATURES if column in n_levels
        ]
        for column in encoded_columns:
            df = _with_indicator_vector(
                df, indicators, column, n_indicators, n_levels[column]
            )
            n_indicators += n_levels[column]
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *encoded_columns], outputCol="features"
        )
        assembled_df = assembler.transform(df).select(
            "line_id", "rank_class", "split", "features"
        )
        return cls(
            materialize(assembled_df), indicators, len(NUMERIC_FEATURES) + n_indicators
        )

    def fit(
        self, condition: Column, solver: SolverConfig = SolverConfig()
    ) -> LogisticRegressionModel:
        """Fit a multinomial regression on the ``chosen`` rows, and warn if it did not converge."""
        # MLlib expects zero-based class labels.
        label = (col("rank_class") - WINNERS).alias("label")
        examples = self.rows.filter(condition).select("features", label)
        if examples.isEmpty():
            # With no training data, one zero vector per class gives uniform probabilities.
            zero_vector = array_to_vector(array_repeat(lit(0.0), self.width)).alias(
                "features"
            )
            classes = self.rows.sparkSession.range(0, len(CLASSES), 1, 1)
            examples = classes.select(zero_vector, col("id").alias("label"))
        regression = LogisticRegression(
            family="multinomial",
            regParam=solver.penalty,
            maxIter=solver.max_iterations,
            tol=solver.tolerance,
        )
        model = regression.fit(examples)
        if not has_converged(model):
            logger.warning(
                "The regression did not converge in %d iterations",
                solver.max_iterations,
            )
        return model

    def for_validation(self) -> RankDataset:
        """Re-split the training rows so that hyperparameters can be tuned without test data."""
        train_df = self.rows.filter(is_training()).drop("split")
        split_df = with_stratified_split(
            train_df, "rank_class", "line_id", VALIDATION_SHARE, VALIDATION_SEED
        )
        return replace(self, rows=split_df)

    def score(self, model: LogisticRegressionModel) -> DataFrame:
        """Return each row's predicted class (``pred``) and win probability (``p_win``)."""
        return model.transform(self.rows).select(
            "line_id",
            "rank_class",
            "split",
            (col("prediction").cast("int") + WINNERS).alias("pred"),
            vector_to_array("probability")[0].alias("p_win"),
        )

    def win_coefficients(self, model: LogisticRegressionModel) -> DataFrame:
        """Return each feature's coefficient for the winning class, on its original scale."""
        spark = self.rows.sparkSession
        n_numeric = len(NUMERIC_FEATURES)
        coefficients = model.coefficientMatrix.toArray()[0]
        numeric_df = create_local_df(
            spark,
            zip(NUMERIC_FEATURES, coefficients[:n_numeric].tolist()),
            schema(feature=TEXT, coefficient=DOUBLE),
        )
        indicator_coefficients = create_local_df(
            spark,
            enumerate(coefficients[n_numeric:].tolist()),
            schema(indicator_idx=INT, coefficient=DOUBLE),
        )
        categorical_df = self.indicators.join(indicator_coefficients, "indicator_idx")
        return numeric_df.unionByName(
            categorical_df.select(col("indicator").alias("feature"), "coefficient")
        )


def has_converged(model: LogisticRegressionModel) -> bool:
    return model.summary.totalIterations < model.getMaxIter()


def fit_report(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """Return a one-row training summary with ``penalty``, ``iterations`` and ``converged``."""
    row = model.getRegParam(), model.summary.totalIterations, has_converged(model)
    return create_local_df(
        spark, [row], schema(penalty=DOUBLE, iterations=INT, converged=BOOLEAN)
    )


def accuracy_report(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("split").agg(
        count("*").alias("n_rows"), accuracy("rank_class", "pred").alias("accuracy")
    )


def confusion_table(scored_df: DataFrame) -> DataFrame:
    """Return each split's accuracy and long-format confusion matrix, including zero counts."""
    splits = ("train", "test")
    counts_df = scored_df.groupBy("split", "pred", "rank_class").count()
    matrices = {
        split: np.zeros((len(CLASSES), len(CLASSES)), np.int64) for split in splits
    }
    for split, pred, actual, n_rows in collect_at_most(
        counts_df, len(splits) * len(CLASSES) ** 2
    ):
        matrices[split][pred - WINNERS, actual - WINNERS] = n_rows
    rows = [
        (
            split,
            CLASSES[pred],
            CLASSES[actual],
            n_rows,
            matrix[:, actual].sum(),
            matrix.trace() / matrix.sum() if matrix.any() else None,
        )
        for split, matrix in matrices.items()
        for (pred, actual), n_rows in np.ndenumerate(matrix)
    ]
    output_schema = schema(
        split=TEXT, pred=INT, actual=INT, n_rows=LONG, n_actual=LONG, accuracy=DOUBLE
    )
    return create_local_df(scored_df.sparkSession, rows, output_schema)
