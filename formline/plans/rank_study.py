"""Four-class rank classification: predict first, second, third or other from result columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formline.models import rank_class
from formline.models.rank_class import SolverConfig, RankDataset
from formline.operators.encoding import sparse_indicators
from formline.operators.metrics import log_loss
from formline.operators.ranking import with_row_number
from formline.operators.relational import union_all, union_labelled
from formline.plans.cleaning import clean_results_labelled
from formline.session import run_concurrently
from formline.sources.outputs import Outputs


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = rank_class.TEST_SHARE,
    seed: int = rank_class.SPLIT_SEED,
) -> DataFrame:
    """Label finishers with a capped rank and assign a random, exactly stratified split."""
    finishers = clean_results_labelled(spark, data_dir).select("line_id", "rank")
    return rank_class.with_class_split(finishers, test_share, seed).drop("rank")


def undersample_also_rans(
    spark: SparkSession, data_dir: str, seed: int = rank_class.SAMPLING_SEED
) -> DataFrame:
    """Flag the training rows retained after undersampling also-rans to the number of winners."""
    split_df = stratified_split(spark, data_dir)
    return split_df.withColumn(
        "kept", rank_class.balanced_training_filter(split_df, seed)
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = rank_class.CATEGORICAL_FEATURES,
) -> DataFrame:
    """One-hot encode categorical columns, listing the nonzero indicators for each row."""
    return sparse_indicators(
        clean_results_labelled(spark, data_dir), ["line_id"], columns
    )


def _prepare_study(spark: SparkSession, data_dir: str) -> RankDataset:
    return RankDataset.prepare(clean_results_labelled(spark, data_dir))


def _fit_and_score(
    dataset: RankDataset,
    train_filter: Column,
    solver: SolverConfig,
    outputs: Outputs,
    prefix: str,
) -> DataFrame:
    model = dataset.fit(train_filter, solver)
    tables = {
        f"{prefix}_scores": dataset.score(model),
        f"{prefix}_fit": rank_class.fit_report(outputs.spark, model),
    }
    predictions, _ = outputs.save(**tables)
    outputs.save(**{f"{prefix}_accuracy": rank_class.accuracy_report(predictions)})
    return predictions


def rank_class_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = SolverConfig.penalty,
    max_iterations: int = SolverConfig.max_iterations,
    tolerance: float = SolverConfig.tolerance,
) -> DataFrame:
    """Fit the four-class regression on the training rows, and score all rows.

    Writes ``rank_class_scores``, ``rank_class_accuracy`` and ``rank_class_fit``, which reports
    whether the solver converged.
    """
    dataset = _prepare_study(spark, data_dir)
    solver = SolverConfig(penalty, max_iterations, tolerance)
    outputs = Outputs(spark, out_dir)
    return _fit_and_score(
        dataset, rank_class.is_training(), solver, outputs, "rank_class"
    )


def rank_class_model_balanced(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = SolverConfig.penalty,
    max_iterations: int = SolverConfig.max_iterations,
    tolerance: float = SolverConfig.tolerance,
) -> DataFrame:
    """Fit on undersampled training rows to reduce bias towards the majority class (also-rans).

    Writes ``balanced_class_counts``, ``balanced_scores``, ``balanced_accuracy`` and
    ``balanced_fit``.
    """
    dataset = _prepare_study(spark, data_dir)
    solver = SolverConfig(penalty, max_iterations, tolerance)
    outputs = Outputs(spark, out_dir)
    train_filter = rank_class.balanced_training_filter(dataset.rows)
    outputs.save(
        balanced_class_counts=dataset.rows.filter(train_filter)
        .groupBy("rank_class")
        .count()
    )
    return _fit_and_score(dataset, train_filter, solver, outputs, "balanced")


def rank_class_evaluation(
    spark: SparkSession,
    data_dir: str,
    penalty: float = SolverConfig.penalty,
    max_iterations: int = SolverConfig.max_iterations,
    tolerance: float = SolverConfig.tolerance,
) -> DataFrame:
    """Compare the plain and balanced models by confusion matrix and accuracy."""
    dataset = _prepare_study(spark, data_dir)
    solver = SolverConfig(penalty, max_iterations, tolerance)

    def evaluate(train_filter: Column) -> DataFrame:
        return rank_class.confusion_table(
            dataset.score(dataset.fit(train_filter, solver))
        )

    plain_metrics, balanced_metrics = run_concurrently(
        spark,
        lambda: evaluate(rank_class.is_training()),
        lambda: evaluate(rank_class.balanced_training_filter(dataset.rows)),
    )
    return union_labelled(
        {"plain": plain_metrics, "balanced": balanced_metrics}, "model"
    )


def rank_class_coefficients(
    spark: SparkSession,
    data_dir: str,
    penalty: float = SolverConfig.penalty,
    max_iterations: int = SolverConfig.max_iterations,
    tolerance: float = SolverConfig.tolerance,
) -> DataFrame:
    """List the balanced model's win-class coefficient for each feature, in ascending order."""
    dataset = _prepare_study(spark, data_dir)
    solver = SolverConfig(penalty, max_iterations, tolerance)
    coefficients = dataset.win_coefficients(
        dataset.fit(rank_class.balanced_training_filter(dataset.rows), solver)
    )
    ranked_coefficients = with_row_number(coefficients, ["coefficient", "feature"])
    return ranked_coefficients.withColumn("position", col("position").cast("int"))


def rank_class_penalties(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = (0.001, 0.01, 0.1)
) -> DataFrame:
    """Compare ridge penalties by win-class log loss on a validation split of the training rows.

    Test rows are excluded from both fitting and scoring.
    """
    dataset = _prepare_study(spark, data_dir).for_validation()
    loss_expr = log_loss((col("rank_class") == rank_class.WINNERS).cast("int"), "p_win")

    def evaluate_penalty(penalty: float) -> DataFrame:
        model = dataset.fit(rank_class.is_training(), SolverConfig(penalty))
        (validation_loss,) = (
            dataset.score(model)
            .filter(~rank_class.is_training())
            .agg(loss_expr)
            .first()
        )
        report = rank_class.fit_report(spark, model)
        return report.withColumn(
            "validation_log_loss", lit(validation_loss).cast("double")
        )

    return union_all(
        run_concurrently(
            spark, *(partial(evaluate_penalty, penalty) for penalty in penalties)
        )
    )
