"""Jobs for training, evaluating and running inference with the win model.

Evaluation and inference jobs accept ``model_dir``, the ``win_model`` directory written by
:func:`train_win_model`. If it is omitted, evaluation jobs train the model first; training is
deterministic for the same data. Scoring race cards never triggers training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from formline.models.config import BoostingConfig, ModelConfig, read_model_config
from formline.models.win import (
    HELD_OUT_SCHEMA,
    TrainingSet,
    WinModel,
    loss_report,
    ranking,
    filter_split,
    with_time_split,
)
from formline.operators.metrics import calibration_bins, log_loss
from formline.operators.quality import range_drift
from formline.operators.relational import (
    split_at_cutoffs,
    create_local_df,
    union_all,
    union_labelled,
)
from formline.plans.inputs import Inputs
from formline.plans.race_day import prediction_features
from formline.racing import betting
from formline.racing.cleaning import clean_raw_payouts
from formline.racing.form import POPULATION
from formline.schemas import BOOLEAN, DOUBLE, INT, RUNNER_KEY, schema
from formline.session import run_concurrently
from formline.sources.outputs import Outputs
from formline.sources.storage import materialize, read_snapshot

TEST_START = "2023-10-01"
MODEL_FOLDER = "win_model"
IMPORTANCES = "win_importances"


def _build_labelled_features(inputs: Inputs, test_start: str) -> DataFrame:
    return with_time_split(materialize(inputs.features()), test_start)


def _prepare_model_and_features(
    inputs: Inputs, test_start: str, model_dir: str | None, config_path: str | None
) -> tuple[WinModel, DataFrame]:
    features = _build_labelled_features(inputs, test_start)
    if model_dir is not None:
        return WinModel.load(inputs.spark, model_dir), features
    return (
        WinModel.fit(filter_split(features, "train"), inputs.model_config(config_path)),
        features,
    )


def train_and_judge(
    rows: DataFrame,
    config: ModelConfig,
    outputs: Outputs,
    model_name: str = MODEL_FOLDER,
    importances_name: str = IMPORTANCES,
) -> DataFrame:
    """Fit on the training split, save the model and its reports, and return test predictions."""
    spark = outputs.spark
    model = WinModel.fit(filter_split(rows, "train"), config)

    def evaluate() -> DataFrame:
        (scored,) = outputs.save(
            win_scores=model.score(rows).select(*HELD_OUT_SCHEMA.names, "split")
        )
        outputs.save(win_log_loss=loss_report(scored))
        return filter_split(scored, "test").drop("split")

    return run_concurrently(
        spark,
        evaluate,
        lambda: outputs.save(**{importances_name: model.importances(spark)}),
        lambda: model.save(spark, outputs.path(model_name)),
    )[0]


def saved_model(
    inputs: Inputs, outputs: Outputs, model_dir: str | None, config_path: str | None
) -> WinModel:
    """Load the model from ``model_dir``, defaulting to the one saved in the output directory."""
    model_path = f"{outputs.folder}/{MODEL_FOLDER}" if model_dir is None else model_dir
    return WinModel.load(inputs.spark, model_path, inputs.model_config(config_path))


def time_split(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Label the winners and split runners into training and test sets at ``test_start``."""
    labelled = with_time_split(Inputs(spark, data_dir).population(), test_start)
    return labelled.select(*POPULATION, "target", "split")


def train_win_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_start: str = TEST_START,
    config_path: str | None = None,
    model_name: str = MODEL_FOLDER,
    importances_name: str = IMPORTANCES,
) -> DataFrame:
    """Train the win model on races before ``test_start`` and score the remaining races.

    Writes the model, its feature importances, ``win_log_loss``, and ``win_scores`` for all rows.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    config = inputs.model_config(config_path)
    features = _build_labelled_features(inputs, test_start)
    return train_and_judge(features, config, outputs, model_name, importances_name)


def ranked_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    config_path: str | None = None,
    race_id: str | None = None,
    recompute_form: bool = False,
) -> DataFrame:
    """Score race-day runners with the saved model and rank them per race by win probability.

    Requires a saved model in ``model_dir``, or in ``out_dir`` if ``model_dir`` is omitted. Writes
    the same outputs as :func:`~formline.plans.race_day.prediction_features`.
    """
    outputs = Outputs(spark, out_dir)
    model = saved_model(Inputs(spark, data_dir), outputs, model_dir, config_path)
    features = prediction_features(
        spark, data_dir, outputs.folder, race_id, recompute_form
    )
    return ranking(model, features)


def train_and_rank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_start: str = TEST_START,
    config_path: str | None = None,
) -> DataFrame:
    """Run :func:`train_win_model`, then rank race-day runners as in :func:`ranked_prediction`.

    Race-day features don't depend on the model, so they are built concurrently with training.
    """
    outputs = Outputs(spark, out_dir)
    _, features = run_concurrently(
        spark,
        lambda: train_win_model(
            spark, data_dir, outputs.folder, test_start, config_path
        ),
        lambda: prediction_features(spark, data_dir, outputs.folder),
    )
    return ranking(
        saved_model(Inputs(spark, data_dir), outputs, None, config_path), features
    )


def win_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Rank the model's features by their share of total split gain.

    If ``model_dir`` is omitted, uses the model in ``out_dir``, training one first if none exists.
    """
    outputs = Outputs(spark, out_dir)
    if model_dir is None and not WinModel.is_saved(
        spark, f"{outputs.folder}/{MODEL_FOLDER}"
    ):
        train_win_model(spark, data_dir, outputs.folder, config_path=config_path)
    return saved_model(
        Inputs(spark, data_dir), outputs, model_dir, config_path
    ).importances(spark)


def win_model_log_loss(
    spark: SparkSession,
    data_dir: str,
    test_start: str = TEST_START,
    model_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Report the model's training and test log loss alongside a base-rate baseline."""
    model, features = _prepare_model_and_features(
        Inputs(spark, data_dir), test_start, model_dir, config_path
    )
    return loss_report(model.score(features))


def win_model_learning_curve(
    spark: SparkSession,
    data_dir: str,
    test_start: str = TEST_START,
    model_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Compute training and test log loss after each tree to show where more trees stop helping."""
    model, features = _prepare_model_and_features(
        Inputs(spark, data_dir), test_start, model_dir, config_path
    )
    curves = (
        model.log_loss_by_trees(filter_split(features, split))
        for split in ("train", "test")
    )
    points = [
        (n_trees, *losses) for n_trees, losses in enumerate(zip(*curves), start=1)
    ]
    output_schema = schema(n_trees=INT, train_log_loss=DOUBLE, test_log_loss=DOUBLE)
    return create_local_df(spark, points, output_schema)


def win_model_calibration(
    spark: SparkSession,
    data_dir: str,
    test_start: str = TEST_START,
    model_dir: str | None = None,
    config_path: str | None = None,
    bands: int = 10,
) -> DataFrame:
    """Compare predicted and actual win rates across equal-sized bins of held-out scores."""
    model, features = _prepare_model_and_features(
        Inputs(spark, data_dir), test_start, model_dir, config_path
    )
    scored = model.score(filter_split(features, "test"))
    held_out = materialize(scored.select(*RUNNER_KEY, "target", "pred"))
    return calibration_bins(
        held_out, "target", "pred", RUNNER_KEY, bands
    ).withColumnsRenamed(
        {
            "mean_score": "mean_pred",
            "n_positive": "n_winners",
            "positive_rate": "win_rate",
        }
    )


def model_pick_returns(
    spark: SparkSession,
    data_dir: str,
    test_start: str = TEST_START,
    model_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Report whether the model's top pick won each test race, and the return on a flat bet."""
    model, features = _prepare_model_and_features(
        Inputs(spark, data_dir), test_start, model_dir, config_path
    )
    return betting.top_picks(model.score(filter_split(features, "test")))


def box_bet_backtest(
    spark: SparkSession,
    data_dir: str,
    box_sizes: Sequence[int] = (1, 2, 3, 4, 5),
    scores: str | None = None,
    test_start: str = TEST_START,
    model_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Backtest box bets (all combinations) on the model's and the market's top picks per race.

    ``scores`` is the path to a Parquet table of held-out scores, such as ``win_scores.parquet``
    from :func:`train_win_model`. If provided, training and scoring are skipped.
    """
    inputs = Inputs(spark, data_dir)
    if scores is None:
        model, features = _prepare_model_and_features(
            inputs, test_start, model_dir, config_path
        )
        scored = model.score(features)
    else:
        scored = read_snapshot(spark, str(scores))
    held_out = filter_split(scored, "test") if "split" in scored.columns else scored
    return betting.box_returns(
        held_out, clean_raw_payouts(inputs.raw("race_payouts")), box_sizes
    )


def win_model_walk_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fold_starts: Sequence[str] = (TEST_START, "2024-01-01", "2024-04-01"),
    config_path: str | None = None,
) -> DataFrame:
    """Run walk-forward validation: retrain at each fold start and score the following period.

    Writes ``win_model_START`` for each fold, and ``fold_log_loss``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    config = inputs.model_config(config_path)
    starts = sorted(fold_starts)
    features = _build_labelled_features(inputs, starts[0])

    def run_fold(start: str, period: DataFrame) -> DataFrame:
        train_df = filter_split(with_time_split(features, start), "train")
        model = WinModel.fit(train_df, config)
        model.save(spark, outputs.path(f"{MODEL_FOLDER}_{start}"))
        return model.score(period).select(
            *POPULATION,
            lit(start).cast("date").alias("fold_start"),
            lit(train_df.count()).cast("long").alias("n_train"),
            "target",
            "pred",
        )

    periods = zip(starts, split_at_cutoffs(features, "date", starts)[1:])
    fold_scores = run_concurrently(
        spark, *(partial(run_fold, *period) for period in periods)
    )
    scored = materialize(union_all(fold_scores))
    losses = scored.groupBy("fold_start", "n_train").agg(
        count("*").alias("n_rows"), log_loss("target", "pred").alias("log_loss")
    )
    outputs.save(fold_log_loss=losses)
    return scored


def win_model_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_start: str = TEST_START,
    validation_days: int = 92,
    depths: Sequence[int] = (2, 4),
    step_sizes: Sequence[float] = (0.1, 0.3),
    config_path: str | None = None,
) -> DataFrame:
    """Grid-search tree depth, step size and tree count on a validation window before ``test_start``.

    Each (depth, step size) pair is fitted once on the races before that window, using the
    configured number of trees, and evaluated after every tree. The best configuration is refitted
    on all races before ``test_start``, so no test data leaks in. Returns one row per pair with its
    best tree count. Writes the same outputs as :func:`train_win_model` for the best model.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    config = inputs.model_config(config_path)
    features = _build_labelled_features(inputs, test_start)
    full_train_df = filter_split(features, "train")
    validation_start = date.fromisoformat(test_start) - timedelta(days=validation_days)
    train_df, validation_df = split_at_cutoffs(
        full_train_df, "date", [validation_start.isoformat()]
    )
    training_set = TrainingSet.of(train_df, config)

    def run_trial(depth: int, step_size: float) -> tuple[BoostingConfig, float | None]:
        boosting = replace(config.boosting, depth=depth, step_size=step_size)
        model = WinModel.fit(training_set, replace(config, boosting=boosting))
        losses = model.log_loss_by_trees(validation_df)
        if None in losses:
            return boosting, None
        return replace(boosting, trees=losses.index(min(losses)) + 1), min(losses)

    trials = run_concurrently(
        spark, *(partial(run_trial, *pair) for pair in product(depths, step_sizes))
    )
    best_params, _ = min(trials, key=lambda trial: trial[1] or 0.0)
    train_and_judge(features, replace(config, boosting=best_params), outputs)
    return create_local_df(
        spark,
        [
            (params.depth, params.step_size, params.trees, loss, params == best_params)
            for params, loss in trials
        ],
        schema(
            depth=INT,
            step_size=DOUBLE,
            trees=INT,
            validation_log_loss=DOUBLE,
            is_best=BOOLEAN,
        ),
    )


def train_serve_feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_start: str = TEST_START,
    config_path: str | None = None,
) -> DataFrame:
    """Compare each feature between training and race-day data to detect drift.

    Writes the same outputs as :func:`~formline.plans.race_day.prediction_features`.
    """
    features, serving_df = run_concurrently(
        spark,
        Inputs(spark, data_dir).features,
        lambda: prediction_features(spark, data_dir, out_dir),
    )
    train_df = filter_split(with_time_split(features, test_start), "train")
    train_stats, serving_stats = range_drift(
        train_df, serving_df, read_model_config(spark, config_path).features
    )
    return union_labelled({"train": train_stats, "serve": serving_stats}, "side")
