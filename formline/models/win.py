"""The win model: gradient-boosted trees that predict each runner's win probability."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from formline.functions.text import finite_or_null
from formline.models import boosting
from formline.models.config import ModelConfig, read_model_config, write_model_config
from formline.operators.encoding import quantile_edges
from formline.operators.metrics import constant_log_loss, log_loss
from formline.operators.ranking import with_group_row_number
from formline.operators.relational import (
    collect_at_most,
    require_columns,
    create_local_df,
)
from formline.racing.form import is_win
from formline.schemas import (
    DOUBLE,
    ENTRY_KEY,
    INT,
    LONG,
    RUNNER_KEY,
    TEXT,
    schema,
    get_column_types,
)
from formline.sources import storage

SPLITS = ("train", "test")
HELD_OUT_SCHEMA = schema(
    **get_column_types(*RUNNER_KEY),
    target=INT,
    **get_column_types("rank", "tansho_odds", "popularity", "umaban"),
    pred=DOUBLE,
)
RANKING_SCHEMA = schema(
    **get_column_types(*ENTRY_KEY, "umaban", "tansho_odds", "popularity"),
    pred=DOUBLE,
    position=INT,
)

_TREES_FILE = "trees.json"
# Temporary name of the success marker while the model's files are being written.
_UNFINISHED = "_UNFINISHED"
_ROWS_PER_TASK = (10_000, 1_000_000)
# Each task returns full histograms for every tree level, regardless of its row count. Beyond this
# many tasks, fill partitions to their maximum size first, then add tasks in multiples of this.
_SMALL_TASKS = 12


def with_time_split(rows: DataFrame, test_start: str) -> DataFrame:
    """Add ``target`` and ``split``: train before ``test_start``, test on or after that date."""
    is_training = col("date") < lit(test_start).cast("date")
    return rows.withColumns(
        {"target": is_win(), "split": when(is_training, "train").otherwise("test")}
    )


def filter_split(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(col("split") == split)


def _finite_feature_columns(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    require_columns(rows, features, "The win model's input")
    return [finite_or_null(col(name).cast("double")).alias(name) for name in features]


def _indexed_feature_columns(
    rows: DataFrame, edges: Mapping[str, Sequence[float]]
) -> list[Column]:
    require_columns(rows, edges, "The win model's input")
    return [
        col(name).cast("double").alias(f"input_{idx}") for idx, name in enumerate(edges)
    ]


def _with_bin_vector(
    rows: DataFrame,
    edges: Mapping[str, Sequence[float]],
    output_column: str = "features",
) -> DataFrame:
    """Add an array column containing the bin index of each feature.

    Missing values have their own lowest bin, so a single split can isolate them.
    """
    return rows.withColumn(
        output_column, boosting.bin_vector(_indexed_feature_columns(rows, edges), edges)
    )


def _max_bin_count(edges: Mapping[str, Sequence[float]]) -> int:
    return max(boosting.bin_counts(edges))


def _select_labelled_examples(
    rows: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    return rows.select(
        *_indexed_feature_columns(rows, edges),
        col("target").cast("double").alias("label"),
    )


def _choose_training_task_count(n_rows: int, n_cores: int = _SMALL_TASKS) -> int:
    max_tasks, min_tasks = (
        math.ceil(n_rows / rows_per_task) for rows_per_task in _ROWS_PER_TASK
    )
    parallelism = min(_SMALL_TASKS, n_cores)
    return max(1, min(max_tasks, parallelism * math.ceil(min_tasks / parallelism)))


def _load_mllib_trees(spark: SparkSession, path: str) -> list[boosting.Tree]:
    """Load the trees of a win model saved in MLlib format."""
    nodes_by_id = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{path}/data").collect()
    }
    trees = []
    for tree_idx, _, weight in sorted(
        spark.read.parquet(f"{path}/treesMetadata").collect()
    ):
        tree, queue = [], [nodes_by_id[tree_idx, 0]]
        while len(tree) < len(queue):
            node, split = queue[len(tree)], ()
            if node.leftChild >= 0:
                last_left = math.floor(node.split.leftCategoriesOrThreshold[0])
                split = (
                    node.split.featureIndex,
                    last_left,
                    len(queue),
                    node.gain * node.rawCount,
                )
                queue += [
                    nodes_by_id[tree_idx, node.leftChild],
                    nodes_by_id[tree_idx, node.rightChild],
                ]
            tree.append(boosting.Node(weight * node.prediction, *split))
        trees.append(tree)
    return trees


@dataclass(frozen=True)
class TrainingSet:
    """Pre-binned training data, reusable across fits with the same features and bin count."""

    edges: dict[str, list[float]]
    n_bins: int
    n_rows: int
    packs: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, config: ModelConfig) -> TrainingSet:
        n_bins = config.boosting.bins
        edges = quantile_edges(
            rows.select(_finite_feature_columns(rows, config.features)), n_bins
        )
        n_rows = rows.count()
        n_tasks = _choose_training_task_count(
            n_rows, rows.sparkSession.sparkContext.defaultParallelism
        )
        packs = boosting.pack_examples(
            _select_labelled_examples(rows, edges), edges
        ).repartition(n_tasks)
        # Checkpoint so that boosting's hundreds of small jobs do not each carry the full plan.
        return cls(edges, n_bins, n_rows, storage.checkpointed(packs))


@dataclass(frozen=True)
class WinModel:
    """A fitted tree ensemble with its bin ``edges`` and training configuration."""

    config: ModelConfig
    edges: dict[str, list[float]]
    trees: list[boosting.Tree]

    @classmethod
    def fit(cls, rows: DataFrame | TrainingSet, config: ModelConfig) -> WinModel:
        """Fit on runners that have the configured features and a 0/1 ``target``.

        Training is deterministic regardless of row order and cluster size.
        """
        training_set = (
            rows if isinstance(rows, TrainingSet) else TrainingSet.of(rows, config)
        )
        if (list(training_set.edges), training_set.n_bins) != (
            list(config.features),
            config.boosting.bins,
        ):
            raise ValueError(
                "The training set was made for other features or bins than these"
            )
        widths = boosting.bin_counts(training_set.edges)
        trees = boosting.fit(
            training_set.packs, training_set.n_rows, widths, config.boosting
        )
        return cls(config, training_set.edges, trees)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return storage.is_complete(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, used_with: ModelConfig | None = None
    ) -> WinModel:
        """Load a saved model and check that it is compatible with ``used_with``, if given."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"{path} holds no completely saved win model")
        config = read_model_config(spark, f"{path}/config.yaml")
        if used_with is not None:
            config.require_same_inputs(used_with)
        edges = json.loads(storage.read_text(spark, f"{path}/bin_edges.json"))
        if not storage.exists(spark, f"{path}/{_TREES_FILE}"):
            return cls(config, edges, _load_mllib_trees(spark, path))
        trees = json.loads(storage.read_text(spark, f"{path}/{_TREES_FILE}"))
        return cls(
            config, edges, [[boosting.Node(*node) for node in tree] for tree in trees]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, configuration and bin edges to ``path``, then set the success marker."""
        if self.is_saved(spark, path):
            storage.rename(
                spark, f"{path}/{storage.SUCCESS_MARKER}", f"{path}/{_UNFINISHED}"
            )
        storage.write_text(spark, f"{path}/{_UNFINISHED}", "")
        storage.write_text(spark, f"{path}/{_TREES_FILE}", json.dumps(self.trees))
        write_model_config(spark, self.config, f"{path}/config.yaml")
        storage.write_text(spark, f"{path}/bin_edges.json", json.dumps(self.edges))
        storage.rename(
            spark, f"{path}/{_UNFINISHED}", f"{path}/{storage.SUCCESS_MARKER}"
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``pred``, the win probability. It is not normalised within a race."""
        pred = boosting.probability(
            self.trees, col("_bins"), _max_bin_count(self.edges)
        )
        binned_df = _with_bin_vector(rows, self.edges, "_bins")
        return binned_df.select("*", pred.alias("pred")).drop("_bins")

    def log_loss_by_trees(self, rows: DataFrame) -> list[float | None]:
        """Return the log loss after each boosting iteration; all ``None`` if ``rows`` is empty."""
        loss_curve = boosting.log_loss_by_trees(
            self.trees, _select_labelled_examples(rows, self.edges), self.edges
        )
        losses = dict(collect_at_most(loss_curve, len(self.trees)))
        return [losses.get(n_trees) for n_trees in range(1, len(self.trees) + 1)]

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's fraction of the total split gain, ranked in descending order."""
        gains = [
            math.fsum(
                node.gain
                for tree in self.trees
                for node in tree
                if node.feature == feature
            )
            for feature in range(len(self.config.features))
        ]
        feature_importances = zip(
            self.config.features, (gain / (sum(gains) or 1) for gain in gains)
        )
        ranked = sorted(feature_importances, key=lambda item: (-item[1], item[0]))
        rows = [(*item, position) for position, item in enumerate(ranked, start=1)]
        return create_local_df(
            spark, rows, schema(feature=TEXT, importance=DOUBLE, position=INT)
        )


def loss_report(scored_df: DataFrame) -> DataFrame:
    """Compare each split's log loss with a baseline that always predicts the training win rate."""
    metrics_df = scored_df.groupBy("split").agg(
        count("*"), F.sum("target"), log_loss("target", "pred")
    )
    split_metrics = dict.fromkeys(SPLITS, (0, 0, None))
    split_metrics |= {
        row.split: row[1:] for row in collect_at_most(metrics_df, len(SPLITS))
    }
    n_train_rows, n_train_winners, _ = split_metrics["train"]

    def compute_losses(
        n_rows: int, n_winners: int, loss: float
    ) -> tuple[float | None, float | None]:
        if not (n_rows and n_train_rows):
            return None, None
        return (
            constant_log_loss(n_winners / n_rows, n_train_winners / n_train_rows),
            loss,
        )

    return create_local_df(
        scored_df.sparkSession,
        [
            (split, *metrics[:2], *compute_losses(*metrics))
            for split, metrics in split_metrics.items()
        ],
        schema(
            split=TEXT,
            n_rows=LONG,
            n_winners=LONG,
            base_log_loss=DOUBLE,
            log_loss=DOUBLE,
        ),
    )


def with_predicted_positions(scored_df: DataFrame) -> DataFrame:
    """Add ``position``, ranking the runners in each race by descending ``pred``."""
    ranked_df = with_group_row_number(
        scored_df, ["date", "race_id"], [desc("pred"), "horse_id"]
    )
    return ranked_df.withColumn("position", col("position").cast("int"))


def ranking(
    model: WinModel, features: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Score race-day rows and rank them within each race."""
    output_columns = [name for name in RANKING_SCHEMA.names if name != "position"]
    return with_predicted_positions(
        model.score(features).select(*keep, *output_columns)
    )
