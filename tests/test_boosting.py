from __future__ import annotations

import json
import re
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import floor, length, lit, pmod, when, xxhash64

from formline.models import boosting, win
from formline.models.config import BoostingConfig, ModelConfig, write_model_config
from formline.models.win import TrainingSet, WinModel
from formline.operators import encoding
from formline.sources import storage
from tests.helpers import assert_same_rows, executed_plan, collect_rows

CONFIG = ModelConfig(
    ("chance", "gappy", "code"), BoostingConfig(trees=6, depth=4, bins=300)
)


@pytest.fixture(scope="module")
def rows(spark):
    chance, noise, nullable, code = (xxhash64("id", lit(n)) / 2.0**63 for n in range(4))
    return spark.range(0, 12_000, 1, 2).select(
        "id",
        chance.alias("chance"),
        when(nullable < 0.5, nullable).alias("gappy"),
        floor(3 * code).alias("code"),
        (3 * noise + 1 < chance + nullable + code).cast("int").alias("target"),
    )


@pytest.fixture(scope="module")
def binned(rows):
    return TrainingSet.of(rows, CONFIG)


@pytest.fixture(scope="module")
def model(binned):
    return WinModel.fit(binned, CONFIG)


@pytest.fixture(scope="module")
def vectors(rows, binned):
    labeled_df = win._with_bin_vector(rows, binned.edges).withColumnRenamed(
        "target", "label"
    )
    return storage.checkpointed(
        labeled_df.withColumn("features", array_to_vector("features"))
    )


@pytest.fixture(scope="module")
def mllib_model(vectors):
    return GBTClassifier(
        maxIter=6, maxDepth=4, minInstancesPerNode=20, maxBins=1000
    ).fit(vectors)


def test_training_rows_are_packed_into_blocks(binned):
    assert collect_rows(binned.packs.select(length("signs"))) == [(6_000,), (6_000,)]


def test_scores_match_mllib(rows, model, vectors, mllib_model):
    expected_df = mllib_model.transform(vectors).select(
        "id", vector_to_array("probability")[1]
    )
    assert_same_rows(model.score(rows).select("id", "pred"), expected_df)


def test_importances_and_losses_match_mllib(spark, rows, model, vectors, mllib_model):
    expected_importances = zip(
        CONFIG.features, mllib_model.featureImportances.toArray().tolist()
    )
    assert_same_rows(model.importances(spark).drop("position"), expected_importances)
    expected_losses = [loss / 2 for loss in mllib_model.evaluateEachIteration(vectors)]
    assert model.log_loss_by_trees(rows) == pytest.approx(expected_losses, rel=1e-9)
    assert model.log_loss_by_trees(rows.filter("id < 0")) == [None] * 6


def test_scores_are_identical_across_partitioning_and_batching(
    rows, binned, model, monkeypatch
):
    for name in (
        "_NODES_PER_PASS",
        "_TREES_PER_CACHE",
        "_TREES_PER_CHECKPOINT",
        "_TASKS_PER_SUM",
    ):
        monkeypatch.setattr(boosting, name, 2)
    repartitioned = replace(binned, packs=binned.packs.repartition(7))
    assert collect_rows(
        WinModel.fit(repartitioned, CONFIG).score(rows)
    ) == collect_rows(model.score(rows))


def test_loads_model_saved_in_mllib_format(spark, rows, model, mllib_model, tmp_path):
    path = str(tmp_path / "model")
    mllib_model.save(path)
    write_model_config(spark, CONFIG, f"{path}/config.yaml")
    storage.write_text(spark, f"{path}/bin_edges.json", json.dumps(model.edges))
    storage.write_text(spark, f"{path}/{storage.SUCCESS_MARKER}", "")
    loaded_model = WinModel.load(spark, path)
    assert_same_rows(loaded_model.score(rows), model.score(rows))
    assert_same_rows(loaded_model.importances(spark), model.importances(spark))


def test_partially_overwritten_model_is_not_reported_as_saved(
    spark, model, tmp_path, monkeypatch
):
    for saved_model in (replace(model, trees=model.trees[:1]), model):
        saved_model.save(spark, str(tmp_path))
        assert WinModel.load(spark, str(tmp_path)) == saved_model
    monkeypatch.delattr(win, "write_model_config")
    with pytest.raises(NameError):
        model.save(spark, str(tmp_path))
    assert not WinModel.is_saved(spark, str(tmp_path))


def fake_single_partition_rdd(blocks, task_outputs):
    """Return a fake single-partition RDD that records its task's results in ``task_outputs``."""

    def map_partitions(partition_fn):
        task_outputs.extend(partition_fn(blocks))
        return SimpleNamespace(treeReduce=lambda *_: sum(task_outputs))

    return SimpleNamespace(mapPartitions=map_partitions, getNumPartitions=lambda: 1)


def test_low_cardinality_features_share_a_histogram():
    bin_counts = [4, 256, 2, 32, 3, 5]
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, n_bins, 5_000) for n_bins in bin_counts], np.uint8)
    signs = rng.choice([-1, 1], 5_000)
    task_outputs = []
    rdd = fake_single_partition_rdd([(bins, signs, np.zeros(5_000))], task_outputs)
    tree = [boosting.Node(0.0, 1, 99, 1), boosting.Node(0.0), boosting.Node(0.0)]
    histograms = boosting._histograms(rdd, None, bin_counts, 1, tree, [2, 1])
    assert task_outputs[0].shape == (2, 2, 3, 256)
    for (counts, sums), mask in zip(
        histograms, (bins[1] > 99, bins[1] <= 99), strict=True
    ):
        node_bins = bins[:, mask]
        assert np.array_equal(
            counts, [np.bincount(column, minlength=256) for column in node_bins]
        )
        assert np.array_equal(
            sums, [np.bincount(column, signs[mask], 256) for column in node_bins]
        )


@pytest.mark.parametrize("n_splits", [31, 200])
def test_tree_traversal_uses_at_most_three_ufunc_calls_per_split(n_splits):
    ufunc_calls = []

    class UfuncCountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *operands, out=()):
            ufunc_calls.append(ufunc)
            return ufunc(*map(np.asarray, (*operands, *out))).view(UfuncCountingArray)

    def find_leaf(row, at=0):
        node = tree[at]
        if node.feature is None:
            return at
        return find_leaf(row, node.left + (row[node.feature] > node.last_left))

    splits = [
        boosting.Node(0.0, n % 11, 100 + n % 50, 2 * n + 1) for n in range(n_splits)
    ]
    tree = splits + [boosting.Node(0.0)] * (n_splits + 1)
    bins = np.random.default_rng(0).integers(0, 256, (11, 2_000), np.uint8)
    assert boosting._predict_leaf_indices(
        tree, bins.view(UfuncCountingArray)
    ).tolist() == list(map(find_leaf, bins.T.tolist()))
    assert len(ufunc_calls) <= 3 * n_splits


def test_quantile_edges_avoids_hashing_column_names(spark, monkeypatch):
    materialized_dtypes = []

    def materialize_spy(counts_df):
        materialized_dtypes.extend(dtype for _, dtype in counts_df.dtypes)
        return storage.materialize(counts_df)

    monkeypatch.setattr(encoding, "materialize", materialize_spy)
    records = [(float(n), None, float(n // 6)) for n in range(8)]
    df = spark.createDataFrame(records, "spread double, empty double, lumpy double")
    edges = encoding.quantile_edges(df, 4)
    assert list(edges.items()) == [
        ("spread", [0, 2, 4, 6]),
        ("empty", []),
        ("lumpy", [0, 1]),
    ]
    assert materialized_dtypes and "string" not in materialized_dtypes


def find_python_plan_nodes(df):
    """Return the physical plan nodes that each need their own Python worker per task."""
    return re.findall("ArrowEvalPython|MapInArrow", executed_plan(df))


def test_learning_curve_sends_rows_to_python_once(rows, model, monkeypatch):
    curve_dfs = []
    monkeypatch.setattr(
        win, "collect_at_most", lambda df, _: curve_dfs.append(df) or []
    )
    model.log_loss_by_trees(rows)
    assert find_python_plan_nodes(curve_dfs[0]) == ["MapInArrow"]


def test_packing_and_scoring_use_one_python_worker_per_task(rows, model, monkeypatch):
    monkeypatch.setattr(storage, "checkpointed", lambda df: df)
    assert find_python_plan_nodes(TrainingSet.of(rows, CONFIG).packs) == ["MapInArrow"]
    assert find_python_plan_nodes(model.score(rows)) == ["ArrowEvalPython"]


def nested(tree, at=0):
    """Return a tree's values and splits as a nested structure, independent of node numbering."""
    node = tree[at]
    children = [] if node.feature is None else [node.left, node.left + 1]
    return node._replace(left=0), [nested(tree, child) for child in children]


@pytest.mark.parametrize("depth", [2, 4])
def test_split_reuse_reduces_passes_without_changing_trees(spark, depth, monkeypatch):
    odds, noise, draw = (pmod(xxhash64("id", lit(n)), 16) for n in range(3))
    df = spark.range(0, 8_000, 1, 1).select(
        odds.alias("odds"),
        noise.alias("noise"),
        (draw > odds).cast("int").alias("target"),
    )
    config = ModelConfig(("noise", "odds"), BoostingConfig(trees=8, depth=depth))
    binned = TrainingSet.of(df, config)
    passes = []
    histogram_fn = boosting._histograms
    monkeypatch.setattr(
        boosting, "_histograms", lambda *args: passes.append(1) or histogram_fn(*args)
    )
    trees = WinModel.fit(binned, config).trees
    assert len(passes) < 8 * depth

    passes.clear()
    monkeypatch.setattr(boosting, "_REUSED_CUTS", 0)
    assert list(map(nested, WinModel.fit(binned, config).trees)) == list(
        map(nested, trees)
    )
    assert len(passes) == 8 * depth
