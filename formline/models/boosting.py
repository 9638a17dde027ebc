"""Gradient-boosted trees on binned features, using at most one Spark aggregation per tree level.

The algorithm matches MLlib's ``GBTClassifier``: the first tree is fitted to labels of -1 and 1,
later trees are fitted to the log loss gradient, and splits maximise variance reduction. MLlib
processes every row as an object at every level. Here tasks build histograms from whole columns of
bins, and only for the smaller child of each split; the sibling's is derived by subtracting that
histogram from the parent's.

Successive trees tend to share their top splits. Each tree's first pass has to scan all rows anyway,
so it precomputes histograms at earlier trees' thresholds, and a repeated split needs no extra pass.

Residuals are summed as fixed-point integers, so trees do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, try_divide

from formline.models.config import BoostingConfig

# Rows are stored in small packs and aggregated in blocks of at most 2^17 rows.
_PACK_ROWS, _PACKS_PER_BLOCK = 10_000, 13
# A residual is at most 4, so with this many fractional bits a block's sum is exact in a double.
_FRACTIONAL_BITS = 34
# Maximum nodes aggregated per pass, which bounds task result size regardless of tree depth.
_NODES_PER_PASS = 64
# Maximum thresholds reused in a tree's first pass. Each adds a histogram to every task result.
_REUSED_CUTS = 12
# Intervals, in trees, for re-caching blocks with updated margins and for checkpointing them to
# truncate their lineage.
_TREES_PER_CACHE, _TREES_PER_CHECKPOINT = 4, 52
# Above this many tasks, results are combined with a two-level tree reduction.
_TASKS_PER_SUM = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A tree node. A leaf adds ``value`` to a row's margin, which is half its log odds.

    A split routes bins of ``feature`` up to and including ``last_left`` to the node at index
    ``left``, and the rest to ``left + 1``. Its ``gain`` is the reduction in the sum of squares.
    """

    value: float
    feature: int | None = None
    last_left: int = 0
    left: int = 0
    gain: float = 0.0


# The root comes first, and every other node after its parent.
Tree = list[Node]
# The lower bound of each bin, keyed by feature.
BinEdges = Mapping[str, Sequence[float]]
# A feature-major bin matrix, the labels as -1 and 1, and the current margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Computes the histograms of the given leaves of a tree in one pass over the data.
HistogramFn = Callable[[Tree, list[int]], np.ndarray]


def _predict_leaf_indices(tree: Tree, bins: np.ndarray, start: int = 0) -> np.ndarray:
    """Return the index of the leaf that each row reaches from the node at index ``start``."""
    node = tree[start]
    dtype = np.min_scalar_type(len(tree))
    if node.feature is None:
        return np.full(bins.shape[1], start, dtype)
    goes_right = (bins[node.feature] > node.last_left).view(np.uint8)
    if tree[node.left].feature is None and tree[node.left + 1].feature is None:
        return goes_right.astype(dtype, copy=False) + node.left
    left = _predict_leaf_indices(tree, bins, node.left)
    right = _predict_leaf_indices(tree, bins, node.left + 1)
    # The unsigned subtraction may wrap around, but the addition wraps back to the correct index.
    return left + goes_right * (right - left)


def _accumulate_margins(
    trees: Sequence[Tree], bins: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    for tree in trees:
        margins = margins + np.array([node.value for node in tree]).take(
            _predict_leaf_indices(tree, bins)
        )
    return margins


def _to_feature_major(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert bin vectors to a feature-major matrix of the smallest dtype for ``width`` bins."""
    flat_bins = vectors.flatten().to_numpy().astype(np.min_scalar_type(width - 1))
    return np.ascontiguousarray(flat_bins.reshape(len(vectors), -1).T)


def bin_counts(edges: BinEdges) -> list[int]:
    """Return the number of bins for each feature, including the missing-value bin."""
    return [max(1, len(lower_bounds)) + 1 for lower_bounds in edges.values()]


def _bin_columns(columns: Sequence[pa.Array], edges: BinEdges) -> np.ndarray:
    """Bin double columns into a feature-major matrix of the smallest dtype that fits."""
    bins = np.empty(
        (len(edges), len(columns[0])), np.min_scalar_type(max(bin_counts(edges)) - 1)
    )
    for feature_bins, column, lower_bounds in zip(
        bins, columns, edges.values(), strict=True
    ):
        values = column.to_numpy(zero_copy_only=False)
        feature_bins[:] = np.where(
            np.isfinite(values),
            np.searchsorted(lower_bounds[1:], values, "right") + 1,
            0,
        )
    return bins


def bin_vector(values: Sequence[Column], edges: BinEdges) -> Column:
    """Map double columns to an array of 1-based bin indices. Null and non-finite values get 0."""

    def find_bins(*columns: pa.Array) -> pa.Array:
        bins = _bin_columns(columns, edges)
        offsets = np.arange(0, bins.size + 1, len(columns), np.int32)
        return pa.ListArray.from_arrays(offsets, bins.T.ravel().astype(np.int32))

    return arrow_udf(find_bins, "array<int>")(*values)


def probability(trees: Sequence[Tree], features: Column, width: int) -> Column:
    """Predict the probability of label 1 from a bin vector."""

    def predict(vectors: pa.Array) -> pa.Array:
        margins = _accumulate_margins(
            trees, _to_feature_major(vectors, width), np.zeros(len(vectors))
        )
        return pa.array(1 / (1 + np.exp(-2 * margins)))

    return arrow_udf(predict, "double")(features)


def log_loss_by_trees(
    trees: Sequence[Tree], examples: DataFrame, edges: BinEdges
) -> DataFrame:
    """Compute the ``log_loss`` of the first ``n_trees`` trees, for every ensemble size.

    ``examples`` must contain double feature columns followed by a ``label`` column.
    """

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss_sums, n_rows = np.zeros(len(trees)), 0
        for batch in filter(len, batches):
            bins = _bin_columns(batch.columns[:-1], edges)
            signs = 2 * batch["label"].to_numpy() - 1
            margins = np.zeros(len(batch))
            n_rows = n_rows + len(batch)
            for tree_idx, tree in enumerate(trees):
                margins = _accumulate_margins([tree], bins, margins)
                neg_logits = -2 * signs * margins
                loss_sums[tree_idx] += (
                    np.maximum(neg_logits, 0) + np.log1p(np.exp(-np.abs(neg_logits)))
                ).sum()
        columns = [np.arange(1, len(trees) + 1), loss_sums, np.full(len(trees), n_rows)]
        yield pa.record_batch(columns, names=["n_trees", "loss", "n_rows"])

    partition_losses = examples.mapInArrow(
        sum_partition_losses, "n_trees long, loss double, n_rows long"
    )
    mean_loss = try_divide(F.sum("loss"), F.sum("n_rows"))
    return partition_losses.groupBy("n_trees").agg(mean_loss.alias("log_loss"))


def pack_examples(examples: DataFrame, edges: BinEdges) -> DataFrame:
    """Bin examples and serialise them into packs, each a feature-major batch of rows.

    ``examples`` must contain double feature columns followed by a 0/1 ``label`` column.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PACK_ROWS):
                chunk = batch.slice(start, _PACK_ROWS)
                labels = chunk["label"].to_numpy(zero_copy_only=False)
                if not np.isin(labels, (0, 1)).all():
                    raise ValueError("Every label has to be 0 or 1")
                arrays = _bin_columns(chunk.columns[:-1], edges), (
                    2 * labels - 1
                ).astype(np.int8)
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], names=["bins", "signs"]
                )

    return examples.mapInArrow(pack_batches, "bins binary, signs binary")


def _unpack_blocks(width: int, packs: Iterable[Row]) -> Iterator[Block]:
    packs = iter(packs)
    dtype = np.min_scalar_type(width - 1)
    while block_packs := list(islice(packs, _PACKS_PER_BLOCK)):
        bins = [
            np.frombuffer(pack.bins, dtype).reshape(-1, len(pack.signs))
            for pack in block_packs
        ]
        signs = np.concatenate(
            [np.frombuffer(pack.signs, np.int8) for pack in block_packs]
        )
        yield np.hstack(bins), signs, np.zeros(len(signs))


def _update_block_margins(trees: Sequence[Tree], block: Block) -> Block:
    bins, signs, margins = block
    return bins, signs, _accumulate_margins(trees, bins, margins)


def _bundle_features(widths: Sequence[int]) -> list[list[int]]:
    """Group features into bundles whose joint bin count does not exceed ``max(widths)``."""
    bundles: list[list[int]] = []
    for feature in sorted(range(len(widths)), key=lambda feature: -widths[feature]):
        max_bundle_width = max(widths) // widths[feature]
        for bundle in bundles:
            if math.prod(widths[member] for member in bundle) <= max_bundle_width:
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _unbundle_histogram(
    totals: np.ndarray, bundles: list[list[int]], widths: Sequence[int]
) -> np.ndarray:
    """Marginalise each bundle's joint histogram into per-feature histograms."""
    marginals = np.zeros((*totals.shape[:2], len(widths), max(widths)), totals.dtype)
    for bundle_idx, bundle in enumerate(bundles):
        shape = [widths[feature] for feature in bundle]
        joint = totals[:, :, bundle_idx, : math.prod(shape)].reshape(
            *totals.shape[:2], *shape
        )
        for feature_axis, feature in enumerate(bundle, start=2):
            other_axes = tuple(
                axis for axis in range(2, joint.ndim) if axis != feature_axis
            )
            marginals[:, :, feature, : widths[feature]] = joint.sum(other_axes)
    return marginals


def _histograms(
    blocks: RDD,
    newer: Sequence[Tree] | None,
    widths: Sequence[int],
    unit: int,
    tree: Tree,
    nodes: list[int],
) -> np.ndarray:
    """Compute row counts and residual sums per node, feature and bin.

    ``unit`` is the fixed-point scale of the residuals. ``newer`` holds the trees not yet applied to
    the blocks' margins; if it is ``None``, the labels are used as residuals. Low-cardinality
    features are bundled and aggregated in a single step over their joint bins.
    """
    bundles = _bundle_features(widths)
    width = max(widths)
    needs_row_filter = len(nodes) < sum(node.feature is None for node in tree)

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[np.ndarray]:
        node_offsets = np.full(len(tree), -1, np.min_scalar_type(-len(nodes) * width))
        node_offsets[nodes] = np.arange(len(nodes)) * width
        totals = 0
        for bins, signs, margins in partition:
            offsets = node_offsets.take(_predict_leaf_indices(tree, bins))
            if needs_row_filter:
                row_indices = np.flatnonzero(offsets >= 0)
                bins = bins.take(row_indices, 1)
                offsets = offsets[row_indices]
                signs = signs[row_indices]
                margins = margins[row_indices]
            residuals = signs.astype(float)
            if newer is not None:
                residuals *= 4 / (
                    1
                    + np.exp(2 * residuals * _accumulate_margins(newer, bins, margins))
                )
            # Encode each row's count and residual as a complex number to sum both in one step.
            increments = 1 + 1j * np.rint(residuals * unit)
            sums = np.zeros((len(bundles), len(nodes) * width), complex)
            for bundle_sums, (first_feature, *other_features) in zip(sums, bundles):
                joint_bins = bins[first_feature]
                for feature in other_features:
                    joint_bins = joint_bins * widths[feature] + bins[feature]
                np.add.at(
                    bundle_sums, (offsets + joint_bins).astype(np.intp), increments
                )
            node_sums = sums.reshape(len(bundles), len(nodes), width).swapaxes(0, 1)
            totals += np.stack([node_sums.real, node_sums.imag], 1).astype(np.int64)
        yield totals

    depth = 1 if blocks.getNumPartitions() <= _TASKS_PER_SUM else 2
    return _unbundle_histogram(
        blocks.mapPartitions(aggregate_partition).treeReduce(add, depth),
        bundles,
        widths,
    )


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[float, int, int]:
    """Return the best split's gain, feature and last left bin. Ties go to the first candidate."""
    n_left, sum_left = left = histogram.cumsum(-1)
    n_right, sum_right = left[..., -1:] - left
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    gains = mean_diff**2 * (n_left.astype(float) * n_right) / n_left[0, -1]
    gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
    feature, last_left = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains.max()), int(feature), int(last_left)


def _get_recent_splits(trees: Sequence[Tree]) -> tuple[int | None, list[int]]:
    """Return the last tree's root feature and its recent thresholds, collected breadth-first."""
    root_feature = trees[-1][0].feature if trees else None
    if root_feature is None:
        return None, []
    thresholds = set()
    for tree in reversed(trees):
        queue = [tree[0]]
        while queue and len(thresholds) < _REUSED_CUTS:
            node = queue.pop(0)
            children = tree[node.left : node.left + 2]
            if node.feature == root_feature and any(
                child.feature is not None for child in children
            ):
                thresholds.add(node.last_left)
                queue += children
    return root_feature, sorted(thresholds)


def _compute_initial_histograms(
    histogram_fn: HistogramFn, feature: int | None, thresholds: Sequence[int]
) -> tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]:
    """Return the root histogram and cumulative histograms keyed by ``(feature, threshold)``."""
    bucket_tree = []
    for threshold in thresholds:
        bucket_tree += [Node(0.0, feature, threshold, len(bucket_tree) + 1), Node(0.0)]
    bucket_tree.append(Node(0.0))
    leaf_indices = [
        node_idx for node_idx, node in enumerate(bucket_tree) if node.feature is None
    ]
    *cumulative_hists, root_hist = histogram_fn(bucket_tree, leaf_indices).cumsum(0)
    return root_hist, {
        (feature, threshold): histogram
        for threshold, histogram in zip(thresholds, cumulative_hists)
    }


def _grow_tree(
    histogram_fn: HistogramFn,
    boosting: BoostingConfig,
    weight: float,
    unit: int,
    prior_trees: Sequence[Tree],
) -> Tree:
    """Grow the next tree.

    ``prior_trees`` only determine which histograms are precomputed, never which splits are chosen.
    If a pending node covers a bin range of the previous tree's root feature, its ``prefix_hist`` is
    the histogram of the rows below that range. Otherwise it is ``None``.
    """

    def make_leaf(totals: np.ndarray) -> Node:
        return Node(weight * float(totals[1] / totals[0]) / unit)

    def make_child_entries(
        parent: tuple, child_idx: int, child_hist: np.ndarray
    ) -> list[tuple]:
        node_idx, level, histogram, prefix_hist = parent
        split = tree[node_idx]
        left_hist = child_hist if child_idx == split.left else histogram - child_hist
        is_range = prefix_hist is not None and split.feature == prior_root_feature
        return [
            (split.left, level + 1, left_hist, prefix_hist if is_range else None),
            (
                split.left + 1,
                level + 1,
                histogram - left_hist,
                prefix_hist + left_hist if is_range else None,
            ),
        ]

    prior_root_feature, thresholds = _get_recent_splits(prior_trees)
    root_hist, cumulative_hists = _compute_initial_histograms(
        histogram_fn, prior_root_feature, thresholds
    )
    tree, parent_by_child = [make_leaf(root_hist[:, 0].sum(-1))], {}
    pending = [(0, 0, root_hist, np.zeros_like(root_hist))] if boosting.depth else []
    while pending or parent_by_child:
        if not pending or len(parent_by_child) == _NODES_PER_PASS:
            for smaller_child, histogram in zip(
                parent_by_child, histogram_fn(tree, list(parent_by_child))
            ):
                pending += make_child_entries(
                    parent_by_child[smaller_child], smaller_child, histogram
                )
            parent_by_child = {}
        node_idx, level, histogram, prefix_hist = parent = pending.pop()
        gain, feature, last_left = _find_best_split(histogram, boosting.min_leaf_rows)
        if gain <= 0:
            continue
        child_totals = [
            part.sum(-1)
            for part in np.split(histogram[:, feature], [last_left + 1], -1)
        ]
        left = len(tree)
        is_right_smaller = int(child_totals[1][0] < child_totals[0][0])
        tree[node_idx] = Node(
            tree[node_idx].value, feature, last_left, left, gain / unit**2
        )
        tree += map(make_leaf, child_totals)
        if level + 1 >= boosting.depth:
            continue
        if prefix_hist is not None and (feature, last_left) in cumulative_hists:
            pending += make_child_entries(
                parent, left, cumulative_hists[feature, last_left] - prefix_hist
            )
        else:
            parent_by_child[left + is_right_smaller] = parent
    return tree


def fit(
    packs: DataFrame, n_rows: int, widths: Sequence[int], boosting: BoostingConfig
) -> list[Tree]:
    """Fit boosted trees on ``n_rows`` examples packed by :func:`pack_examples`.

    ``widths`` gives each feature's bin count. The session must have a checkpoint directory set.
    """
    sizes = boosting.trees, boosting.depth + 1, boosting.min_leaf_rows
    if min(sizes) < 1 or not 0 < boosting.step_size <= 1:
        raise ValueError(f"No trees can be grown with {boosting}")
    if n_rows == 0:
        return [[Node(0.0)] for _ in range(boosting.trees)]
    # Cap the fixed-point scale so that the sum over all rows fits in 64 bits.
    unit = 2 ** min(_FRACTIONAL_BITS, 60 - math.ceil(math.log2(n_rows)))
    storage_level = StorageLevel.MEMORY_AND_DISK_DESER
    cached_rdds = [
        packs.rdd.mapPartitions(partial(_unpack_blocks, max(widths))).persist(
            storage_level
        )
    ]
    trees, unapplied_trees = [], []
    try:
        while len(trees) < boosting.trees:
            if len(unapplied_trees) == _TREES_PER_CACHE:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_block_margins, unapplied_trees))
                    .persist(storage_level)
                )
                unapplied_trees = []
                if len(trees) % _TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            histogram_fn = partial(
                _histograms,
                cached_rdds[-1],
                unapplied_trees if trees else None,
                widths,
                unit,
            )
            weight = boosting.step_size if trees else 1.0
            trees.append(_grow_tree(histogram_fn, boosting, weight, unit, trees))
            unapplied_trees = [*unapplied_trees, trees[-1]]
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees
