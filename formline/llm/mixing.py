"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet every source's token target, the mix uses those closest in
relative entropy to sampling each token once. It also preserves the token distribution of a second
attribute, such as language, which reweighting the sources alone would shift. The resulting rates
are exponential tilts,

    rate = min(max_copies, exp(source multiplier + level multiplier)),

whose multipliers minimise a convex dual and are found with Newton's method. In each iteration, the
tasks solve for their own sources' multipliers and aggregate the remaining gradient and Hessian
terms, so only the small per-level problem leaves the executors. Rates are then rounded to integer
copy counts in a way that keeps each source at its target.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from formline.llm.batches import map_rows
from formline.llm.frames import (
    WHITE_SPACE,
    prepare_text_join,
    text_or_empty,
    unused_name,
)
from formline.operators.ranking import (
    with_row_number,
    top_n_per_group,
    with_exclusive_running_total,
)
from formline.operators.skew import broadcast_if_small, adaptive_skew_join
from formline.sources.storage import materialize

logger = logging.getLogger(__name__)

MAX_COPIES = 3
# The largest levels are constrained individually; the rest share a single bucket.
_MAX_CONSTRAINED_LEVELS = 127
# Source targets are hard constraints. A level may deviate from its share by this much per unit of
# its multiplier, which keeps the problem feasible when source and level targets conflict.
_SLACK = 0.01
_TOLERANCE = 1e-7
_MAX_PASSES = 100
# Number of next-ranked documents considered for filling the token budget left after rounding.
_MAX_FILL_CANDIDATES = 64


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+"))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit(list(map(float, weights)))[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key, so that null sources also match in joins."""
    return to_json(array(col("source").cast("string"))).alias("group")


def _encode_levels(doc_sizes: DataFrame) -> tuple[Column, int]:
    """Return ``level`` encoded as a zero-based index, and the number of encoded levels."""
    totals = (
        doc_sizes.filter(col("level").isNotNull())
        .groupBy("level")
        .agg(F.sum("size").alias("n"))
    )
    top_levels = [
        row.level
        for row in totals.orderBy(desc("n"), "level").head(_MAX_CONSTRAINED_LEVELS)
    ]
    position = array_position(lit(top_levels).cast("array<string>"), col("level"))
    return zeroifnull(position).cast("int"), len(top_levels) + 1


def _with_token_targets(
    sources: DataFrame, epochs: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess from capped sources."""
    weight = col("weight")
    max_tokens = col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= max_tokens)
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_tokens)),
            F.sum(when(~is_capped, weight)),
        ).first()
        share = (
            (epochs * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if share <= tokens_per_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, max_tokens)
            )
        tokens_per_weight = share


def _solve_source_tilts(
    sources: pa.RecordBatch, multipliers: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token counts and rates by source and level, tilting each source to meet its target.

    A source's sampled token count is concave and piecewise linear in its tilt. Newton steps from
    below reach the target exactly, after at most one step per level capped at ``max_copies``.
    """
    cells = sources["cells"].flatten()
    targets = sources["target"].to_numpy()
    tokens = np.zeros((len(sources), len(multipliers)))
    row_indices = pc.list_parent_indices(sources["cells"]).to_numpy()
    tokens[row_indices, cells.field("level").to_numpy()] = cells.field(
        "size"
    ).to_numpy()
    is_capped = np.zeros(tokens.shape, bool)
    while True:
        exponents = np.where((tokens > 0) & ~is_capped, multipliers, -np.inf)
        tilts = np.exp(
            exponents - exponents.max(axis=1, keepdims=True, initial=multipliers.min())
        )
        remaining = np.maximum(
            targets - max_copies * (tokens * is_capped).sum(axis=1), 0
        )
        slopes = np.maximum((tokens * tilts).sum(axis=1), 1)
        rates = np.where(is_capped, max_copies, tilts * (remaining / slopes)[:, None])
        is_capped, was_capped = rates >= max_copies * (1 - 1e-12), is_capped
        if np.array_equal(is_capped, was_capped):
            return tokens, rates


def _compute_dual_terms(
    batches: Iterable[pa.RecordBatch], multipliers: np.ndarray, max_copies: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch sums for the dual objective, available and sampled tokens, and Hessian."""
    for sources in batches:
        tokens, rates = _solve_source_tilts(sources, multipliers, max_copies)
        sampled = tokens * rates
        objective = (
            sampled * (multipliers + 1 - np.log(np.where(sampled > 0, rates, 1)))
        ).sum()
        uncapped = np.where(rates < max_copies, sampled, 0)
        shares = uncapped / np.maximum(
            uncapped.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        hessian = np.diag(uncapped.sum(axis=0)) - uncapped.T @ shares
        terms = np.concatenate(
            [[objective], tokens.sum(axis=0), sampled.sum(axis=0), hessian.ravel()]
        )
        yield pa.record_batch({"index": np.arange(len(terms)), "term": terms})


def solve_level_multipliers(
    sources: DataFrame, n_levels: int, max_copies: int
) -> np.ndarray:
    """Minimise the dual with damped Newton steps, making one pass over ``sources`` per step."""

    def evaluate(multipliers: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Return the dual objective, the Newton step, and the largest relative gradient."""
        compute_terms = partial(
            _compute_dual_terms, multipliers=multipliers, max_copies=max_copies
        )
        partial_sums = sources.mapInArrow(compute_terms, "index long, term double")
        terms = np.zeros(1 + (2 + n_levels) * n_levels)
        for index, total in partial_sums.groupBy("index").sum("term").collect():
            terms[index] = total
        available, sampled, *hessian = terms[1:].reshape(-1, n_levels)
        targets = available * sampled.sum() / max(available.sum(), 1)
        scale = np.maximum(targets, 1)
        objective = (
            terms[0] - targets @ multipliers + _SLACK * scale @ multipliers**2 / 2
        )
        gradient = sampled - targets + _SLACK * scale * multipliers
        step = np.linalg.solve(hessian + np.diag(_SLACK * scale), -gradient)
        return objective, step, np.abs(gradient / scale).max()

    multipliers = np.zeros(n_levels)
    objective, step, error = evaluate(multipliers)
    for _ in range(_MAX_PASSES):
        if error <= _TOLERANCE:
            break
        trial = evaluate(multipliers + step)
        if trial[0] <= objective + 1e-12 * abs(objective):
            multipliers, (objective, step, error) = multipliers + step, trial
        else:
            step = step / 4
    else:
        logger.warning(
            "Level shares did not settle, and may be off by %.2g of their size", error
        )
    # Round away floating-point differences caused by nondeterministic summation order.
    return multipliers.round(6)


def _compute_sampling_rates(
    batches: Iterable[pa.RecordBatch], multipliers: np.ndarray, max_copies: int
) -> Iterator[pa.RecordBatch]:
    for sources in batches:
        tokens, rates = _solve_source_tilts(sources, multipliers, max_copies)
        rates = rates.round(12)
        spare_tokens = sources["target"].to_numpy() - (tokens * np.floor(rates)).sum(
            axis=1
        )
        source_stats = sources.select(["group", "source_size", "target", "reach"])
        yield source_stats.append_column("spare", pa.array(spare_tokens)).append_column(
            "rates", pa.array(list(rates), pa.list_(pa.float64()))
        )


def _fill_remaining_budget(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Greedily select candidates that fit, then the smallest skipped one if it reduces the error."""
    for group, remaining, candidates in rows:
        too_large = []
        for candidate in candidates:
            if candidate["size"] <= remaining:
                remaining -= candidate["size"]
                yield group, candidate["before"], True
            else:
                too_large.append((candidate["size"], candidate["before"]))
        if too_large and min(too_large)[0] < 2 * remaining:
            yield group, min(too_large)[1], True


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round every ``rate`` down, then round up as many as the ``spare`` token budget allows.

    Documents are ranked for the extra copy by Pareto sampling (Rosen, 1997), which selects each
    with a probability close to the fractional part of its rate. Leftover budget is filled from
    candidates within ``reach`` tokens of the cutoff, so the remaining documents of a source never
    need to be gathered in one task.
    """
    fraction = col("rate") - floor("rate")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    ranking_cols = {
        "turn": try_divide(uniform * (1 - fraction), (1 - uniform) * fraction),
        "claim": when(fraction > 0, col("size")).otherwise(0),
    }
    order_by = ["turn", "doc_id", "size"]
    ranked = with_exclusive_running_total(
        doc_rates.withColumns(ranking_cols), ["group"], order_by, "claim", "before"
    )
    fits_budget = col("before") + col("claim") <= col("spare")
    is_near_cutoff = col("before") <= col("spare") + col("reach")
    candidates = ranked.filter((col("claim") > 0) & ~fits_budget & is_near_cutoff)
    remaining_budgets = (
        top_n_per_group(candidates, ["group"], ["before"], _MAX_FILL_CANDIDATES)
        .groupBy("group")
        .agg(
            F.max(col("spare") - col("before")).alias("gap"),
            sort_array(collect_list(struct("before", "size"))).alias("standbys"),
        )
    )
    fills = materialize(
        map_rows(
            remaining_budgets,
            _fill_remaining_budget,
            "group string, before long, fills boolean",
        )
    )
    is_rounded_up = (col("claim") > 0) & (fits_budget | col("fills").isNotNull())
    return adaptive_skew_join(ranked, fills, ["group", "before"], "left").withColumn(
        "copies", floor("rate") + is_rounded_up.cast("long")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    hold: Column | str | None = None,
    epochs: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` has a ``weight`` per ``source``. The total budget is ``epochs`` times the corpus's
    token count, and each source's target is capped at ``max_copies`` times its own token count.
    ``size`` is a document's token count and defaults to its word count. ``hold`` is the attribute
    whose token distribution is preserved.

    Returns one row per row of ``docs``, with ``doc_id``, ``source``, ``size``, ``source_size``, the
    source's ``target``, ``rate`` and ``copies``. The plan is deterministic for a given input and
    seed.

    Null is treated as a regular source. Sources without a positive weight and documents without
    tokens get no copies. Duplicate rows are counted separately, and multiple weights for a source
    are summed. Other columns are ignored.
    """
    tokens = zeroifnull(word_count() if size is None else size).cast("long")
    level = lit(None) if hold is None else col(hold) if isinstance(hold, str) else hold
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _source_join_key(),
            level.cast("string").alias("level"),
            tokens.alias("size"),
        )
    )
    level_index, n_levels = _encode_levels(doc_sizes)
    doc_sizes = doc_sizes.withColumn("level", level_index)
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("group", "level")
        .agg(
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            count("*").alias("n"),
        )
        .groupBy("group")
        .agg(
            F.sum("size").alias("source_size"),
            (
                F.max("largest") + _MAX_FILL_CANDIDATES * F.sum("size") / F.sum("n")
            ).alias("reach"),
            collect_list(struct("level", "size")).alias("cells"),
        )
        .join(source_weights, "group", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    sources = _with_token_targets(sources, epochs, max_copies)
    multipliers = solve_level_multipliers(sources, n_levels, max_copies)
    rates = materialize(
        sources.mapInArrow(
            partial(
                _compute_sampling_rates, multipliers=multipliers, max_copies=max_copies
            ),
            "group string, source_size long, target double, reach double, spare double, "
            "rates array<double>",
        )
    )
    rates = broadcast_if_small(rates, octet_length("group") + 8 * n_levels)
    rate = when(col("size") > 0, col("rates")[col("level")]).otherwise(0.0)
    doc_rates = (
        adaptive_skew_join(doc_sizes, rates, ["group"])
        .withColumn("rate", rate)
        .drop("rates", "level")
    )
    return _round_to_copies(doc_rates, seed).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to ``plan``, numbering the copies from 1 in ``copy_no``.

    Rows with the same id, including a null id, all get the maximum copy count planned for that id.
    An existing ``copy_no`` column is overwritten.
    """
    plan_id_col = unused_name(docs, "planned_id")
    copies_col = unused_name(docs, "copies")
    copy_counts = plan.filter(col("copies") > 0).groupBy("doc_id").agg(F.max("copies"))
    copy_counts = prepare_text_join(
        materialize(copy_counts.toDF(plan_id_col, copies_col))
    )
    joined = docs.join(copy_counts, col("doc_id").eqNullSafe(col(plan_id_col)))
    copy_no = explode(sequence(lit(1), col(copies_col)))
    return joined.withColumn("copy_no", copy_no).drop(plan_id_col, copies_col)
