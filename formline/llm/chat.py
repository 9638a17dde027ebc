"""Format conversations as training windows that fit a token budget.

Conversations that exceed one window are split at turn boundaries, using prefix sums of per-turn
token counts. Each window starts with the conversation's system turn and repeats a few preceding
turns as context. The loss mask covers assistant text only in the window where the turn first
appears, so each response contributes to the loss exactly once.

Conversations with very many turns are first split into segments that are formatted by separate
tasks. Each segment receives a copy of the system turn and the turns immediately preceding it.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit, struct

from formline.llm.batches import map_rows
from formline.llm.chat_template import (
    START,
    Turn,
    parse,
    render,
    make_token_counter,
    unescape,
)
from formline.operators.ranking import with_row_number
from formline.operators.relational import union_all
from formline.operators.skew import (
    broadcast_if_small,
    repartition_for_fan_out,
    adaptive_skew_join,
)
from formline.sources.storage import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated int, n_new int, text string, "
    "loss_spans array<struct<start: int, end: int>>, n_tokens long, over_budget boolean, "
    "is_whole boolean"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on tokens per window, repeated history per window, and turns per segment."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("A segment must have more turns than are repeated")


def plan_windows(
    token_counts: Sequence[int],
    has_system: bool,
    first_new_turn: int,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the repeated and new turn indices for each window, starting at ``first_new_turn``.

    History is trimmed to fit a window's first new turn, which is included even if over budget.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    n_system = int(has_system)
    capacity = budget.tokens - 1 - prefix_sums[n_system]
    start = first_new_turn
    while start < len(token_counts):
        body_start = max(start, n_system)
        min_stop = min(body_start + 1, len(token_counts))
        min_offset = max(
            prefix_sums[body_start] - budget.history_tokens,
            prefix_sums[min_stop] - capacity,
        )
        history_start = bisect_left(
            prefix_sums,
            min_offset,
            max(n_system, body_start - budget.history_turns),
            body_start,
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            min_stop,
        )
        yield [*range(min(n_system, start)), *range(history_start, body_start)], range(
            start, stop
        )
        start = stop


def _build_windows(
    rows: Iterator[tuple], budget: WindowBudget, count_tokens: Callable[[str], int]
) -> Iterator[tuple]:
    for (conv_id, segment), group in groupby(rows, itemgetter(0, 1)):
        _, _, is_context, roles, texts = zip(*group)
        rendered_turns = list(map(render, map(Turn, roles, texts)))
        token_counts = [count_tokens("".join(rendered)) for rendered in rendered_turns]
        n_context = sum(is_context)
        has_system = (
            n_context > budget.history_turns if segment else roles[0] == "system"
        )
        for repeated, new in plan_windows(token_counts, has_system, n_context, budget):
            parts = [
                START,
                *(part for turn in (*repeated, *new) for part in rendered_turns[turn]),
            ]
            end_offsets = list(accumulate(map(len, parts)))[3 * len(repeated) :]
            text_spans = zip(new, end_offsets[1::3], end_offsets[2::3])
            n_tokens = 1 + sum(token_counts[turn] for turn in (*repeated, *new))
            yield (
                conv_id,
                (segment or 0) * budget.segment_turns + new.start - n_context,
                len(repeated),
                len(new),
                "".join(parts),
                [
                    (start, end)
                    for turn, start, end in text_spans
                    if roles[turn] == "assistant"
                ],
                n_tokens,
                n_tokens > budget.tokens,
                segment is None and len(new) == len(roles),
            )


def _turn_order() -> list:
    return [asc_nulls_last("turn"), asc_nulls_last("role"), "text"]


def _assign_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``position`` and ``segment`` columns, and replicate context turns into each segment."""
    index = col("position") - 1
    numbered_df = with_row_number(turns_df, _turn_order(), keys=["conv"]).withColumn(
        "segment", floor(index / budget.segment_turns)
    )
    segment_offset = index % budget.segment_turns
    history_df = numbered_df.filter(
        segment_offset >= budget.segment_turns - budget.history_turns
    )
    system_turns_df = numbered_df.filter((index == 0) & (col("role") == "system")).drop(
        "segment"
    )
    later_segments_df = numbered_df.filter((index > 0) & (segment_offset == 0)).select(
        "conv", "segment"
    )
    context_df = history_df.withColumn("segment", col("segment") + 1).unionByName(
        adaptive_skew_join(later_segments_df, system_turns_df, ["conv"])
    )
    return union_all([numbered_df, context_df.withColumn("is_context", lit(True))])


def format_conversations(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has its rendered ``text`` and ``loss_spans``, given as zero-based, end-exclusive
    code point offsets. It contains ``n_repeated`` context turns followed by ``n_new`` new turns,
    which start at zero-based index ``first_turn`` in the conversation. ``is_whole`` is true if it
    is the conversation's only window. Turns are never split: if a turn does not fit alongside the
    system turn, its window is flagged ``over_budget``. ``vocabulary`` is the path to a tiktoken
    rank file, read from ``TOKENIZER_DIR`` by default.

    Turns are sorted by turn number, role and text, nulls last. A null role or text is treated as
    empty, and a null ID as a regular key. The first turn is the system turn if it has that role.
    Duplicate rows count as separate turns. Other columns are ignored.
    """
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a vocabulary, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    rank_file = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ranks = conversations_df.sparkSession.sparkContext.broadcast(rank_file.read_bytes())
    turns_df = conversations_df.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conv"),
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
        lit(False).alias("is_context"),
    )
    all_turns_df = turns_df.withColumns(
        dict.fromkeys(["position", "segment"], lit(None).cast("long"))
    )
    turn_counts_df = turns_df.groupBy("conv").count()
    long_convs_df = materialize(
        turn_counts_df.filter(col("count") > budget.segment_turns).select("conv")
    )
    if not long_convs_df.isEmpty():
        long_convs_df = broadcast_if_small(long_convs_df)
        segmented_df = _assign_segments(
            adaptive_skew_join(turns_df, long_convs_df, ["conv"], "left_semi"), budget
        )
        all_turns_df = adaptive_skew_join(
            all_turns_df, long_convs_df, ["conv"], "left_anti"
        ).unionByName(segmented_df)
    sorted_df = (
        repartition_for_fan_out(all_turns_df, ["conv.id", "segment"])
        .sortWithinPartitions("conv.id", "segment", "position", *_turn_order())
        .select("conv.id", "segment", "is_context", "role", "text")
        .fillna("", "role")
    )
    return map_rows(
        sorted_df,
        lambda rows: _build_windows(rows, budget, make_token_counter(ranks.value)),
        WINDOW_SCHEMA,
    )


def _parse_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, first_turn, n_repeated, text, loss_spans, is_whole in rows:
        turns = parse(text)[n_repeated:]
        transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        targets = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        counts = len(turns), len(targets), len(text)
        if is_whole:
            # This is the conversation's only window, so hash it here to avoid shuffling its text.
            transcript = hashlib.sha256(transcript.encode()).hexdigest()
            targets = hashlib.sha256(targets.encode()).hexdigest()
        yield conv_id, first_turn, is_whole, transcript, targets, *counts


def _aggregate_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, windows in groupby(rows, itemgetter(0)):
        turns_hash, loss_hash, totals = hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
        for _, _, is_whole, transcript, targets, *counts in windows:
            turns_hash.update(transcript.encode())
            loss_hash.update(targets.encode())
            totals = [total + n for total, n in zip(totals, [*counts, 1])]
        if not is_whole:
            transcript = turns_hash.hexdigest()
            targets = loss_hash.hexdigest()
        n_turns, loss_chars, formatted_chars, n_windows = totals
        yield conv_id, n_turns, transcript, loss_chars, targets, formatted_chars, n_windows


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse windows into one digest row per conversation, to verify nothing was lost or duplicated.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Partial digests cannot be
    merged, so all windows of a multi-window conversation are streamed through a single task.
    """
    parsed_df = map_rows(
        windows_df.select(
            "conv_id", "first_turn", "n_repeated", "text", "loss_spans", "is_whole"
        ),
        _parse_windows,
        "conv_id long, first_turn long, is_whole boolean, transcript string, targets string, "
        "n_turns long, loss_chars long, formatted_chars long",
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(sorted_df, _aggregate_windows, _DIGEST_SCHEMA)
