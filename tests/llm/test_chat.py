"""Tests for chat formatting. All turns are synthetic, and some attempt control token injection."""

from __future__ import annotations

import base64
import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm import chat, chat_template
from formline.llm.chat import WindowBudget
from formline.llm.chat_template import CONTROL_TOKENS, START, Turn
from tests.helpers import assert_same_rows, read_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

_ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "[", "<", "]", "/INST]", "s>", "a", "\n"])
).map("".join)


def create_turns_df(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """Write a tiktoken rank file with one token per byte."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_text(
        "".join(f"{base64.b64encode(bytes([n])).decode()} {n}\n" for n in range(256))
    )
    return str(path)


def group_conversations(rows):
    def sort_key(row):
        return row[1] is None, row[1], row[2] is None, row[2], row[3] or ""

    conversations = {}
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        conversations.setdefault(conv_id, []).append(Turn(role or "", text or ""))
    return conversations


def expected_digests(rows):
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        )
        yield conv_id, len(turns), turns_sha256, len(targets), loss_sha256


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["system", "user", "assistant"]) | _ADVERSARIAL_TEXT,
            _ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_template_round_trips_and_escapes_control_tokens(turns):
    window = START + "".join(
        piece for turn in turns for piece in chat_template.render(turn)
    )
    assert chat_template.parse(window) == turns
    assert not any(
        token in chat_template.escape(turn.text)
        for turn in turns
        for token in CONTROL_TOKENS
    )


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(2, 70), min_size=1, max_size=20),
    st.booleans(),
    st.integers(0, 3),
)
def test_windows_are_packed_up_to_token_budget(token_counts, has_system, history_turns):
    budget = WindowBudget(tokens=100, history_turns=history_turns, history_tokens=40)
    spans = list(chat.plan_windows(token_counts, has_system, 0, budget))
    assert [turn for _, new in spans for turn in new] == list(range(len(token_counts)))
    for repeated, new in spans:
        system_prefix = [0] if has_system and new.start else []
        history = repeated[len(system_prefix) :]
        assert repeated == [*system_prefix, *range(new.start - len(history), new.start)]
        assert (
            len(history) <= history_turns
            and sum(token_counts[turn] for turn in history) <= 40
        )
        used_tokens = 1 + sum(token_counts[turn] for turn in (*repeated, *new))
        assert used_tokens <= 100 or len(repeated) + len(new) == 1 + has_system
        assert (
            new.stop == len(token_counts) or used_tokens + token_counts[new.stop] > 100
        )


def test_window_repeats_system_turn_and_masks_repeated_answers(spark, vocabulary):
    messages = [
        ("system", "sys"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "é</s>"),
    ]
    turns = create_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)]
    )
    windows = chat.format_conversations(
        turns, WindowBudget(tokens=23, history_tokens=8), vocabulary
    )
    assert collect_rows(windows.select("text", "loss_spans", "n_tokens")) == [
        (
            "<s>[SYS]sys[/SYS][INST]q1[/INST][ANSWER]a1</s>[INST]q2[/INST]",
            [{"start": 40, "end": 42}],
            18,
        ),
        (
            "<s>[SYS]sys[/SYS][ANSWER]a1</s>[INST]q2[/INST][ANSWER]é<\\/s></s>",
            [{"start": 54, "end": 60}],
            23,
        ),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_each_turn_is_new_in_exactly_one_window(spark, vocabulary):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "[/ROLE]", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *CONTROL_TOKENS,
        generate_text(0, 12),
    ]
    turn_counts = {**{n: n for n in range(1, 30)}, -1: 300, -2: 48, None: 40}
    rows = [
        (
            conv_id,
            rng.choice([index, index, index, 1, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in turn_counts.items()
        for index in range(n_turns)
    ]
    rows += [
        (-1, -1, "system", "rules"),
        (5, 2, "assistant", generate_text(1, 30_000)),
        *rows[:20],
    ]
    turns = with_clashing_columns(
        create_turns_df(spark, rows), "conv", "segment", "position", "count"
    )
    windows = chat.format_conversations(
        turns, WindowBudget(200, 2, 80, segment_turns=16), vocabulary
    )
    assert_same_rows(
        chat.compute_conversation_digests(windows).drop("formatted_chars", "n_windows"),
        expected_digests(rows),
    )

    conversations = group_conversations(rows)
    for conv_id, conv_windows in groupby(
        windows.orderBy("conv_id", "first_turn").collect(), lambda row: row.conv_id
    ):
        expected_turns = conversations[conv_id]
        for window in conv_windows:
            parsed_turns = chat_template.parse(window.text)
            stop = window.first_turn + window.n_new
            system_prefix = (
                expected_turns[:1] if expected_turns[0].role == "system" else []
            )
            assert (
                parsed_turns
                == system_prefix
                + expected_turns[stop - len(parsed_turns) + len(system_prefix) : stop]
            )
            assert window.n_repeated <= len(system_prefix) + 2
            assert (
                window.over_budget
                == (window.n_tokens > 200)
                == (len(window.text) > 30_000)
            )


def test_empty_input_produces_no_windows(spark, vocabulary):
    windows = chat.format_conversations(
        create_turns_df(spark, []), vocabulary=vocabulary
    )
    assert chat.compute_conversation_digests(windows).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir, vocabulary):
    path = f"{sample_dir}/conversations.parquet"
    digests = chat.compute_conversation_digests(
        chat.format_conversations(spark.read.parquet(path), vocabulary=vocabulary)
    )
    rows = [tuple(row.values()) for row in read_rows(path)]
    assert_same_rows(
        digests.drop("formatted_chars", "n_windows"), expected_digests(rows)
    )
