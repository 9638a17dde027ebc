"""Chat template rendering, parsing and token counting.

A window is rendered as ``<s>[SYS]rules[/SYS][INST]question[/INST][ANSWER]answer</s>``. Other roles
use ``[ROLE]name[/ROLE]text[/TURN]``. Control tokens in message text are escaped by inserting a
backslash after their first character, even if backslashes are already there. As a result, message
text cannot open or close a turn, escaping is reversible, and all other text is left unchanged.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from typing import NamedTuple

import tiktoken

START = "<s>"
# Opening and closing markers for each known role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_TOKENS = (START, *sum(MARKERS.values(), ()), ROLE_OPEN, ROLE_CLOSE, TURN_CLOSE)
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTROL_SUFFIXES = "|".join(re.escape(token[1:]) for token in CONTROL_TOKENS)
_TO_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL_SUFFIXES}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL_SUFFIXES}))")
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}
# Tokenize long text in chunks: runtime and stack usage grow with the length of an unbroken string.
_TOKENIZE_CHUNK_SIZE = 32_768


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turn: Turn) -> tuple[str, str, str]:
    """Render a turn as (opening marker, escaped text, closing marker)."""
    fallback_markers = f"{ROLE_OPEN}{escape(turn.role)}{ROLE_CLOSE}", TURN_CLOSE
    opening, closing = MARKERS.get(turn.role, fallback_markers)
    return opening, escape(turn.text), closing


def parse(window: str) -> list[Turn]:
    """Parse a rendered window into turns, unescaping their text."""
    parts = _CONTROL_PATTERN.split(window)
    turns = []
    custom_role = ""
    for token, text in zip(parts[1::2], map(unescape, parts[2::2])):
        if token == ROLE_OPEN:
            custom_role = text
        elif token == ROLE_CLOSE or token in _ROLE_BY_MARKER:
            turns.append(Turn(_ROLE_BY_MARKER.get(token, custom_role), text))
    return turns


def make_token_counter(rank_file: bytes) -> Callable[[str], int]:
    """Build a token counter for rendered text from a tiktoken vocabulary.

    Each control token counts as a single token.
    """
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(rendered: str) -> int:
        parts = _CONTROL_PATTERN.split(rendered)
        return len(parts) // 2 + sum(
            len(encoding.encode_ordinary(text[start : start + _TOKENIZE_CHUNK_SIZE]))
            for text in parts[0::2]
            for start in range(0, len(text), _TOKENIZE_CHUNK_SIZE)
        )

    return count_tokens
