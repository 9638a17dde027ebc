"""Detect credentials in text using regex patterns and a token randomness score.

The patterns match known secret formats. Other secrets are detected with two character-level Markov
models trained on labelled samples: one for random strings and one for ordinary words and
identifiers. A long token is flagged if any substring is far more likely under the first model.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.batches import map_rows, map_texts, iter_text_chunks
from formline.llm.frames import sample_by_id

# Span kinds, in tie-breaking order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
# Candidate tokens for the models to score. Every access key and hex key is contained in one.
LONG_TOKEN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")

# The models' alphabet. Symbol 0 represents out-of-vocabulary characters and start-of-token padding.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Alphabets of common key encodings: hex, base32, base36, base62 and base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

_VOCAB_SIZE = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_PLAIN_WORD = re.compile(r"(?<![\w+/=])[A-Za-z][a-z]*(?![\w+/=])")


def _encode_trigrams(token: str) -> np.ndarray:
    """Encode each character and the two preceding it as an integer trigram id."""
    symbols = np.frombuffer(
        f"  {token}".encode().translate(_BYTE_TO_SYMBOL), np.uint8
    ).astype(np.int32)
    return (symbols[:-2] * _VOCAB_SIZE + symbols[1:-1]) * _VOCAB_SIZE + symbols[2:]


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log P(character | previous two), smoothing each order towards the next lower one."""
    counts = counts.reshape(_VOCAB_SIZE, _VOCAB_SIZE, _VOCAB_SIZE)
    probs = np.full(_VOCAB_SIZE, 1 / _VOCAB_SIZE)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probs = (ngram_counts + _VOCAB_SIZE * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _VOCAB_SIZE
        )
    return np.log(probs).ravel()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log-likelihood ratios of random strings versus ordinary text."""

    log_ratios: np.ndarray

    def evidence(self, token: str) -> float:
        """Return the maximum substring log-likelihood ratio, so a plain prefix cannot mask a key."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(self.log_ratios[_encode_trigrams(token)], dtype=float)]
        )
        return float((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _VOCAB_SIZE**3), np.int64)
    for labels, samples in iter_text_chunks(batches):
        is_secret = labels["is_secret"].to_numpy(zero_copy_only=False)
        for label in (False, True):
            trigrams = _encode_trigrams(
                "  ".join(samples.filter(is_secret == label).to_pylist())
            )
            np.add.at(counts[int(label)], trigrams[trigrams % _VOCAB_SIZE > 0], 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models on ``text`` and a boolean ``is_secret`` label, skipping rows with nulls.

    Only trigram counts are collected to the driver, and their number is bounded by the alphabet
    size. If either class has no samples, the model flags no tokens.
    """
    valid_samples = samples.select("is_secret", "text").dropna()
    partial_counts = valid_samples.mapInArrow(_count_trigrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * _VOCAB_SIZE**3)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    non_secret, secret = counts.reshape(2, -1)
    if not (non_secret.any() and secret.any()):
        return RandomnessModel(np.zeros(_VOCAB_SIZE**3, np.float32))
    return RandomnessModel(
        (_log_probabilities(secret) - _log_probabilities(non_secret)).astype("f4")
    )


def _generate_non_secret_token(words: list[str], rng: random.Random) -> str:
    """Generate a negative sample: a phrase, identifier, URL path, number or separator line."""
    lower = [word.lower() for word in words]
    title_case = [word.title() for word in words]
    number = str(rng.randrange(10 ** rng.randint(1, 4)))
    variants = (
        " ".join(words),
        "".join(lower),
        "".join(lower).upper(),
        lower[0] + "".join(title_case[1:]),
        "".join(title_case),
        "_".join(lower),
        "_".join(lower).upper(),
        "-".join(words),
        "/".join(lower),
        rng.choice(["", "_", "-", "/"]).join([*lower, number]),
        rng.choice(["", "-", "/"]).join(str(rng.randrange(10**4)) for _ in words),
        rng.choice("-_/+xX0") * len(lower[0]),
    )
    return rng.choice(variants)


def _generate_sample_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        rng = random.Random(str(doc_id))
        words = _PLAIN_WORD.findall(text or "")
        for start in range(0, len(words), 4):
            yield _generate_non_secret_token(words[start : start + 4], rng), False
            yield "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=32)), True


def generate_labelled_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic ``text`` and ``is_secret`` rows for training without hand-labelled data.

    Negative samples are words from at most ``max_documents`` documents, joined in common identifier
    styles. An equal number of positive samples are random strings over :data:`KEY_ALPHABETS`.
    """
    sample = sample_by_id(docs.select("doc_id", "text"), max_documents)
    return map_rows(
        sample.hint("rebalance"),
        _generate_sample_rows,
        "text string, is_secret boolean",
    )


def _find_secret_spans(
    text: str, model: RandomnessModel, min_evidence: float
) -> list[tuple[str, int, int]]:
    assignments = ASSIGNMENT.finditer(text) if ":" in text or "=" in text else ()
    matches = [
        ("assign", *m.span()) for m in assignments if len(m[2]) >= MIN_ASSIGNED_LENGTH
    ]
    for token in LONG_TOKEN.finditer(text):
        matches += [
            ("access", *m.span()) for m in ACCESS_KEY.finditer(text, *token.span())
        ]
        matches += [("hex", *m.span()) for m in HEX_KEY.finditer(text, *token.span())]
        if model.evidence(token[1]) >= min_evidence:
            matches.append(("random", *token.span()))
    spans, max_end = [], 0
    for kind, start, end in sorted(
        matches, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    ):
        if kind != "random" or end > max_end:
            spans.append((kind, start, end))
        max_end = max(max_end, end)
    return spans


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_evidence: float = 25.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` and ``redacted`` text (null if no spans).

    A span has a ``kind`` from :data:`SECRET_KINDS` and zero-based ``start`` and exclusive ``end``
    offsets in code points. Each pattern yields its leftmost non-overlapping matches; an assignment
    span runs from the name to the end of the value. The model adds tokens whose evidence score, in
    nats, is at least ``min_evidence``, unless a pattern match already covers them.

    Null or empty text has no spans. Duplicate rows are each scanned. Other columns are ignored.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def scan_batch(texts: pa.Array) -> list[list]:
        local_model, texts = RandomnessModel(broadcast_ratios.value), texts.to_pylist()
        spans = [_find_secret_spans(text, local_model, min_evidence) for text in texts]
        return [
            spans,
            [
                _redact_spans(t, s, placeholder) if s else None
                for t, s in zip(texts, spans)
            ],
        ]

    schema = "spans array<struct<kind: string, start: int, end: int>>, redacted string"
    return map_texts(docs.select("doc_id", "text"), scan_batch, schema)
