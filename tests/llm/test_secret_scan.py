"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest

from formline.llm import queries, secret_scan
from tests.helpers import read_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(spark, model, texts):
    docs_df = with_clashing_columns(
        create_documents_df(spark, enumerate(texts)), "spans", "redacted"
    )
    results = sorted(
        collect_rows(secret_scan.find_secrets(docs_df, model)), key=lambda row: row[0]
    )
    return [
        ([tuple(span.values()) for span in spans], redacted)
        for _, spans, redacted in results
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    return secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs_df.filter("doc_id < 700"), 500)
    )


def test_pattern_spans_equal_leftmost_regex_matches(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "paſſwd",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "AKIA",
        "AB12CD",
        "0123abcd" * 2,
        ".",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "secret=token:12345678",
        "AKIA" + "A" * 11,
        "f" * 31,
        generate_text(0, 100_000) + " " + "f" * 32,
    ]
    expected = list(map(pattern_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    for (spans, _), expected_spans in zip(
        scan_secrets(spark, model, texts), expected, strict=True
    ):
        assert [span for span in spans if span[0] != "random"] == expected_spans


def test_model_distinguishes_held_out_keys_from_identifiers(spark, sample_dir, model):
    rng = random.Random(1)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(rng.randint(15, 30))).decode()
        for encode in encoders
        for _ in range(200)
    ]
    held_out_text = " ".join(
        doc["text"] for doc in read_rows(f"{sample_dir}/documents.parquet")[700:]
    )
    words = re.findall(r"\b[a-z]{4,}\b", held_out_text)
    formatters = (
        "_".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    )
    identifiers = [
        formatter(rng.sample(words, 4)) for formatter in formatters for _ in range(200)
    ] + ["-" * 80]
    flagged = [
        bool(spans) for spans, _ in scan_secrets(spark, model, [*keys, *identifiers])
    ]
    assert sum(flagged[: len(keys)]) >= 0.99 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.005 * len(identifiers) and not flagged[-1]


def test_model_and_pattern_spans_are_combined_and_redacted(spark, model):
    key = "q7Zp0Xv2Lk9Rw4Tb8Hc1Jy6M"
    results = scan_secrets(
        spark,
        model,
        [f"é {key}, token={key} and secret: {'ab12' * 8}!", "nothing here"],
    )
    expected_spans = [
        ("random", 2, 26),
        ("assign", 28, 58),
        ("assign", 63, 103),
        ("hex", 71, 103),
    ]
    assert results == [
        (expected_spans, "é [SECRET], [SECRET] and [SECRET]!"),
        ([], None),
    ]


def test_falls_back_to_patterns_when_training_data_lacks_a_class(spark):
    samples_df = table(
        spark,
        [("plain", False), (None, True), ("x", None)],
        "text string, is_secret boolean",
    )
    single_class_model = secret_scan.train_randomness_model(samples_df)
    assert [
        spans
        for spans, _ in scan_secrets(
            spark, single_class_model, ["q7Zp0Xv2Lk9Rw4Tb8Hc1Jy6M", "a" * 32]
        )
    ] == [
        [],
        [("hex", 0, 32)],
    ]
    empty_df = create_documents_df(spark, [])
    untrained_model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(empty_df)
    )
    assert secret_scan.find_secrets(empty_df, untrained_model).isEmpty()
    assert (
        secret_scan.find_secrets(
            create_documents_df(spark, [(None, None)] * 2), untrained_model
        ).count()
        == 2
    )


def test_report_counts_and_hashes_pattern_spans(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    assert any(row.spans for row in report.values())
    for doc in read_rows(f"{sample_dir}/documents.parquet"):
        row, spans = report[doc["doc_id"]], [
            ":".join(map(str, span)) for span in pattern_spans(doc["text"])
        ]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(kind in span for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
