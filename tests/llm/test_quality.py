from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from formline.llm import quality, queries
from formline.llm.url_lists import extract_host
from tests.helpers import assert_same_rows, read_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def measures(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", "<|>", " ", " ", "\n", "\t", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b",
        "c a b",
        "c",
        generate_text(1, 120_000) + " x y z" * 2,
        "a a a a",
    ]
    metrics_df = quality.compute_quality_metrics(
        table(spark, enumerate(texts), "doc_id long, text string")
    )
    expected = [(doc_id, *measures(text).values()) for doc_id, text in enumerate(texts)]
    assert_same_rows(metrics_df.select("doc_id", *measures("")), expected)


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(0, 100)
    failing_text_by_rule = {
        "too_short": generate_text(0, 49),
        "repeated_words": " ".join([generate_text(0, 20)] * 5),
        "repeated_lines": generate_text(0, 100) + "\nShare" * 4,
        "symbols": clean_text.replace(" ", " | ", 20),
        "upper_case": clean_text.upper(),
        "word_length": " ".join(word * 4 for word in clean_text.split()),
    }
    quality_df = quality.evaluate_document_quality(
        create_documents_df(
            spark,
            enumerate(
                [*failing_text_by_rule.values(), clean_text, generate_text(0, 50)]
            ),
        )
    )
    results = collect_rows(quality_df.orderBy("doc_id").select("failed_rules", "kept"))
    assert results == [
        *(([rule], False) for rule in failing_text_by_rule),
        ([], True),
        ([], True),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_rejects_host_only_when_smoothed_failure_rate_is_high(spark):
    counts_by_host = {f"usual{n}": (40, 2 + n) for n in range(12)} | {
        "farm": (60, 54),
        "new": (3, 2),
        None: (9, 8),
    }
    rows = [
        (
            "junk" if i < n_failing else generate_text((host, i), 60),
            host and f"https://{host}.example/{i}",
        )
        for host, (n_docs, n_failing) in counts_by_host.items()
        for i in range(n_docs)
    ]
    docs_df = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, url string",
    )
    quality_df = quality.evaluate_document_quality(
        docs_df, extract_host("url")
    ).toPandas()
    passing_by_host = (
        quality_df[quality_df.n_words > 1].fillna({"host": "none"}).groupby("host")
    )
    assert set(passing_by_host.kept.any().loc[lambda any_kept: ~any_kept].index) == {
        "farm.example"
    }
    failure_rates = passing_by_host.host_failure_rate.first()
    assert 0.5 < failure_rates["farm.example"] < 54 / 60
    assert 0.25 < failure_rates["new.example"] < 0.5
    assert np.isnan(failure_rates["none"])


def test_fit_beta_prior_recovers_parameters_from_observed_rates():
    rng = np.random.default_rng(0)
    sample_sizes = rng.integers(1, 60, 200_000)
    rates = rng.binomial(sample_sizes, rng.beta(2, 8, len(sample_sizes))) / sample_sizes
    assert quality.fit_beta_prior(
        rates.mean(), rates.var(), (1 / sample_sizes).mean()
    ) == pytest.approx((2, 8), rel=0.05)
    assert quality.fit_beta_prior(0.2, 0.0, 0.1) == (200, 800)
    assert quality.fit_beta_prior(0, 0, 0) == (0, 1000)


def test_quality_filter_preserves_columns_duplicates_and_null_ids(spark):
    rows = [
        (1, generate_text(1, 60), "a"),
        (1, generate_text(1, 60), "a"),
        (None, generate_text(2, 60), None),
        (3, None, "a"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "kept", "host", "n_words", "unwanted_id"
    )
    assert_same_rows(
        quality.drop_low_quality_documents(docs_df), docs_df.where("text is not null")
    )
    assert quality.drop_low_quality_documents(
        create_documents_df(spark, [(None, "")])
    ).isEmpty()
    assert quality.evaluate_document_quality(create_documents_df(spark, [])).isEmpty()


def test_report_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    report_df = (
        queries.quality_verdicts(spark, sample_dir).toPandas().set_index("doc_id")
    )
    for doc in read_rows(f"{sample_dir}/documents.parquet"):
        row, expected = report_df.loc[doc["doc_id"]], measures(doc["text"])
        assert dict(row[list(expected)]) == expected
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
    assert not report_df[report_df.base_failed].kept.any()
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(f"{sample_dir}/labels.parquet")
    }
    pass_rate_by_label = report_df[~report_df.base_failed].kept.groupby(labels).mean()
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
