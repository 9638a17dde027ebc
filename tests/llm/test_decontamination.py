from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from formline.llm import decontamination, queries
from formline.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    evaluate,
    executed_plan,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 9, 1) if item_tokens else 0):
            ngram_index[item_tokens[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in set(docs):
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[tokens[start : start + size]]
        span_bounds = zip(
            sorted(
                pos for pos in matched_positions if pos - 1 not in matched_positions
            ),
            sorted(
                pos for pos in matched_positions if pos + 1 not in matched_positions
            ),
        )
        spans = [{"start": first, "end": last + 1} for first, last in span_bounds]
        yield doc_id, len(tokens), len(matched_positions), spans, sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "lengths",
    [(10, 11, 30), (1, 3, 4, 5, 7, 9, 10, 14)],
    ids=["long items", "any items"],
)
def test_find_contamination_matches_brute_force(spark, lengths):
    rng = random.Random(1)

    def generate_repetitive_text(n_words):
        """Generate text from a tiny vocabulary to force in-window hash ties and near matches."""
        return " ".join(rng.choices(["la", "LA,", "di"], k=n_words))

    items = [generate_text(("item", n), n) for n in lengths] + [
        generate_repetitive_text(n) for n in lengths[-3:] for _ in range(3)
    ]
    items = [
        *enumerate([*items, items[-1], "la " * 12, None, "", "?!"]),
        (None, generate_text("unnamed", 12)),
    ]
    items.append(items[0])
    excerpts = [
        text.split()[offset:][:length]
        for _, text in items
        if text
        for offset in (0, 1)
        for length in (9, 10, 12)
    ]
    texts = [
        f"{generate_text(i, i % 7)} {'--'.join(words).upper()}\n{generate_text(-i, i % 3)}"
        for i, words in enumerate(excerpts)
    ]
    texts += [generate_repetitive_text(n) for n in range(80)] + [
        f"{generate_text(2, 60_000)} {items[2][1]}",
        "la " * 20_000,
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    rows += [rows[20], (rows[21][0], items[1][1]), (None, items[2][1])]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "doc", "places", "hash", "item_id", "n_words"
    )
    benchmark_df = with_clashing_columns(
        create_benchmark_df(spark, items), "words", "length", "doc_id"
    )
    assert_same_rows(
        decontamination.find_contamination(docs_df, benchmark_df),
        brute_force_contamination(rows, items),
    )


def test_winnowing_covers_every_window_at_expected_density(spark):
    fingerprints_col = decontamination.winnow_fingerprints(col("cell"), 5, 6)
    (fingerprints,) = evaluate(
        spark, fingerprints_col, [generate_text(3, 5000).split()], "array<string>"
    )
    positions = [
        0,
        *(fingerprint["position"] for fingerprint in fingerprints),
        5000 - 3,
    ]
    assert all(
        0 < current - previous <= 6
        for previous, current in zip(positions, positions[1:])
    )
    assert len(fingerprints) / 5000 == pytest.approx(2 / 7, abs=0.02)


def test_drop_contaminated_ignores_only_ascii_case_and_preserves_columns(spark):
    rows = [(1, "Say été now"), (2, "Say ÉTÉ now"), (2, "Say ÉTÉ now"), (None, None)]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "contaminated", "unwanted_id"
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, "sAY, été")])
    )
    assert_same_rows(clean_df, docs_df.where("not doc_id <=> 1"))


def test_empty_tables(spark):
    result_df = decontamination.find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect_rows(result_df) == [(1, 2, 0, [], [], False)]
    assert decontamination.find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_report_matches_sql_without_python_udfs_or_cross_joins(spark, sample_dir):
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, BENCHMARK_OVERLAP_SQL)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", executed_plan(report_df)
    )
