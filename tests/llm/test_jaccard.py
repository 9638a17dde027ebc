from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formline.llm import jaccard, minhash, queries
from formline.llm.components import find_component_roots, find_local_roots
from formline.llm.minhash import SimilarityConfig
from tests.helpers import assert_same_rows, read_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def roots_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    def compute_shingles(text):
        words = split_words(ascii_lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    def are_similar(a, b):
        return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    shingle_sets = {doc_id: compute_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if are_similar(shingle_sets[a], shingle_sets[b])
    ]
    endpoints = [doc_id for edge in edges for doc_id in edge]
    return [
        (doc_id, root, endpoints.count(doc_id))
        for doc_id, root in roots_of(shingle_sets, edges).items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    frequent_text = generate_text("popular", 150)
    edit_chain = [generate_text("chain", 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    threshold_texts = [generate_text("edge", n_words) for n_words in (104, 84, 83)]
    boilerplate = [
        f"{generate_text('footer', 80)} {generate_text(n, 10 + n)}" for n in range(40)
    ]
    long_texts = [generate_text("long", 50_000), generate_text("long", 45_000).upper()]
    short_texts = [
        "one two",
        "ONE\ttwo\n",
        "two one",
        "one two three four five",
        "one two three four",
    ]
    all_texts = [frequent_text] * 50 + [
        apply_random_edits(frequent_text, n % 5, rng) for n in range(160)
    ]
    all_texts += [
        *edit_chain,
        *threshold_texts,
        *boilerplate,
        *long_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(all_texts)
    return dict(enumerate(all_texts, -5))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_texts", [16, jaccard.BLOCK_TEXTS])
def test_clusters_and_edge_counts_match_brute_force(spark, texts, block_texts):
    rows = [*texts.items(), *list(texts.items())[:40], (None, texts[0])]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "digest", "block", "copies", "class_id"
    )
    assert_same_rows(
        jaccard.cluster_near_duplicates(docs_df, block_texts=block_texts),
        brute_force_clusters(texts),
    )


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_rows(f"{sample_dir}/documents.parquet")
    }
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir), brute_force_clusters(texts)
    )


def test_drop_near_duplicates_keeps_lowest_id_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (None, text),
        (4, "one text"),
        (4, "another text"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "class_id", "unwanted_id"
    )
    assert_same_rows(
        jaccard.drop_near_duplicates(docs_df), docs_df.filter("not doc_id <=> 3")
    )


def test_empty_table_has_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


class TestPruning:
    def test_posterior_matches_beta_tail_probability(self):
        grid = np.linspace(0, 1, 200_001)
        density = grid**21 * (1 - grid) ** 11
        expected = density[grid >= 0.8].sum() / density.sum()
        assert minhash.posterior_tail_probability(0.8, 21, 32) == pytest.approx(
            expected, rel=1e-3
        )

    @pytest.mark.parametrize(("n_shared", "n_surviving"), [(160, 400), (90, 0)])
    def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
        self, n_shared, n_surviving
    ):
        config = SimilarityConfig()
        texts = [
            generate_text(n, n_shingles + 4)
            for n in range(400)
            for n_shingles in (200, n_shared)
        ]
        signatures = minhash.compute_signatures(
            minhash.compute_shingle_sets(pa.array(texts), 5), config.n_hashes
        )
        jaccard_estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
        assert jaccard_estimates.mean() == pytest.approx(n_shared / 200, abs=0.01)
        assert jaccard_estimates.std() < 0.045

        def count_candidate_pairs(min_matches):
            text_indices = np.arange(len(texts))
            band_shape = config.band_shape
            return len(
                minhash.find_candidate_pairs(
                    signatures, text_indices, None, band_shape, min_matches
                )[0]
            )

        assert count_candidate_pairs({}) > 100
        assert count_candidate_pairs(config.fewest_matches()) == n_surviving

    def test_band_shape_is_derived_from_threshold(self):
        assert SimilarityConfig().band_shape == (32, 5)
        assert SimilarityConfig(threshold=0.5).band_shape == (80, 2)
        with pytest.raises(ValueError, match="more hashes"):
            SimilarityConfig(threshold=0.01)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(40, 80), 40)
    edges = [
        *zip(range(1, 40), range(39)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((199, n) for n in range(80, 140)),
    ]
    edges += [tuple(rng.sample(range(140, 199), 2)) for _ in range(30)]
    expected = roots_of(range(200), edges)
    assert dict(enumerate(find_local_roots(200, *np.array(edges).T))) == expected
    roots_df = find_component_roots(
        table(spark, [(max(e), min(e)) for e in edges], "node long, root long")
    )
    assert sorted(collect_rows(roots_df)) == [
        (node, root) for node, root in expected.items() if node != root
    ]
