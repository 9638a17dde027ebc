from __future__ import annotations

import random
from fractions import Fraction
from itertools import cycle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from formline.llm import mixing, queries
from tests.helpers import assert_same_rows, read_rows, collect_rows, settings
from tests.llm.corpora import (
    LARGE_TABLE_SETTINGS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_clashing_columns,
    split_words,
)


def weights(spark, **source_weights):
    return table(spark, source_weights.items(), "source string, weight double")


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        share = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * share for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan, docs):
    """Assert that the sampled size of each source matches its target within tolerance.

    ``plan`` maps document IDs to plan rows, and ``docs`` holds (doc_id, text, source) tuples.
    """
    rows_by_source = {}
    for doc_id, text, source in docs:
        assert (
            plan[doc_id]["size"] == len(split_words(text))
            and 0 <= plan[doc_id].copies <= 3
        )
        rows_by_source.setdefault(source, []).append(plan[doc_id])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        sampled_size = sum(row["size"] * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2
        assert len(rows) < 40 or sampled_size == pytest.approx(target, rel=0.02)


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "B": 3,
        "a": 60,
        "é": 200,
        "z": 45,
        "": 150,
        None: 100,
        "null": 1,
    }
    rows = [
        ("w " * rng.randint(1, 200), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    rows += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        ("w " * 30_000, "hot"),
    ]
    rows = [
        (doc_id, *row, rng.choice(["en", "en", "de", None]))
        for doc_id, row in enumerate(rows)
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "size", "group", "level", "position", "weight"
    )
    plan_df = queries.plan_standard_mix(docs_df)
    assert_meets_targets(
        {row.doc_id: row for row in plan_df.collect()}, [row[:3] for row in rows]
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_same_rows(queries.plan_standard_mix(docs_df.repartition(4)), plan_df)


def test_report_meets_source_targets(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    docs = read_rows(f"{sample_dir}/documents.parquet")
    assert_meets_targets(
        report, [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    )
    assert all(row.taken == row["size"] * row.copies for row in report.values())


def test_sampling_rates_match_raking_and_preserve_language_distribution(spark):
    counts = pd.DataFrame(
        [[900, 100, 200], [200, 500, 100], [100, 100, 300]],
        list("abc"),
        ["de", "en", "fr"],
    )
    strata = [stratum for stratum, n in counts.stack().items() for _ in range(n)]
    docs_df = create_documents_df(
        spark, [(doc_id, "", *stratum) for doc_id, stratum in enumerate(strata)]
    )
    plan_df = mixing.plan_mix(
        docs_df, weights(spark, a=1, b=2, c=1), size=lit(10), hold="lang", max_copies=9
    )
    plan_df = plan_df.join(docs_df.select("doc_id", "lang"), "doc_id").toPandas()

    raked = counts.astype(float)
    for _ in range(200):
        raked = raked * counts.sum() / raked.sum()
        raked = raked.mul(np.array([625, 1250, 625]) / raked.sum(axis=1), axis=0)
    np.testing.assert_allclose(
        plan_df.pivot_table("rate", "source", "lang"), raked / counts, rtol=0.01
    )
    np.testing.assert_allclose(
        plan_df.groupby("lang").copies.sum(), counts.sum(), rtol=0.05
    )
    assert list(plan_df.groupby("source").copies.sum()) == [625, 1250, 625]
    assert (abs(plan_df.copies - plan_df.rate) < 1).all()


def test_source_targets_take_precedence_over_language_distribution(spark, caplog):
    strata = [("big", "en")] * 590 + [("big", "de")] * 10
    strata += [("small", "de")] * 190 + [("small", "en")] * 10
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "word", *stratum)
            for doc_id, stratum in enumerate([*strata, ("unlisted", "fr")])
        ],
    )
    plan_df = mixing.plan_mix(
        docs_df, weights(spark, big=1, small=2, absent=7), hold="lang"
    ).toPandas()
    assert dict(plan_df.groupby("source").copies.sum()) == {
        "big": 267,
        "small": 534,
        "unlisted": 0,
    }
    assert plan_df.copies.max() == 3 and not caplog.records


def test_apply_mix_replicates_rows(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c d", "s"), (2, None, "s")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "copies", "planned_id"
    )
    mixed_df = mixing.apply_mix(
        docs_df, mixing.plan_mix(docs_df, weights(spark, s=1), epochs=2)
    )
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert_same_rows(
        mixed_df,
        [
            (*row, n)
            for row in collect_rows(docs_df.where("text is not null"))
            for n in (1, 2)
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_yields_zero_copies(spark, rows):
    plan_df = queries.plan_standard_mix(create_documents_df(spark, rows))
    assert collect_rows(plan_df.select("size", "target", "copies")) == [
        (0, 0.0, 0)
    ] * len(rows)
