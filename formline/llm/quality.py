"""Rule-based quality filtering for documents and their hosts.

Each document's metrics are checked against a set of rules, and failures are aggregated by host.
Raw failure rates are noisy for hosts with few documents, so they are shrunk towards a beta prior
fitted to all hosts (empirical Bayes). If a host's smoothed rate still exceeds the threshold, all
its documents are rejected, including those that pass the rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count,
    count_if,
    octet_length,
    size,
    var_pop,
    when,
    zeroifnull,
)

from formline.llm.batches import EncodedTokens, map_texts, split_lines, split_words
from formline.llm.frames import exclude_documents
from formline.operators.skew import broadcast_if_small, adaptive_skew_join
from formline.sources.storage import materialize

SYMBOLS = "[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
# Bounds on the prior's effective sample size. The upper bound applies when sampling noise explains
# all variance between hosts; the lower bound stops one document from dominating its host's rate.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are of the word count, or line count for duplicate lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbol_percent: int = 10
    max_upper_percent: int = 60
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the :data:`QUALITY_METRICS` columns."""

        def exceeds_percent(
            count_col: str, percent: int, total_col: str = "n_words"
        ) -> Column:
            return 100 * col(count_col) > percent * col(total_col)

        min_chars, max_chars = (
            length * col("n_words") for length in self.mean_word_length
        )
        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent
            ),
            "repeated_lines": exceeds_percent(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
            "symbols": exceeds_percent("n_symbols", self.max_symbol_percent),
            "upper_case": exceeds_percent("n_upper_words", self.max_upper_percent),
            "word_length": ~col("word_chars").between(min_chars, max_chars),
        }


def _encode_ngrams(tokens: EncodedTokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's start index and a code shared by identical n-grams in the same text."""
    end_rows = tokens.rows[n - 1 :]
    starts = np.flatnonzero(tokens.rows[: len(end_rows)] == end_rows)
    codes = tokens.rows[starts]
    for offset in range(n):
        combined = (
            codes.astype(np.int64) * len(tokens.distinct)
            + tokens.codes[starts + offset]
        )
        codes = pa.array(combined).dictionary_encode().indices.to_numpy()
    return starts, codes


def _compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)

    def count_per_doc(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return count_per_doc(
            words.rows, vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    starts, trigrams = _encode_ngrams(words, 3)
    in_repeated_trigram = np.zeros(len(words.rows), bool)
    in_repeated_trigram[
        starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    _, first_occurrences = np.unique(_encode_ngrams(lines, 1)[1], return_index=True)
    return [
        count_per_doc(words.rows),
        sum_per_doc(pc.utf8_length(words.distinct)),
        sum_per_doc(pc.count_substring_regex(words.distinct, SYMBOLS)),
        sum_per_doc(pc.utf8_is_upper(words.distinct)),
        count_per_doc(words.rows[in_repeated_trigram]),
        count_per_doc(lines.rows),
        count_per_doc(np.delete(lines.rows, first_occurrences)),
    ]


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the :data:`QUALITY_METRICS` columns, all 0 for null or empty text.

    ``word_chars`` counts code points, ``n_lines`` counts lines with at least one word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any word trigram that occurs more than once in the text.
    """
    return map_texts(
        docs,
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
    )


def fit_beta_prior(
    mean: float, variance: float, mean_inverse_size: float
) -> tuple[float, float]:
    """Fit a beta prior to the observed host failure rates using the method of moments.

    Sampling noise alone contributes a variance of ``mean * (1 - mean) * mean_inverse_size``. Only
    the excess variance is attributed to differences between hosts.
    """
    min_strength, max_strength = _PRIOR_STRENGTH
    excess = variance - mean * (1 - mean) * mean_inverse_size
    strength = (
        (mean * (1 - mean) - variance) / excess if excess > 1e-12 else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    # Round away floating-point differences caused by nondeterministic summation order.
    return round(mean * strength, 6), round((1 - mean) * strength, 6)


def estimate_host_failure_rates(
    rule_results: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Return ``n_docs`` and the smoothed ``failure_rate`` and per-rule ``RULE_rate`` by ``host``.

    ``rule_results`` has each document's ``host`` and ``failed_rules``. Null hosts are excluded.
    """
    conditions = {
        f"{name}_rate": array_contains("failed_rules", name) for name in rule_names
    }
    conditions = {"failure_rate": size("failed_rules") > 0, **conditions}
    counts = materialize(
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            *(count_if(v).alias(k) for k, v in conditions.items()),
        )
    )
    n_docs = col("n_docs")

    def compute_moments(name: str) -> Column:
        rate = col(name) / n_docs
        return array(*map(zeroifnull, (avg(rate), var_pop(rate), avg(1 / n_docs))))

    priors = [
        fit_beta_prior(*moments)
        for moments in counts.agg(*map(compute_moments, conditions)).first()
    ]
    return counts.withColumns(
        {
            name: (col(name) + a) / (n_docs + a + b)
            for name, (a, b) in zip(conditions, priors)
        }
    )


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, the quality metrics and the results for each row of ``docs``.

    The result columns are ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept``,
    which is true if no rule fails and the host is not rejected. Null or empty text fails as too
    short. Documents with a null host are evaluated on the rules alone. Duplicate rows are counted
    separately. Other columns are ignored.
    """
    failures = rules.failures()
    failed_rules = array_compact(
        array(*(when(v, name) for name, v in failures.items()))
    )
    metrics = compute_quality_metrics(
        docs.select("doc_id", host, "text").toDF("doc_id", "host", "text")
    )
    rule_results = materialize(metrics).withColumn("failed_rules", failed_rules)
    rate = col("failure_rate").alias("host_failure_rate")
    host_rates = estimate_host_failure_rates(rule_results, list(failures)).select(
        "host", rate
    )
    host_rates = broadcast_if_small(
        host_rates, octet_length(col("host").cast("string"))
    )
    is_host_rejected = zeroifnull("host_failure_rate") > rules.max_host_failure_rate
    return adaptive_skew_join(rule_results, host_rates, ["host"], "left").select(
        *rule_results.columns,
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        (~is_host_rejected & (size("failed_rules") == 0)).alias("kept"),
    )


def drop_low_quality_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop rows rejected by :func:`evaluate_document_quality`, and all rows sharing their ids."""
    return exclude_documents(
        docs, evaluate_document_quality(docs, host, rules).filter(~col("kept"))
    )
