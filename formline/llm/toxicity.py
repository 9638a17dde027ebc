"""Toxicity classifier using character n-gram features scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each feature is an n-gram's term frequency multiplied by the log
ratio of its document frequency in toxic versus clean texts. A logistic regression is fitted on the
scaled features, so regularization barely affects informative n-grams and suppresses the rest.
Character n-grams need no tokenizer and are robust to inflections and minor spelling changes.

Term frequency is sublinear: 1 + log(count). Binary features could not distinguish a text that
repeats a suspect word many times from a long text that happens to contain it once.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, try_divide
from pyspark.sql.types import StructType

from formline.llm.batches import map_texts, iter_text_chunks
from formline.llm.frames import prepare_text_join, sample_by_id, text_or_empty
from formline.sources.storage import materialize, read_text, write_text

logger = logging.getLogger(__name__)

NGRAM_LENGTHS = range(3, 7)
# N-grams are hashed into 2 ** HASH_BITS buckets.
HASH_BITS = 22

_MULTIPLIER = np.uint32(0x9E3779B1)
# Longer texts are hashed in overlapping chunks to bound memory usage.
_CHUNK_CHARS = 500_000
# The solver makes many passes over the examples, so smaller tasks would be mostly overhead.
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """Selected hash buckets (ascending), their log-odds weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _compute_ngram_keys(
    code_points: np.ndarray, row_ids: np.ndarray, bucket_mask: np.ndarray | None
) -> list[np.ndarray]:
    """Return an array of packed (row, bucket) keys for each n-gram length.

    N-grams that span rows are dropped. Those starting in the overlap belong to the next chunk.
    """
    hashes, keys = code_points * _MULTIPLIER, []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes[:_CHUNK_CHARS] >> (32 - HASH_BITS)
            start_rows = row_ids[: len(buckets)]
            keep_mask = start_rows == row_ids[length - 1 :][: len(buckets)]
            if bucket_mask is not None:
                keep_mask &= bucket_mask.take(buckets)
            keys.append(
                start_rows[keep_mask].astype(np.int64) << HASH_BITS | buckets[keep_mask]
            )
    return keys


def ngram_counts(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Count hashed n-grams and return (row ids, buckets, counts), sorted by row and bucket.

    ``bucket_mask`` selects the buckets to count. Each text is lowercased and padded with a space on
    both sides, and control characters are treated as spaces.
    """
    lowered = pc.utf8_lower(texts).to_pylist()
    encoded = "".join(f" {text} " for text in lowered).encode("utf-32-le")
    code_points = np.maximum(np.frombuffer(encoded, "<u4"), ord(" "))
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in lowered]
    )

    def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        chunk = slice(start, start + _CHUNK_CHARS + NGRAM_LENGTHS[-1] - 1)
        keys = _compute_ngram_keys(code_points[chunk], row_ids[chunk], bucket_mask)
        return np.unique(np.concatenate(keys), return_counts=True)

    keys, counts = count_chunk(0)
    for start in range(_CHUNK_CHARS, len(code_points), _CHUNK_CHARS):
        chunk_keys, chunk_counts = count_chunk(start)
        keys, inverse = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
    return keys >> HASH_BITS, keys & (2**HASH_BITS - 1), counts


def _extract_features(texts: pa.Array, buckets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (row ids, indices into ``buckets``, term frequencies), sorted by row and index."""
    bucket_mask = np.zeros(2**HASH_BITS, bool)
    bucket_mask[buckets] = True
    row_ids, matched_buckets, counts = ngram_counts(texts, bucket_mask)
    return row_ids, np.searchsorted(buckets, matched_buckets), 1 + np.log(counts)


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * 2**HASH_BITS, np.int32)
    for labels, texts in iter_text_chunks(batches):
        row_ids, buckets, _ = ngram_counts(texts)
        np.add.at(
            counts, 2 * buckets + labels["label"].to_numpy()[row_ids], np.int32(1)
        )
    clean, toxic = counts[0::2], counts[1::2]
    seen = np.flatnonzero(clean | toxic)
    yield pa.record_batch({"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]})


def log_count_ratios(
    examples: DataFrame,
    n_clean: int,
    n_toxic: int,
    max_features: int,
    min_chi_squared: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by chi-squared against ``label``; return them sorted, with log-count ratios."""
    counts = materialize(
        examples.mapInArrow(_count_buckets, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(
            F.sum("clean").cast("double").alias("clean"),
            F.sum("toxic").cast("double").alias("toxic"),
        )
    )
    clean = col("clean")
    toxic = col("toxic")
    n_total = n_clean + n_toxic
    clean_total, toxic_total = counts.agg(F.sum(clean + 1), F.sum(toxic + 1)).first()
    ratio = log((toxic + 1) / lit(toxic_total) / ((clean + 1) / lit(clean_total)))
    chi_squared = try_divide(
        n_total * (toxic * n_clean - clean * n_toxic) ** 2,
        (clean + toxic) * (n_total - clean - toxic) * n_clean * n_toxic,
    )
    ranked = counts.filter(chi_squared >= min_chi_squared).orderBy(
        chi_squared.desc(), "bucket"
    )
    selected = (
        ranked.limit(max_features)
        .withColumn("ratio", ratio)
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_scaled_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and ``features``: term frequencies scaled by ``ratios``."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in iter_text_chunks(batches):
            row_ids, feature_indices, frequencies = _extract_features(texts, buckets)
            offsets = pa.array(
                np.searchsorted(row_ids, np.arange(len(texts) + 1)), pa.int32()
            )
            # MLlib's internal struct layout for a sparse vector.
            fields = {
                "type": np.zeros(len(texts), np.int8),
                "size": np.full(len(texts), len(buckets), np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, feature_indices.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, frequencies * ratios[feature_indices]
                ),
            }
            yield labels.append_column(
                "features", pa.record_batch(fields).to_struct_array()
            )

    schema = StructType([examples.schema["label"]]).add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    max_features: int = 20_000,
    min_chi_squared: float = 10.83,
    penalty: float = 0.1,
    max_iterations: int = 100,
) -> ToxicityModel:
    """Train the classifier on the documents with a ``toxic`` label (1 or 0) in ``labels``.

    Up to ``max_examples`` labelled ids are sampled by hash. Feature selection keeps the top
    ``max_features`` buckets whose chi-squared statistic against the label is at least
    ``min_chi_squared``, which defaults to the critical value for p = 0.001. Without that threshold,
    noise from spurious n-grams would accumulate over long texts. ``penalty`` is the L2
    regularization strength relative to the summed log loss. If the fit has not converged after
    ``max_iterations``, a warning is logged and the model is returned as is.

    Null labels are skipped. Identical texts are deduplicated and labelled toxic if any copy is. If
    no features are selected, for example on empty input, every text scores the smoothed
    proportion of toxic examples.
    """
    label = (col("toxic").cast("int") > 0).cast("int").alias("label")
    sampled = materialize(
        sample_by_id(labels.select("doc_id", label).dropna(), max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(prepare_text_join(sampled), "doc_id")
    examples = materialize(labelled.groupBy("text").agg(F.max("label").alias("label")))
    n_clean, n_toxic = examples.agg(
        *(count_if(col("label") == v) for v in (0, 1))
    ).first()
    buckets, ratios = log_count_ratios(
        examples, n_clean, n_toxic, max_features, min_chi_squared
    )
    if not len(buckets):
        return ToxicityModel(buckets, ratios, math.log((n_toxic + 1) / (n_clean + 1)))
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / (n_clean + n_toxic),
        standardization=False,
        maxIter=max_iterations,
    )
    vectors = materialize(_build_scaled_vectors(examples, buckets, ratios))
    model = estimator.fit(
        vectors.coalesce(math.ceil((n_clean + n_toxic) / _EXAMPLES_PER_TASK))
    )
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "The toxicity model did not converge in %d iterations", max_iterations
        )
    return ToxicityModel(
        buckets, model.coefficients.toArray() * ratios, model.intercept
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    fields = {"buckets": model.buckets.tolist(), "weights": model.weights.tolist()}
    write_text(spark, path, json.dumps({**fields, "intercept": model.intercept}))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    saved = json.loads(read_text(spark, path))
    buckets = np.array(saved["buckets"], np.int64)
    weights = np.array(saved["weights"], float)
    return ToxicityModel(buckets, weights, saved["intercept"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of toxicity, for each row of ``docs``.

    Each text is scored in full and independently of other rows. Null text is treated as empty.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        row_ids, feature_indices, frequencies = _extract_features(texts, model.buckets)
        dot_product = np.bincount(
            row_ids, frequencies * model.weights[feature_indices], len(texts)
        )
        return [np.exp(-np.logaddexp(0, -model.intercept - dot_product))]

    return map_texts(docs.select("doc_id", "text"), score_batch, "score double")
