"""Reports that run each text operator with its standard settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``NAME.parquet``. Reports replace texts and lists with digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from formline.llm import (
    decontamination,
    jaccard,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from formline.llm.frames import read_table, text_or_empty
from formline.sources import storage

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    warc_dir = storage.resolve_output_folder(spark, out_dir)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.resolve_revisits(
        warc.read_warc(spark, warc_dir, payloads=False)
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's regex matches and all its secret spans, including model detections."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    regex_kinds = ("assign", "access", "hex")
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using its source as the host."""
    base_rules = lit(["too_short", "repeated_words"])
    return quality.evaluate_document_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier ones, and hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.deduplicate_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan one epoch using :data:`SOURCE_WEIGHTS`, preserving the language distribution."""
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), hold="lang"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and the number of words it contributes to the mix."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_standard_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams, and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
