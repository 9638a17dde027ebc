"""Self-join documents on the Jaccard similarity of their word shingles.

Candidates are pairs whose MinHash signatures share an LSH band. Their signatures are compared
incrementally, and a pair is pruned as soon as the posterior probability that it meets the threshold
falls below a tolerance. The remaining pairs are verified on their full shingle sets. This is
BayesLSH-Lite (Satuluri and Parthasarathy, 2012).

Pairs are never materialized as rows, since n near-duplicates produce n * n of them:

1. Documents with identical shingle sets are deduplicated to one representative with a copy count.
2. Representatives that share a band with another are partitioned into bounded-size blocks, keeping
   similar texts together.
3. Each pair of blocks that may contain candidates forms a tile, processed by one task. The task
   emits each text's link count and a spanning forest of the links. Large groups are spread across
   many tiles and tasks.
4. The forests are merged into connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from formline.llm.batches import map_rows, map_texts
from formline.llm.components import find_component_roots, find_local_roots
from formline.llm.frames import prepare_text_join, exclude_documents
from formline.llm.minhash import (
    SimilarityConfig,
    compute_exact_jaccard,
    find_candidate_pairs,
    compute_shingle_sets,
    compute_signatures,
)
from formline.operators.skew import repartition_for_fan_out, adaptive_skew_join
from formline.sources.storage import materialize

BLOCK_TEXTS = 1024
# Together with the text limit, this bounds a tile's memory use regardless of text length.
_BLOCK_SHINGLES = 500_000
# Large blocks are replicated to fewer tiles, but small ones give more parallelism, so blocks stay
# at 1/8 of their size limit until a family has this many.
_SMALL_BLOCKS = 24

_SKETCH_SCHEMA = "digest binary, n_shingles long, signature binary"


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> list[list]:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    packed_sets = [shingles.tobytes() for shingles in shingle_sets]
    return [
        [hashlib.sha256(shingles).digest()[:16] for shingles in packed_sets],
        list(map(len, shingle_sets)),
        [
            signature.tobytes()
            for signature in compute_signatures(shingle_sets, similarity.n_hashes)
        ],
        packed_sets,
    ]


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Label each document with its shingle set's smallest id (``original``) and count (``copies``)."""
    digests = sketches.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), F.max("n_shingles").alias("n_shingles")
    )
    duplicate_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    return materialize(adaptive_skew_join(digests, duplicate_groups, ["digest"]))


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``anchor`` (smallest id) for multi-document LSH buckets."""
    bands, rows = similarity.band_shape
    band_keys = [
        xxhash64(lit(band), substring("signature", 2 * rows * band + 1, 2 * rows))
        for band in range(bands)
    ]
    entries = sketches.select("doc_id", explode(array(*band_keys)).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last")
    )
    shared_buckets = buckets.filter(col("anchor") < col("last")).drop("last")
    return materialize(adaptive_skew_join(entries, shared_buckets, ["bucket"]))


def _assign_blocks(
    members: DataFrame, representatives: DataFrame, block_texts: int
) -> DataFrame:
    """Assign each text in a shared bucket a ``block`` and the blocks to compare with (``meets``).

    Almost all near-duplicates share a band with their group's smallest id, so they form one family
    (texts with the same anchor). Buckets only determine which families a text is compared with.
    It is then compared with each of their blocks once, regardless of how many bands they share.
    """
    anchors = members.groupBy("doc_id").agg(F.min("anchor").alias("anchor"))
    with_anchors = anchors.join(representatives, "doc_id")
    n_blocks = greatest(
        ceil(count("*") / block_texts),
        ceil(F.sum("n_shingles") / _BLOCK_SHINGLES),
        least(ceil(8 * count("*") / block_texts), lit(_SMALL_BLOCKS)),
    )
    families = with_anchors.groupBy("anchor").agg(n_blocks.alias("n_blocks"))
    doc_families = materialize(
        adaptive_skew_join(with_anchors, families, ["anchor"]).select(
            "doc_id", "digest", "copies", struct("anchor", "n_blocks").alias("family")
        )
    )
    bucket_families = (
        members.join(doc_families, "doc_id").select("bucket", "family").distinct()
    )
    candidate_families = adaptive_skew_join(
        members.select("doc_id", "bucket"), bucket_families, ["bucket"]
    )

    def get_block_ids(family: Column) -> Column:
        indices = sequence(lit(0).cast("long"), family.n_blocks - 1)
        return transform(indices, lambda index: xxhash64(family.anchor, index))

    block_id = xxhash64(
        "family.anchor", pmod(xxhash64("doc_id"), col("family.n_blocks"))
    )
    candidate_block_ids = flatten(transform(collect_set("family"), get_block_ids))
    candidate_blocks = candidate_families.groupBy("doc_id").agg(
        candidate_block_ids.alias("meets")
    )
    return materialize(
        doc_families.withColumn("block", block_id)
        .drop("family")
        .join(candidate_blocks, "doc_id")
    )


def _compare_tile_pairs(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    band_shape = similarity.band_shape
    min_matches = similarity.fewest_matches()
    for (low, high), tile in groupby(rows, itemgetter(0, 1)):
        docs_by_id = {row[2]: row[3:] for row in tile}
        blocks, copies, packed_signatures, packed_sets = zip(*docs_by_id.values())
        if len(docs_by_id) < 2 or {low, high} != set(blocks):
            continue
        ids = np.array(list(docs_by_id))
        signatures = np.frombuffer(b"".join(packed_signatures), "<u2").reshape(
            len(ids), -1
        )
        shingle_sets = [np.frombuffer(packed, np.uint64) for packed in packed_sets]
        left = np.flatnonzero(np.equal(blocks, low))
        right = None if low == high else np.flatnonzero(np.equal(blocks, high))
        i, j = find_candidate_pairs(signatures, left, right, band_shape, min_matches)
        is_link = compute_exact_jaccard(shingle_sets, i, j) >= similarity.threshold
        i = i[is_link]
        j = j[is_link]
        copies = np.array(copies)
        n_links = np.bincount(i, copies[j], len(ids)) + np.bincount(
            j, copies[i], len(ids)
        )
        results = np.stack(
            [ids, ids[find_local_roots(len(ids), i, j)], n_links.astype(np.int64)],
            axis=1,
        )
        yield from results[n_links > 0].tolist()


def _compute_tile_links(
    texts: DataFrame, blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the local component ``root`` and ``n_links`` of each linked ``node`` in each tile."""
    assignments = prepare_text_join(
        blocks.withColumnRenamed("digest", "chosen"), 8 * size("meets")
    )
    sketch_fn = partial(_compute_sketches, similarity=similarity)
    sketches = map_texts(
        texts.join(assignments, "doc_id"),
        sketch_fn,
        f"{_SKETCH_SCHEMA}, shingles binary",
    )
    tiles = (
        sketches.filter(col("digest") == col("chosen"))
        .withColumn("other", explode("meets"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("low", "high", "doc_id", "block", "copies", "signature", "shingles")
    )
    sorted_tiles = repartition_for_fan_out(tiles, ["low", "high"]).sortWithinPartitions(
        "low", "high", "doc_id"
    )
    compare_fn = partial(_compare_tile_pairs, similarity=similarity)
    return materialize(
        map_rows(sorted_tiles, compare_fn, "node long, root long, n_links long")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``class_id`` and ``n_links``.

    Two documents are linked if their similarity meets the threshold. ``n_links`` counts a
    document's links, including exact duplicates, and ``class_id`` is the smallest id in its
    connected component. ``block_texts`` controls task size and does not affect the result.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is
    linked only to texts with the same words, so null and empty texts form one cluster. Rows with
    the same id count as one document, with one of their texts chosen deterministically. Rows with
    a null id are excluded. Other columns are ignored.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    sketches = materialize(
        map_texts(
            texts, partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    duplicate_groups = _group_exact_duplicates(sketches)
    representatives = duplicate_groups.filter(col("doc_id") == col("original"))
    representative_sketches = sketches.join(
        representatives, ["doc_id", "digest"], "left_semi"
    )
    members = _find_shared_buckets(representative_sketches, similarity)
    links = _compute_tile_links(
        texts, _assign_blocks(members, representatives, block_texts), similarity
    )
    roots = find_component_roots(links.filter(col("root") < col("node")))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clusters = link_counts.join(roots, "node", "left").withColumnRenamed(
        "node", "original"
    )
    return adaptive_skew_join(duplicate_groups, clusters, ["original"], "left").select(
        "doc_id",
        coalesce("root", "original").alias("class_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, plus any rows with a null id."""
    clusters = cluster_near_duplicates(docs, similarity)
    return exclude_documents(docs, clusters.filter(col("doc_id") != col("class_id")))
