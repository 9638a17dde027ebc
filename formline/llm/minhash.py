"""Task-local steps of the Jaccard join: MinHash sketching, candidate pruning and verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formline.llm.batches import sorted_distinct, split_words

# Chunk sizes for comparing signatures and shingle sets, respectively.
_TEXTS_PER_CHUNK = 128
_SHINGLES_PER_CHUNK = 2048


def _generate_odd_multipliers(count: int, seed: str, dtype: str) -> np.ndarray:
    """Generate pseudorandom odd multipliers, reproducible across machines and NumPy versions."""
    random_bytes = hashlib.shake_128(seed.encode()).digest(
        count * np.dtype(dtype).itemsize
    )
    return np.frombuffer(random_bytes, dtype) | 1


def posterior_tail_probability(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior probability that a pair's similarity is at least ``threshold``.

    Each MinHash value matches with a probability equal to the similarity. Under a uniform prior
    the posterior is Beta(matches + 1, compared - matches + 1), whose tail is a binomial sum.
    """
    n = compared + 1
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    ``tolerance`` bounds the LSH false negative rate for a pair exactly at the threshold, and is
    also the posterior probability below which a candidate is pruned. ``step`` is the number of
    MinHash values compared between pruning checks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 160
    step: int = 32
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if (1 - self.threshold) ** self.n_hashes > self.tolerance:
            raise ValueError("This threshold and tolerance need more hashes")

    @property
    def band_shape(self) -> tuple[int, int]:
        """The LSH (bands, rows per band), using the longest bands that satisfy the tolerance."""
        shapes = [(self.n_hashes // rows, rows) for rows in range(self.n_hashes, 0, -1)]
        return next(
            (b, r) for b, r in shapes if (1 - self.threshold**r) ** b <= self.tolerance
        )

    def fewest_matches(self) -> dict[int, int]:
        """Map each number of values compared to the minimum matches needed to avoid pruning."""

        def compute_min_matches(compared: int) -> int:
            posteriors = (
                posterior_tail_probability(self.threshold, m, compared)
                for m in range(compared)
            )
            return sum(posterior < self.tolerance for posterior in posteriors)

        return {
            n: compute_min_matches(n)
            for n in [*range(self.step, self.n_hashes, self.step), self.n_hashes]
        }


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad after each text so a short text's shingle does not include words from the next.
    padded = np.zeros(len(words.rows) + shingle_words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.rows)) + shingle_words * words.rows] = hashes[
        words.codes
    ]
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset, factor in enumerate(
        _generate_odd_multipliers(shingle_words, "shingle", "<u8")
    ):
        shingles += padded[offset : offset + len(shingles)] * factor
    n_words = np.bincount(words.rows, minlength=len(texts))
    starts = np.cumsum(n_words + shingle_words) - n_words - shingle_words
    stops = starts + np.maximum(n_words - shingle_words + 1, 1)
    return [sorted_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]


def compute_signatures(sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return one MinHash signature per set, keeping the low 16 bits of its ``n_hashes`` minima."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.empty((n_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for row, factor in zip(
        minima, _generate_odd_multipliers(n_hashes, "minhash", "<u4")
    ):
        np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts, out=row)
    return np.ascontiguousarray(minima.T.astype("<u2"))


def find_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    band_shape: tuple[int, int],
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Find the signature pairs that share an LSH band and pass every posterior pruning check.

    ``left`` and ``right`` are row indices into ``signatures``. If ``right`` is None, pairs are
    formed within ``left``.
    """
    bands, rows = band_shape
    banded = signatures[:, : bands * rows].reshape(len(signatures), bands, rows)
    band_keys = banded @ _generate_odd_multipliers(rows, "band", "<u8")
    others = left if right is None else right
    candidates = []
    for start in range(0, len(left), _TEXTS_PER_CHUNK):
        chunk = left[start : start + _TEXTS_PER_CHUNK]
        shares_band = (band_keys[chunk, None] == band_keys[None, others]).any(axis=2)
        i, j = np.nonzero(
            shares_band & (chunk[:, None] < others) if right is None else shares_band
        )
        i, j, matches, offset = chunk[i], others[j], np.zeros(len(i), np.int64), 0
        for compared, required in min_matches.items():
            matches += (
                signatures[i, offset:compared] == signatures[j, offset:compared]
            ).sum(axis=1)
            keep_mask = matches >= required
            i = i[keep_mask]
            j = j[keep_mask]
            matches = matches[keep_mask]
            offset = compared
        candidates.append(np.stack([i, j]))
    return tuple(np.concatenate(candidates, axis=1))


def _overlap_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of binary incidence matrices.

    Only shingles shared by multiple sets are counted, so the diagonal does not give set sizes.
    """
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _SHINGLES_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_CHUNK)
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_CHUNK, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def compute_exact_jaccard(
    sets: Sequence[np.ndarray], i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute each pair's Jaccard similarity, using the overlap matrix if there are many pairs."""
    if len(i) <= 4 * len(sets):
        overlaps = [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in zip(i, j)
        ]
    else:
        overlaps = _overlap_matrix(sets)[i, j]
    sizes = np.array(list(map(len, sets)))
    return np.divide(overlaps, sizes[i] + sizes[j] - overlaps)
