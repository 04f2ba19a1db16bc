"""MinHash signatures of word shingles, with candidate pruning and exact Jaccard verification.

Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
sequences of `shingle_words` consecutive words, or one shingle of all its words if it has fewer.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickerloom.llm import batches

# A signature keeps one byte of each minimum, so different minima collide with probability 1/256.
NUM_HASHES = 256
COLLISION_PROBABILITY = 1 / 256
HASH_BATCH_SIZE = 32
# Number of shingles permuted per batch, small enough to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 1 << 16

Count = int | np.ndarray | Column

_MULTIPLIERS = np.random.RandomState(0).randint(
    0, 2**32, NUM_HASHES, np.uint32
) | np.uint32(1)


def _compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    values = shingles.astype(np.uint32)
    minima = np.zeros((len(sizes), NUM_HASHES), np.uint32)
    non_empty_rows = np.flatnonzero(sizes)
    for batch_slice in batches.iter_slices(sizes[non_empty_rows], SHINGLE_BATCH_SIZE):
        rows = non_empty_rows[batch_slice]
        batch, starts = (
            values[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        minima[rows] = np.array(
            [np.minimum.reduceat(batch * m, starts) for m in _MULTIPLIERS]
        ).T
    return ((minima * batches.HASH_MULTIPLIER) >> np.uint64(56)).astype(np.uint8)


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return batches.get_byte_buffers(signatures.cast(pa.large_binary()))[0].reshape(
        -1, NUM_HASHES
    )


@dataclass(frozen=True)
class MinHashSimilarity:
    """Two texts are near duplicates if their shingles' Jaccard similarity is at least `threshold`.

    A pair at the threshold shares no LSH band with probability at most `band_miss`. A candidate is
    pruned once its posterior probability of reaching the threshold is below `prune_miss`. Below a
    threshold of about 0.7 the bands get so short that unrelated texts collide in a huge corpus.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_miss: float = 2.5e-4
    prune_miss: float = 1e-4

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold lie in (0, 1]"
            )

    @property
    def match_rate(self) -> float:
        """The expected fraction of matching signature bytes for a pair at the threshold."""
        return self.threshold + (1 - self.threshold) * COLLISION_PROBABILITY

    @cached_property
    def band_rows(self) -> int:
        """The largest, and so most selective, band size whose miss rate is within `band_miss`."""
        miss_rates = {
            r: (1 - self.match_rate**r) ** (NUM_HASHES // r)
            for r in range(1, NUM_HASHES + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= self.band_miss
            ),
            default=1,
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matches a candidate needs after each hash batch to avoid pruning.

        Under a uniform prior, the posterior of the match rate after m matches in n hashes is a beta
        distribution, whose mass above a rate p equals P[Binomial(n + 1, p) <= m].
        """

        def compute_min_matches(n: int, p: float) -> int:
            pmf = (
                math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
            )
            return sum(cdf < self.prune_miss for cdf in accumulate(pmf))

        return [
            compute_min_matches(n, self.match_rate)
            for n in range(HASH_BATCH_SIZE, NUM_HASHES + 1, HASH_BATCH_SIZE)
        ]

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = batches.split_words(pc.ascii_lower(texts))
        return batches.hash_shingles(
            batches.hash_strings(words), offsets, self.shingle_words
        )

    def hashed_sets(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text."""
        hashes, offsets = self._shingles(texts)
        rows = np.split(hashes.view(np.int64), offsets[1:-1])
        return pa.array(list(map(np.unique, rows)), pa.list_(pa.int64()))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return an (n_shingles, signature) struct for each text."""
        shingles = self._shingles(texts)
        signatures = pa.array(
            [row.tobytes() for row in _compute_signatures(*shingles)], pa.binary()
        )
        fields = [pa.array(batches.count_distinct(*shingles)), signatures]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "signature"])

    def survivors(
        self, sketches: pa.StructArray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the sketch pairs (a, b) that pass sequential pruning.

        Uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Most pairs are pruned in one batch.
        """
        signatures = to_signature_matrix(sketches.field("signature"))
        sizes = sketches.field("n_shingles").to_numpy()
        passes_size_filter = self.reaches(
            np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        )
        candidates = np.flatnonzero(passes_size_filter)
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)), self.least_matches
        ):
            matches += np.count_nonzero(
                batch[a[candidates]] == batch[b[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(self, intersection_size: Count, union_size: Count) -> Count:
        """Check whether the Jaccard similarity meets the threshold, in exact integer arithmetic."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    def shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's full shingle set, as word tuples rather than hashes."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def are_alike(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return self.reaches(
            intersection_size, len(left) + len(right) - intersection_size
        )
