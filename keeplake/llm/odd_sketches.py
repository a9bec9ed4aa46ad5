"""Compute shingle sets, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", WWW 2014) flips one bit per MinHash sample. Samples that two sets share cancel in the XOR
of their sketches, so its population count depends only on the differing samples. The estimate is
therefore most accurate at high similarities, where it matters for deduplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from keeplake.llm.arrays import (
    enumerate_groups,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    run_starts,
)
from keeplake.llm.words import LOWER_CASE, Words

# Probability that a pair at the threshold shares no band. It is far lower for more similar pairs.
_MISS_PROBABILITY = 1e-6

# Reject a pair only if its Hamming distance is this many standard deviations above expected.
_DEVIATIONS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of
    at least ``percent``. A lower threshold needs more ``samples`` or fewer ``band_samples``.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 384
    band_samples: int = 6
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(f"not a usable similarity: {self}")
        if self.bands * self.band_samples > self.samples:
            raise ValueError(
                f"{self.bands} bands are needed, for which {self} has too few samples"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_samples
        return (
            math.ceil(math.log(_MISS_PROBABILITY, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def max_odd_bits(self) -> int:
        """The maximum Hamming distance expected between the sketches of two near-duplicates."""
        threshold = self.percent / 100
        n_bits = self.sketch_bits
        flips = 2 * self.samples * (1 - threshold)
        decay = (1 - 2 / n_bits) ** flips
        sampling_variance = 4 * self.samples * threshold * (1 - threshold) * decay**2
        collision_variance = (
            n_bits
            * (1 + (n_bits - 1) * (1 - 4 / n_bits) ** flips - n_bits * decay**2)
            / 4
        )
        stddev = math.sqrt(sampling_variance + max(0.0, collision_variance))
        return math.ceil(n_bits * (1 - decay) / 2 + _DEVIATIONS * (stddev + 1))

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        decay = np.maximum(1 - 2 * distances / self.sketch_bits, 1 / self.sketch_bits)
        return np.maximum(0, 1 + self.sketch_bits / (4 * self.samples) * np.log(decay))


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
    words = Words(texts, LOWER_CASE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_ids, positions = enumerate_groups(counts)
    first_words = words.offsets[text_ids] + positions
    shingles = words.sequence_hashes(first_words, first_words + widths[text_ids])
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = run_starts(text_ids, shingles)
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def minhash_samples(
    shingles: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute MinHash signatures using ``n_samples`` permutations. Empty sets get all zeros."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    min_hashes = np.empty((n_samples, len(starts)), np.uint32)
    for row, multiplier in zip(
        min_hashes, odd_multipliers(n_samples).astype(np.uint32)
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    samples = np.zeros((len(is_nonempty), n_samples), np.uint64)
    # Salt each sample by permutation so equal values from different permutations don't collide.
    samples[is_nonempty] = mix64(min_hashes.T + odd_multipliers(n_samples))
    return samples


def band_keys(samples: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return one LSH bucket key per band for each set."""
    banded = samples[:, : similarity.bands * similarity.band_samples]
    return banded.reshape(len(samples), similarity.bands, -1).sum(axis=2).view(np.int64)


def odd_sketches(samples: np.ndarray, n_bits: int) -> np.ndarray:
    """Return each set's sketch as 64-bit words; each bit is the parity of a bin's sample count."""
    bins = (samples % np.uint64(n_bits)).view(np.int64) + n_bits * np.arange(
        len(samples)
    )[:, None]
    parity = (
        np.bincount(bins.ravel(), minlength=len(samples) * n_bits).astype(np.uint8) & 1
    )
    return np.packbits(parity).view(np.int64).reshape(len(samples), -1)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance (XOR population count) between corresponding sketches."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
