"""Compute shingle sets, MinHash samples, LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham) flips one pseudo-random bit for each sample. Samples
that two sets share cancel in the XOR of their sketches, so its population count measures only
their differences. That makes 128 bytes nearly as precise as all 512 samples for similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lullcast.llm.arrays import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    hash_spans,
    splitmix64_mix,
    iter_slices,
    segment_indices,
)

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

# Probability that a pair exactly at the similarity threshold shares no band.
_FALSE_NEGATIVE_RATE = 1e-6
# Tolerance, in standard deviations, above the expected sketch distance for such a pair.
_SKETCH_MARGIN = 5.5
_SHINGLES_PER_STEP = 256

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SEEDS = splitmix64_mix(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
# Multiplying by an odd number permutes the odd 32-bit numbers.
_PERMUTATIONS = _SEEDS.astype(np.uint32) | 1


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: sets are candidates if all `rows` samples match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float) -> "Banding":
        """Return the most selective banding with a false negative rate <= 1e-6 at `similarity`."""
        for rows in range(8, 0, -1):
            band_miss_rate = max(1 - similarity**rows, _FALSE_NEGATIVE_RATE)
            bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log(band_miss_rate))
            if bands * rows <= NUM_PERMUTATIONS:
                return cls(bands, rows)
        raise ValueError(
            f"a similarity of {similarity} is too low to be found reliably"
        )

    def buckets(self, samples: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit bucket ID per set and band. Bands do not share buckets."""
        band_samples = samples[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        return band_samples.sum(axis=2).view(np.int64)


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `words_per_shingle` words produces a single shingle, and one with no words an empty set.
    """
    return [
        shingles
        for chunk in iter_slices(texts)
        for shingles in _compute_shingle_sets(chunk, words_per_shingle)
    ]


def compute_minhash_samples(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed to 64 bits with the latter's seed."""
    min_hashes = np.full(
        (len(shingle_sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(min_hashes, shingle_sets):
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
            permuted = odd_hashes[start : start + _SHINGLES_PER_STEP] * _PERMUTATIONS
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return splitmix64_mix(min_hashes + _SEEDS)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return each set's odd sketch: the sample count parity per bin, packed into 64-bit words."""
    bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    )
    return (
        np.packbits(parities).view(np.uint64).reshape(len(samples), SKETCH_BITS // 64)
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)


def estimate_jaccard_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from Hamming distances; 0 if at least half the bits differ."""
    bit_correlation = np.maximum(1 - 2 * distances / SKETCH_BITS, 1e-9)
    return np.maximum(
        1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(bit_correlation), 0
    )


def similarity_estimate_cutoff(similarity: float) -> float:
    """Return the estimate below which a pair can be assumed not to reach `similarity`.

    The estimate has two sources of variance: the number of MinHash samples that differ, and
    collisions that cancel their bit flips. The latter is the variance of the number of odd bins.
    """
    scaled_load = 4 * 2 * NUM_PERMUTATIONS * (1 - similarity) / SKETCH_BITS
    sampling_variance = similarity * (1 - similarity) / NUM_PERMUTATIONS
    collision_variance = (
        SKETCH_BITS
        * (math.exp(scaled_load) - 1 - scaled_load)
        / (16 * NUM_PERMUTATIONS**2)
    )
    return (
        similarity
        - _SKETCH_MARGIN * math.sqrt(sampling_variance + collision_variance)
        - 4 / NUM_PERMUTATIONS
    )


def _compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    text_bytes, text_offsets = to_bytes_and_offsets(padded_texts)
    word_boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[text_bytes], prepend=False))
    starts = word_boundaries[::2]
    stops = word_boundaries[1::2]
    word_hashes = hash_spans(text_bytes, starts, stops - starts)

    word_offsets = np.searchsorted(starts, text_offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - words_per_shingle + 1, n_words > 0)
    text_indices, positions = segment_indices(n_shingles)
    shingle_starts = word_offsets[text_indices] + positions
    available_words = n_words[text_indices]
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(words_per_shingle):
        shingles = splitmix64_mix(
            shingles
            + word_hashes.take(shingle_starts + offset, mode="clip")
            * (offset < available_words)
        )

    shingle_sets = []
    for hashes in np.split(shingles, sizes_to_offsets(n_shingles)[1:-1]):
        hashes.sort()
        shingle_sets.append(
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        )
    return shingle_sets
