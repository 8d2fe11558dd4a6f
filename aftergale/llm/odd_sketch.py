"""MinHash signatures, LSH band keys and odd sketches for estimating shingle set similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap per sample. Samples that
two sets share cancel in the XOR of their sketches, so all bits measure the symmetric difference.
This makes the estimate most precise at high similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from aftergale.llm import arrays

# Shingles are rehashed once per sample, so process them in chunks that fit in the CPU cache.
_SHINGLES_PER_PASS = 1 << 16


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures and odd sketches of a configurable size.

    With the defaults, a pair of similarity 0.75 shares no band with probability 2e-6, and one of
    0.8 with probability 5e-9.
    """

    bands: int = 48
    band_samples: int = 5
    sketch_bits: int = 1024
    # A candidate is rejected if its estimate lies this many standard errors below the threshold.
    margin: float = 5.0
    seed: int = 0

    @property
    def n_samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_samples

    def samples(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of MinHash samples per concatenated set, hashed with their column indices."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=self.n_samples, dtype=np.uint32) | 1
        min_hashes = np.zeros((self.n_samples, len(sizes)), np.uint32)
        non_empty = np.flatnonzero(sizes)
        offsets = arrays.lengths_to_offsets(sizes[non_empty])
        for chunk in arrays.slice_by_size(sizes[non_empty], _SHINGLES_PER_PASS):
            hashes = (
                shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint32)
                | 1
            )
            starts = offsets[chunk] - offsets[chunk.start]
            columns = non_empty[chunk]
            for row, multiplier in zip(min_hashes, multipliers):
                row[columns] = np.minimum.reduceat(hashes * multiplier, starts)
        return arrays.mix64(
            min_hashes.T | np.arange(self.n_samples, dtype=np.uint64) << 32
        )

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one key per set and band. Sets share a key if all samples in the band match."""
        by_band = samples.reshape(len(samples), self.bands, self.band_samples)
        return np.bitwise_xor.reduce(by_band, axis=2).astype(np.int64)

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        """Return each set's parity bitmap, packed into bytes."""
        bits = np.zeros((len(samples), self.sketch_bits), np.uint8)
        set_indices = np.arange(len(samples))
        for bit_indices in (samples % self.sketch_bits).T:
            bits[set_indices, bit_indices] ^= 1
        return np.packbits(bits, axis=1)

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to several others from their sketches."""
        hamming_distances = np.bitwise_count(
            sketch.view(np.uint64) ^ other_sketches.view(np.uint64)
        ).sum(axis=-1)
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def lowest_estimate(self, similarity: float) -> float:
        """Return a probabilistic lower bound on ``estimate`` for a pair of this similarity."""
        sampling_variance = similarity * (1 - similarity) / self.n_samples
        load_factor = 2 * self.n_samples * (1 - similarity) / self.sketch_bits
        collision_variance = (
            self.sketch_bits
            * (math.expm1(4 * load_factor) - 4 * load_factor)
            / (4 * self.n_samples) ** 2
        )
        return similarity - self.margin * math.sqrt(
            sampling_variance + collision_variance
        )
