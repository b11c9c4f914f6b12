"""b-bit MinHash sketches of word shingles (Li and König, 2010).

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size produces
a single shingle of all its words, and a text without words produces none.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from commensa.llm import batches

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>, bands: array<long>>"

# Use the longest LSH bands that still match with at least this probability at the similarity threshold.
_BAND_MATCH_PROBABILITY = 1 / 3
_MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class MinHash:
    """Builds sketches for finding pairs with a Jaccard similarity of at least ``threshold``.

    LSH banding and the subsequent estimate from the low ``bits`` of each MinHash value each miss a pair exactly at the
    threshold with probability at most ``miss_rate``. This false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
            )
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8")

    @cached_property
    def band_rows(self) -> int:
        """The number of MinHash values per band."""
        return max(
            (
                n
                for n in range(1, _MAX_BAND_ROWS + 1)
                if self.threshold**n >= _BAND_MATCH_PROBABILITY
            ),
            default=1,
        )

    @cached_property
    def n_bands(self) -> int:
        """The number of bands needed to stay within ``miss_rate``."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def n_minima(self) -> int:
        """The number of MinHash values needed for all bands, rounded up to fill whole 64-bit signature words."""
        per_word = 64 // self.bits
        return per_word * math.ceil(self.band_rows * self.n_bands / per_word)

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        pmf = np.ones(1)
        for _ in range(self.n_minima):
            pmf = np.convolve(pmf, [1 - match_prob, match_prob])
        return self._corrected(
            int(np.searchsorted(np.cumsum(pmf), self.miss_rate)) - 0.5
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SKETCH_SCHEMA`` struct per text. Identical shingle sets have the same 128-bit ``digest``."""
        shingles, offsets = self.shingle_hashes(texts)
        minima = self._minima(shingles, offsets)
        halves = [
            batches.reduce_groups(np.add, values, offsets)
            for values in (shingles, batches.mix64(shingles))
        ]

        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        bands = (
            minima[:, : self.n_bands * self.band_rows]
            .reshape(len(texts), self.n_bands, -1)
            .sum(axis=2)
        )
        row_offsets = np.arange(len(texts) + 1)
        return batches.struct_array(
            n_shingles=np.diff(offsets),
            digest=batches.binary_array(
                16 * row_offsets, np.column_stack(halves).ravel()
            ),
            signature=batches.list_array(
                signatures.shape[1] * row_offsets, signatures.ravel().view(np.int64)
            ),
            bands=batches.list_array(
                self.n_bands * row_offsets, bands.ravel().view(np.int64)
            ),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise similarity of ``left`` and ``right`` signatures, corrected for random collisions."""
        diff_bits = (left[:, None, :] ^ right[None, :, :]).view(np.uint64)
        for power in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits | (diff_bits >> 2**power)
        n_mismatches = np.bitwise_count(
            diff_bits & np.uint64(self._lowest_bits % 2**64)
        ).sum(axis=2)
        return self._corrected(self.n_minima - n_mismatches)

    def estimate_pair(self, left: Column, right: Column) -> Column:
        """Compute ``estimate`` row by row for two signature columns."""

        def count_mismatches(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for power in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**power))
            return bit_count(diff_bits.bitwiseAND(self._lowest_bits))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, n: acc + n
        )
        return self._corrected(self.n_minima - n_mismatches)

    def shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of a text, for exact verification."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def are_similar(self, left: set, right: set) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold, using exact arithmetic."""
        overlap = len(left & right)
        cutoff = self.exact_threshold
        return (
            overlap > 0
            and overlap * cutoff.denominator
            >= (len(left) + len(right) - overlap) * cutoff.numerator
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, parsed from its decimal representation."""
        return Fraction(str(self.threshold))

    @property
    def _lowest_bits(self) -> int:
        """A signed 64-bit mask that selects the lowest bit of each packed MinHash value."""
        return -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)

    def _corrected(self, n_matches):
        collision_prob = 2.0**-self.bits
        return (n_matches / self.n_minima - collision_prob) / (1 - collision_prob)

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, and the offsets that delimit the texts."""
        data, offsets = batches.byte_view(pc.ascii_lower(texts))
        words = batches.find_words(data, offsets)
        hashes = batches.hash_spans(data, words.starts, words.ends)
        # Pad the end of each text so that short texts still produce a shingle.
        padding = self.shingle_words - 1
        padded = np.zeros(len(hashes) + padding * len(texts), np.uint64)
        padded[np.arange(len(hashes)) + padding * words.owners] = hashes

        text_ids, positions = batches.expand_counts(
            np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        )
        starts = words.bounds[text_ids] + padding * text_ids + positions
        shingles = np.uint64(0)
        for shift in range(self.shingle_words):
            shingles = batches.mix64(shingles + padded[starts + shift])
        _, is_duplicate = batches.flag_duplicates(shingles + text_ids.astype(np.uint64))
        return shingles[~is_duplicate], np.searchsorted(
            text_ids[~is_duplicate], np.arange(len(texts) + 1)
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash per text and permutation, rehashed so that its low bits are uniform."""
        seeds = batches.mix64(np.arange(self.n_minima, dtype=np.uint64))
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((len(offsets) - 1, self.n_minima), np.uint64)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            minima[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return batches.mix64(minima + seeds)
