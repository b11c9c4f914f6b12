"""Tests for peak memory usage when sketching and comparing genomes. The genome and sketches are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from commensa.functions import sketches
from tests.support import dna


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_jaccard_estimation_of_full_batch_uses_under_8_mb():
    hashes = np.arange(sketches.SKETCH_SIZE, dtype=np.uint32)
    left_sketches, right_sketches = (
        pa.array([(hashes + n % 2 * shift).tobytes() for n in range(10_000)])
        for shift in (0, 128)
    )

    similarities, peak_bytes = measure_peak_memory(
        sketches._estimate_jaccard, left_sketches, right_sketches
    )

    assert similarities.tolist() == [1.0, 0.75] * 5000 and peak_bytes < 8e6


def test_long_genome_is_hashed_in_chunks_without_losing_kmers():
    bases = dna.random_bases(random.Random(1), 1_000_000).encode()

    hashes, peak_bytes = measure_peak_memory(sketches._hash_canonical_kmers, bases, 21)

    assert peak_bytes < 16 * len(bases)
    assert np.array_equal(hashes, np.unique(sketches._hash_chunk_kmers(bases, 21)))
