"""MinHash sketches of genome k-mers, computed with NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from commensa.schemas import BINARY, DOUBLE, LONG, make_schema

# The lowest 512 hashes estimate a Jaccard index with a standard error of at most 0.022.
SKETCH_SIZE = 512
# Genomes with similarity s share at least one LSH band with probability 1 - (1 - s^4)^36: over 99% for s >= 0.6.
N_BANDS, HASHES_PER_BAND = 36, 4

_SKETCH_SCHEMA = make_schema(sketch=BINARY, bands=ArrayType(LONG))
_PADDING = np.iinfo(np.uint32).max
# Intermediate arrays are many times larger than the input, so process it in chunks to bound memory usage.
_PAIRS_PER_CHUNK = 256
_KMERS_PER_CHUNK = 1 << 16


def sketch_genome(bases: Column | str, word_length: int) -> Column:
    """Return a struct of the fixed-size ``sketch`` and LSH ``bands`` (empty if no k-mers) for uppercase bases."""

    @arrow_udf(_SKETCH_SCHEMA)
    def sketch_batch(genomes: pa.Array) -> pa.Array:
        sketches, bands = [], []
        for genome in genomes:
            hashes = _hash_canonical_kmers(genome.as_py(), word_length)
            sketches.append(_bottom_k_sketch(hashes))
            bands.append(_compute_lsh_bands(hashes))
        columns = [
            pa.array(sketches, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, _SKETCH_SCHEMA.names)

    return sketch_batch(bases)


def sketch_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard index as the fraction of the union's bottom-k hashes present in both sketches."""

    @arrow_udf(DOUBLE)
    def compare(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        return pa.array(_estimate_jaccard(firsts, seconds))

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate each pair twice.
    return compare.asNondeterministic()(first, second)


def _estimate_jaccard(firsts: pa.Array, seconds: pa.Array) -> np.ndarray:
    similarities = np.zeros(len(firsts))
    for chunk in (
        slice(start, start + _PAIRS_PER_CHUNK)
        for start in range(0, len(similarities), _PAIRS_PER_CHUNK)
    ):
        buffers = (
            b"".join(sketches[chunk].to_numpy(zero_copy_only=False))
            for sketches in (firsts, seconds)
        )
        merged = np.hstack(
            [
                np.frombuffer(buffer, np.uint32).reshape(-1, SKETCH_SIZE)
                for buffer in buffers
            ]
        )
        merged.sort(axis=1)
        is_valid = merged[:, 1:] != _PADDING
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        n_distinct = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int16)
        n_shared = (is_valid & is_duplicate & (n_distinct <= SKETCH_SIZE)).sum(axis=1)
        similarities[chunk] = n_shared / np.minimum(n_distinct[:, -1], SKETCH_SIZE)
    return similarities


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_canonical_kmers(bases: bytes, word_length: int) -> np.ndarray:
    """Return the sorted, distinct k-mer hashes, treating a k-mer and its reverse complement as equal."""
    starts = range(0, len(bases) + 1, _KMERS_PER_CHUNK)
    chunk_length = _KMERS_PER_CHUNK + word_length - 1
    hashes = np.concatenate(
        [
            _hash_chunk_kmers(bases[start : start + chunk_length], word_length)
            for start in starts
        ]
    )
    hashes.sort()
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _hash_chunk_kmers(bases: bytes, word_length: int) -> np.ndarray:
    base_to_code = np.full(256, 4, np.uint8)
    base_to_code[list(b"ACGT")] = range(4)
    codes = base_to_code[np.frombuffer(bases, np.uint8)]
    n_kmers = max(len(codes) - word_length + 1, 0)
    n_ambiguous = np.concatenate(([0], np.cumsum(codes == 4)))
    two_bit_codes = (codes & 3).astype(np.uint64)
    forward = np.zeros(n_kmers, np.uint64)
    reverse = np.zeros(n_kmers, np.uint64)
    for offset in range(word_length):
        base_bits = two_bit_codes[offset : offset + n_kmers]
        forward = (forward << np.uint64(2)) | base_bits
        reverse |= (base_bits ^ np.uint64(3)) << np.uint64(2 * offset)
    kmers = np.minimum(forward, reverse)[
        n_ambiguous[word_length : word_length + n_kmers] == n_ambiguous[:n_kmers]
    ]
    return (_splitmix64(kmers + np.uint64(1)) % np.uint64(_PADDING)).astype(np.uint32)


def _bottom_k_sketch(hashes: np.ndarray) -> bytes:
    return hashes[:SKETCH_SIZE].tobytes().ljust(SKETCH_SIZE * hashes.itemsize, b"\xff")


def _compute_lsh_bands(hashes: np.ndarray) -> np.ndarray:
    """Compute LSH band keys, using the successor of each evenly spaced point on the hash ring as a MinHash."""
    if not len(hashes):
        return np.empty(0, np.int64)
    ring_points = np.linspace(
        0, _PADDING, N_BANDS * HASHES_PER_BAND, endpoint=False
    ).astype(np.uint32)
    bands = np.arange(N_BANDS, dtype=np.uint64)
    for min_hashes in hashes[
        np.searchsorted(hashes, ring_points) % len(hashes)
    ].reshape(HASHES_PER_BAND, N_BANDS):
        bands = _splitmix64(bands + np.uint64(1)) ^ min_hashes
    return bands.view(np.int64)
