"""Vectorized NumPy operations on Arrow text batches: word splitting, hashing and per-text aggregation.

A kernel receives about a megabyte of text at a time, or one longer text, so memory use is independent of batch size.
"""

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ranges within concatenated texts. The spans of text ``i`` have indices ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to chunks of non-null texts."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.concat_arrays(
                [kernel(texts[rows]) for rows in chunks(texts, chunk_bytes)]
            )
            for texts in batches
        )
        release_memory()

    return apply_kernel


def evaluate_once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark ``udf`` as nondeterministic so the optimizer does not inline it into later filters and re-evaluate it."""
    return udf.asNondeterministic()


def release_memory() -> None:
    """Return freed memory to the OS at the end of a task. An idle worker would hold it while the executor needs it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = byte_view(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or lie between tab and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_unicode_letter(char_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters in any script."""
    return np.strings.isalpha(
        np.arange(char_codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    )[char_codes]


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask`` that do not cross text boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[offsets] = True
    before = np.insert(mask, 0, False)
    after = np.append(mask, False)
    starts = np.flatnonzero(after & (is_boundary | ~before))
    ends = np.flatnonzero(before & (is_boundary | ~after))
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the spans of whitespace-delimited words."""
    return find_runs(~is_white_space(data), offsets)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given ``counts[i]`` items in group ``i``."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce ``values`` between consecutive ``offsets``, which must cover the whole array. An empty group gives 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty] = reduced
    return result


def flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[match_indices]] = True
    return is_duplicated, is_redundant


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def make_block_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Create a function of ``(positions, lengths)`` that reads up to eight bytes at each as a little-endian integer."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return (
        lambda positions, lengths: blocks[positions]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    read = make_block_reader(data)
    lengths = ends - starts
    hashes = mix64(read(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids, block_indices = expand_counts(n_extra_blocks)
    span_ids = long_spans[span_ids]
    offsets = 8 * (block_indices + 1)
    block_hashes = mix64(
        mix64(read(starts[span_ids] + offsets, lengths[span_ids] - offsets))
        + offsets.astype(np.uint64)
    )
    hashes[long_spans] += reduce_groups(
        np.add, block_hashes, counts_to_offsets(n_extra_blocks)
    )
    return hashes


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
