"""Exact substring deduplication with a sparse, range-partitioned suffix array.

A *window* is a substring of ``min_length`` bytes. Sorting one suffix per window would shuffle each byte of the corpus
``min_length`` times, so a single suffix represents a *run* of consecutive windows:

1. A window's *minimizer* (``lead``) is its lowest-hashing substring of one third its length. Identical windows have the
   same minimizer at the same offset, and adjacent windows usually share one. Only suffixes that start at a minimizer
   are sorted, each with the *piece* of text that its run covers. Suffixes whose minimizer is unique in the corpus
   cannot match and are filtered out. Duplicate pieces within a scan batch are resolved locally.
2. Suffixes are range-partitioned by minimizer and then by position, using sampled boundaries. This avoids skew: a
   minimizer that covers a third of the corpus is spread over a third of the tasks. Tasks process fixed-size buckets.
3. Each bucket is sorted by multikey quicksort on the raw bytes, which groups identical windows together.
4. Only a bucket's first and last minimizers can also appear in another bucket. Their remaining windows are compared
   across bucket boundaries, with at most one copy of each distinct window per bucket.

Hashes are only used to prune candidates; every removal is verified by a byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    rank,
    shiftright,
    substring,
    when,
)

from commensa.llm import batches
from commensa.llm.documents import (
    Key,
    join_results,
    document_key,
    alias_columns,
    text_or_empty,
)
from commensa.llm.multikey import multikey_ranks
from commensa.schemas import require_columns

BUCKET_ROWS = 16_384
MAX_LENGTH = 65_535

_TILE_BYTES = 1 << 16
_SCAN_BYTES = 4 << 20
# A byte span is packed into one integer, with its start in the high 32 bits and its end in the low 32 bits.
_HALF_BITS = 32
_LOWER_HALF_MASK = (1 << _HALF_BITS) - 1

# A negative ``run`` is the bitwise complement of a span that is already known to be a duplicate.
_MINIMIZERS_SCHEMA = (
    "doc long, variant int, lead_hash long, run long, seen_again boolean"
)
_MATCHES_SCHEMA = "doc long, variant int, span long, unsettled binary"
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class _WindowLayout:
    """Sizes derived from the window length. A run packs its start, minimizer offset and window count into one integer."""

    window: int

    @property
    def lead(self) -> int:
        return max(1, self.window // 3)

    @property
    def field_bits(self) -> int:
        return self.window.bit_length()

    @property
    def field(self) -> int:
        return (1 << self.field_bits) - 1


class _Suffixes(NamedTuple):
    """Parallel arrays holding each suffix's document key, its run of windows and the buffer offset of its piece."""

    docs: np.ndarray
    variants: np.ndarray
    starts: np.ndarray
    lead_offsets: np.ndarray
    n_windows: np.ndarray
    pieces: np.ndarray

    def take(self, rows: np.ndarray) -> "_Suffixes":
        return _Suffixes(*(column[rows] for column in self))

    def places(self) -> np.ndarray:
        """Return sort keys that order the runs by their start position in the corpus."""
        _, doc_ranks = np.unique(self.docs, return_inverse=True)
        _, key_ranks = np.unique(
            (doc_ranks << _HALF_BITS) + self.variants, return_inverse=True
        )
        return (key_ranks << _HALF_BITS) + self.starts


def remove_repeats(
    docs: DataFrame, min_length: int = 100, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a ``min_length``-byte substring that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or a smaller offset in the same text. Substrings may overlap, never
    cross document boundaries, and are matched against the original input. Adds the following columns:

    - ``n_bytes``: the length of the text in bytes.
    - ``removed_spans``: the maximal removed ranges, as byte offsets ``start`` (inclusive) and ``stop`` (exclusive).
    - ``kept_bytes``: the remaining bytes.
    - ``kept_text``: the remaining text, without any partially removed characters. Null texts stay null.

    Duplicate rows count as one document and do not match each other. Different texts with one id are ordered by hash.
    ``docs`` is read twice and must produce the same batches on task retry, so it should be a materialized table.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    if not 1 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must lie between 1 and {MAX_LENGTH}")
    shape = _WindowLayout(min_length)
    key = document_key()
    if docs.groupBy(key["doc"]).count().filter(col("count") > 1).isEmpty():
        # Unique ids need no hash to disambiguate them, and the constant zero used instead is free to shuffle.
        del key["variant"]
    minimizer_offset = (
        shiftright("run", shape.field_bits).bitwiseAND(shape.field).cast("int")
    )
    minimizer = substring("piece", minimizer_offset + 1, shape.lead)
    matches = (
        _find_shared_suffixes(docs.select("doc_id", "text"), key, shape)
        .repartitionByRange(minimizer, "doc", "run")
        # Break ties deterministically so that a retried task produces the same buckets.
        .sortWithinPartitions(minimizer, "doc", "run", "variant")
        .mapInArrow(
            partial(_sort_buckets, shape=shape, bucket_rows=bucket_rows),
            _MATCHES_SCHEMA,
        )
    )
    duplicate_spans = (
        _compare_across_boundaries(matches)
        .groupBy(*key)
        .agg(collect_set("span").alias("spans"))
    )
    deduplicated = join_results(
        docs,
        duplicate_spans,
        key,
        lambda result: {"removed_spans": _remove_spans(result["spans"])},
    )
    return deduplicated.withColumns(_build_output_columns(col("removed_spans")))


def _find_shared_suffixes(
    texts: DataFrame, key: Key, shape: _WindowLayout
) -> DataFrame:
    """Return runs with a non-unique minimizer and their ``piece``, which is null for spans resolved during the scan."""
    columns = {
        "doc": key["doc"],
        "variant": key.get("variant", lit(0)),
        "content": text_or_empty().cast("binary"),
    }
    minimizers = texts.select(*alias_columns(columns)).mapInArrow(
        partial(_find_minimizers, shape=shape), _MINIMIZERS_SCHEMA
    )
    candidate_runs = (
        minimizers.withColumn(
            "n_batches", count("*").over(Window.partitionBy("lead_hash"))
        )
        .filter(col("seen_again") | (col("n_batches") > 1))
        .groupBy(*key)
        .agg(collect_set("run").alias("runs"))
    )
    runs = join_results(
        texts,
        candidate_runs,
        key,
        lambda result: {**columns, "runs": result["runs"]},
        "inner",
    )
    start = shiftright("run", 2 * shape.field_bits).cast("int")
    piece = substring(
        "content",
        start + 1,
        col("run").bitwiseAND(shape.field).cast("int") + shape.window - 1,
    )
    runs = runs.select(*columns, explode("runs").alias("run"))
    return runs.select(
        "doc", "variant", "run", when(col("run") >= 0, piece).alias("piece")
    )


def _find_minimizers(
    texts: Iterator[pa.RecordBatch], shape: _WindowLayout
) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        for chunk in batches.chunks(batch["content"], _SCAN_BYTES):
            yield from _find_batch_minimizers(batch[chunk], shape)


def _find_batch_minimizers(
    batch: pa.RecordBatch, shape: _WindowLayout
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows. To avoid hot keys, only one occurrence of each minimizer keeps its hash."""
    data, offsets = batches.byte_view(batch["content"])
    tile_runs = [
        _find_runs_in_tile(data, offsets, start, shape)
        for start in range(0, len(data) - shape.window + 1, _TILE_BYTES)
    ]
    if not tile_runs:
        return
    hashes, text_idx, piece_offsets, minimizer_offsets, n_windows = map(
        np.concatenate, zip(*tile_runs)
    )
    docs, variants = (batch[name].to_numpy()[text_idx] for name in ("doc", "variant"))
    suffixes = _Suffixes(
        docs,
        variants,
        piece_offsets - offsets[text_idx],
        minimizer_offsets,
        n_windows,
        piece_offsets,
    )

    def build_batch(docs, variants, hashes, runs, has_duplicate) -> pa.RecordBatch:
        # A 48-bit hash keeps false positives rare, even with trillions of minimizers.
        columns = [
            docs,
            variants,
            (hashes >> 16 << 16).view(np.int64),
            runs,
            has_duplicate,
        ]
        return pa.record_batch(
            columns, names=["doc", "variant", "lead_hash", "run", "seen_again"]
        )

    has_duplicate, _ = batches.flag_duplicates(hashes)
    candidates = suffixes.take(has_duplicate)
    duplicate_idx, _ = _find_duplicate_pieces(
        data,
        candidates,
        np.unique(hashes[has_duplicate], return_inverse=True)[1],
        shape,
    )
    docs, variants, spans = _covered_spans(candidates.take(duplicate_idx), shape)
    yield build_batch(
        docs,
        variants,
        batches.mix64(docs.view(np.uint64)),
        ~spans,
        np.ones(len(spans), bool),
    )

    remaining_idx = np.delete(
        np.arange(len(hashes)), np.flatnonzero(has_duplicate)[duplicate_idx]
    )
    suffixes, hashes = suffixes.take(remaining_idx), hashes[remaining_idx]
    _, is_redundant = batches.flag_duplicates(hashes)
    hashes[is_redundant] = batches.mix64(suffixes.docs[is_redundant].view(np.uint64))
    runs = (
        ((suffixes.starts << shape.field_bits) | suffixes.lead_offsets)
        << shape.field_bits
    ) | suffixes.n_windows
    yield build_batch(
        suffixes.docs, suffixes.variants, hashes, runs, has_duplicate[remaining_idx]
    )


def _find_runs_in_tile(
    data: np.ndarray, offsets: np.ndarray, tile_start: int, shape: _WindowLayout
) -> tuple[np.ndarray, ...]:
    """Return (minimizer hash, text index, buffer offset, minimizer offset, window count) for runs starting in a tile."""
    tile = data[tile_start : tile_start + _TILE_BYTES + shape.window - 1].astype(
        np.uint64
    )
    hashes = batches.mix64(
        _sliding_reduce(
            lambda left, right: (left ^ (left >> 29)) * batches.GOLDEN_GAMMA + right,
            tile,
            shape.lead,
        )
    )
    indexed_hashes = (hashes >> _HALF_BITS << _HALF_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_minima = _sliding_reduce(
        np.minimum, indexed_hashes, shape.window - shape.lead + 1
    )

    starts = np.flatnonzero(np.insert(window_minima[1:] != window_minima[:-1], 0, True))
    minimizer_idx = (window_minima[starts] & np.uint64(_LOWER_HALF_MASK)).astype(
        np.int64
    )
    text_idx = np.searchsorted(offsets, tile_start + minimizer_idx, "right") - 1
    # Clip each run to the windows that lie entirely within the minimizer's text.
    stops = np.minimum(
        tile_start + np.append(starts[1:], len(window_minima)),
        offsets[text_idx + 1] - shape.window + 1,
    )
    starts = np.maximum(tile_start + starts, offsets[text_idx])
    columns = (
        batches.mix64(hashes[minimizer_idx]),
        text_idx,
        starts,
        tile_start + minimizer_idx - starts,
        stops - starts,
    )
    return tuple(column[stops > starts] for column in columns)


def _sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sort_buckets(
    rows: Iterator[pa.RecordBatch], shape: _WindowLayout, bucket_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        known_duplicates = batch.filter(batch["piece"].is_null())
        suffixes = batch.drop_null()
        yield _build_matches_batch(
            known_duplicates["doc"],
            known_duplicates["variant"],
            ~known_duplicates["run"].to_numpy(),
        )
        for start in range(0, suffixes.num_rows, bucket_rows):
            yield from _sort_bucket(suffixes.slice(start, bucket_rows), shape)


def _sort_bucket(
    bucket: pa.RecordBatch, shape: _WindowLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket's duplicate spans, and the ``unsettled`` boundary windows that need a cross-bucket comparison."""
    data, offsets = batches.byte_view(bucket["piece"])
    docs, variants, runs = (
        bucket[name].to_numpy() for name in ("doc", "variant", "run")
    )
    run_fields = (
        runs >> 2 * shape.field_bits,
        (runs >> shape.field_bits) & shape.field,
        runs & shape.field,
    )
    suffixes = _Suffixes(docs, variants, *run_fields, offsets[:-1])

    minimizer_ranks = multikey_ranks(
        data, suffixes.pieces + suffixes.lead_offsets, shape.lead, np.zeros_like(runs)
    )
    duplicate_idx, suffix_idx = _find_duplicate_pieces(
        data, suffixes, minimizer_ranks, shape
    )
    yield _build_matches_batch(*_covered_spans(suffixes.take(duplicate_idx), shape))

    # Compare the remaining runs window by window if their minimizer recurs in this bucket or may in an adjacent one.
    at_boundary = (minimizer_ranks == 0) | (minimizer_ranks == minimizer_ranks.max())
    suffix_idx = suffix_idx[
        batches.flag_duplicates(minimizer_ranks[suffix_idx])[0]
        | at_boundary[suffix_idx]
    ]
    run_idx, shifts = batches.expand_counts(suffixes.n_windows[suffix_idx])
    suffix_idx = suffix_idx[run_idx]
    docs, variants, starts, minimizer_offsets, _, piece_offsets = suffixes.take(
        suffix_idx
    )
    windows = _Suffixes(
        docs,
        variants,
        starts + shifts,
        minimizer_offsets - shifts,
        np.ones_like(shifts),
        piece_offsets + shifts,
    )
    ranks = multikey_ranks(
        data,
        windows.pieces,
        shape.window,
        (minimizer_ranks[suffix_idx] << shape.field_bits) | windows.lead_offsets,
    )
    duplicate_idx, first_idx = _find_repeats_and_first_occurrences(
        ranks, suffixes.places()[suffix_idx] + shifts
    )
    yield _build_matches_batch(*_covered_spans(windows.take(duplicate_idx), shape))

    unresolved = windows.take(first_idx[at_boundary[suffix_idx[first_idx]]])
    contents = sliding_window_view(data, shape.window)[unresolved.pieces]
    unresolved_bytes = batches.binary_array(
        shape.window * np.arange(len(contents) + 1), contents.ravel()
    )
    yield _build_matches_batch(
        unresolved.docs,
        unresolved.variants,
        (unresolved.starts << _HALF_BITS) + unresolved.starts + shape.window,
        unresolved_bytes,
    )


def _find_duplicate_pieces(
    data: np.ndarray,
    suffixes: _Suffixes,
    minimizer_ranks: np.ndarray,
    shape: _WindowLayout,
) -> tuple[np.ndarray, ...]:
    """Return indices of duplicate pieces and first occurrences, resolving long repeats without per-window comparisons."""
    group_keys = (
        ((minimizer_ranks << shape.field_bits) | suffixes.lead_offsets)
        << shape.field_bits
    ) | suffixes.n_windows
    ranks = multikey_ranks(
        data, suffixes.pieces, suffixes.n_windows + shape.window - 1, group_keys
    )
    return _find_repeats_and_first_occurrences(ranks, suffixes.places())


def _find_repeats_and_first_occurrences(
    ranks: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of strings that also occur earlier, and of one first occurrence per distinct string."""
    min_positions = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, ranks, positions)
    is_duplicate = positions > min_positions[ranks]
    first_idx = np.flatnonzero(~is_duplicate)
    return (
        np.flatnonzero(is_duplicate),
        first_idx[~batches.flag_duplicates(ranks[first_idx])[1]],
    )


def _covered_spans(
    suffixes: _Suffixes, shape: _WindowLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the documents, variants and byte spans covered by the pieces, merging overlapping or adjacent spans."""
    positions = suffixes.places()
    order = np.argsort(positions)
    first_idx, stops = _merge_intervals(
        positions[order],
        positions[order] + suffixes.n_windows[order] + shape.window - 1,
    )
    merged = suffixes.take(order[first_idx])
    return (
        merged.docs,
        merged.variants,
        (merged.starts << _HALF_BITS) | (stops & _LOWER_HALF_MASK),
    )


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, given sorted by start. Return each group's first index and its stop."""
    running_max = np.maximum.accumulate(np.insert(stops, 0, -1))
    first_idx = np.flatnonzero(starts > running_max[:-1])
    return first_idx, running_max[np.append(first_idx, len(starts))[1:]]


def _build_matches_batch(
    docs, variants, spans: np.ndarray, unresolved_bytes: pa.Array | None = None
) -> pa.RecordBatch:
    unresolved_bytes = (
        pa.nulls(len(spans), pa.binary())
        if unresolved_bytes is None
        else unresolved_bytes
    )
    return pa.record_batch(
        [docs, variants, spans, unresolved_bytes],
        names=["doc", "variant", "span", "unsettled"],
    )


def _compare_across_boundaries(matches: DataFrame) -> DataFrame:
    """Keep known duplicates, plus boundary windows that have an earlier occurrence in another bucket."""
    is_known_duplicate = col("unsettled").isNull()
    window_spec = Window.partitionBy(
        "unsettled", when(is_known_duplicate, col("doc"))
    ).orderBy("doc", "variant", "span")
    return matches.withColumn("order", rank().over(window_spec)).filter(
        is_known_duplicate | (col("order") > 1)
    )


def _remove_spans(spans: Column) -> Column:
    remove_spans_udf = arrow_udf(
        _remove_spans_from_batch,
        f"struct<spans: {_SPANS_SCHEMA}, rest: binary, mended: string>",
    )
    return batches.evaluate_once(remove_spans_udf)(
        when(spans.isNotNull(), text_or_empty().cast("binary")), spans
    )


def _build_output_columns(removal_result: Column) -> dict[str, Column]:
    content = text_or_empty().cast("binary")
    return {
        "n_bytes": length(content).cast("long"),
        "removed_spans": coalesce(removal_result["spans"], array()),
        "kept_bytes": coalesce(removal_result["rest"], content),
        "kept_text": coalesce(
            removal_result["mended"], removal_result["rest"].cast("string"), "text"
        ),
    }


def _remove_spans_from_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    results = [
        (
            _remove_spans_from_text(
                content.as_py(), np.sort(text_spans.values.to_numpy())
            )
            if text_spans.is_valid
            else None
        )
        for content, text_spans in zip(contents, spans)
    ]
    return pa.array(
        results,
        pa.struct(
            {"spans": pa.list_(span_type), "rest": pa.binary(), "mended": pa.string()}
        ),
    )


def _remove_spans_from_text(
    content: bytes, spans: np.ndarray
) -> tuple[list[tuple[int, int]], bytes, str | None]:
    """Return the merged spans, the remaining bytes, and the text without partial characters (None if there are none)."""
    first_idx, stops = _merge_intervals(spans >> _HALF_BITS, spans & _LOWER_HALF_MASK)
    starts, stops = (spans[first_idx] >> _HALF_BITS).tolist(), stops.tolist()
    parts = [
        content[start:stop] for start, stop in zip([0, *stops], [*starts, len(content)])
    ]
    remaining_bytes = b"".join(parts)
    text = "".join(part.decode(errors="ignore") for part in parts)
    return (
        list(zip(starts, stops)),
        remaining_bytes,
        None if text.encode() == remaining_bytes else text,
    )
