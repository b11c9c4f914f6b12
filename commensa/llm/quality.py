"""Quality rules: remove boilerplate lines that are frequent within a host, and reject mostly-boilerplate documents.

Menus, cookie notices and footers repeat across the pages of a site. Each text is scanned once for a few counts and one
hash per line, and only those are shuffled. Partial aggregation keeps very frequent lines from skewing the shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from commensa.llm import batches
from commensa.llm.documents import (
    join_results,
    document_key,
    let,
    alias_columns,
    valid_utf8_text,
)
from commensa.scaling.joins import lookup_join
from commensa.schemas import require_columns
from commensa.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_LINES_SCHEMA = "array<struct<line: long, number: int, n_words: long>>"
_METRICS_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}, lines: {_LINES_SCHEMA}>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and the minimum content left after cleaning."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if its document frequency within a host exceeds both this count and this fraction.
    max_line_documents: int = 4
    max_line_share: float = 0.002
    min_percent_left: int = 50


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add quality metrics, the text with boilerplate removed, and pass/fail flags to ``docs``.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, the code points in them and the ``SYMBOLS``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words`` counts the words in trigrams that occur more than once in the text.
    - ``base_failed`` is true if the text is too short or too repetitive. Null and empty texts count as too short.
    - ``clean_text`` omits the ``n_removed_lines`` frequent lines and their ``n_removed_words``; nulls are preserved.
    - ``kept`` is true if the text passed the base checks and retained enough of its words.

    Lines are compared after normalising case, whitespace and digits, and blank lines are never removed. Documents with
    identical text count once, so a heavily duplicated page is left to deduplication, which keeps one copy. Rows with a
    null ``host`` are treated as a single host. A value exactly at a threshold passes.
    """
    require_columns(docs, ["doc_id", "text", host], "the documents")
    join_key = document_key(host)
    metrics = docs.select(
        *alias_columns(join_key),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
        batches.make_text_udf(_compute_text_metrics, _METRICS_SCHEMA)(
            valid_utf8_text()
        ).alias("measures"),
    )
    metrics = materialize(
        metrics.select(*join_key, "host", "content", "measures.*"), "line-hashes"
    )

    lines = metrics.select(*join_key, "host", "content", inline("lines"))
    removed_lines = (
        lookup_join(
            lines,
            _find_frequent_lines(lines, metrics, limits),
            ["host", "line"],
            "left_semi",
        )
        .groupBy(*join_key)
        .agg(collect_set(struct("number", "n_words")).alias("removed"))
    )
    results = (
        metrics.select(*join_key, *COUNT_COLUMNS)
        .dropDuplicates(list(join_key))
        .join(removed_lines, list(join_key), "left")
    )
    return join_results(
        docs, results, join_key, lambda result: _build_verdict_columns(result, limits)
    )


def _find_frequent_lines(
    lines: DataFrame, metrics: DataFrame, limits: QualityThresholds
) -> DataFrame:
    host_counts = metrics.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = lookup_join(
        line_counts.filter(col("documents") > limits.max_line_documents),
        host_counts,
        "host",
    ).filter(col("documents") > limits.max_line_share * col("host_documents"))
    return materialize(frequent_lines.select("host", "line"), "frequent-lines")


def _build_verdict_columns(
    result: Column, limits: QualityThresholds
) -> dict[str, Column]:
    n_words = result["n_words"]
    removed_lines = coalesce(result["removed"], array())
    n_removed_words = aggregate(
        removed_lines["n_words"], lit(0).cast("long"), lambda acc, n: acc + n
    )
    base_failed = (n_words < limits.min_words) | (
        100 * result["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (
        100 * (n_words - n_removed_words) < limits.min_percent_left * n_words
    )
    return {
        **{name: result[name] for name in COUNT_COLUMNS},
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_words_left,
        "n_removed_lines": size(removed_lines).cast("long"),
        "n_removed_words": n_removed_words,
        "clean_text": when(
            size(removed_lines) > 0, _remove_lines(removed_lines["number"])
        ).otherwise(col("text")),
    }


def _remove_lines(line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(let(split("text", "\n"), filter_lines), "\n")


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    data, offsets = batches.byte_view(texts)
    words = batches.find_words(data, offsets)
    lines, words_per_line = _find_nonblank_lines(data, offsets, words)
    line_hashes = batches.hash_spans(data, lines.starts, lines.ends)
    _, is_duplicate_line = batches.flag_duplicates(
        line_hashes + lines.owners.astype(np.uint64)
    )
    newline_positions = np.flatnonzero(data == ord("\n"))
    line_numbers = (
        np.searchsorted(newline_positions, lines.starts)
        - np.searchsorted(newline_positions, offsets)[lines.owners]
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    is_word_char = batches.starts_character(data) & ~batches.is_white_space(data)
    line_structs = batches.struct_array(
        line=_normalised_line_hashes(texts, words_per_line),
        number=line_numbers.astype(np.int32),
        n_words=words_per_line,
    )
    return batches.struct_array(
        n_words=words.counts,
        word_chars=batches.reduce_groups(np.add, is_word_char, offsets),
        n_symbols=np.diff(np.searchsorted(symbol_positions, offsets)),
        n_dup_lines=batches.reduce_groups(np.add, is_duplicate_line, lines.bounds),
        n_repeat_words=batches.reduce_groups(
            np.add, _in_repeated_window(data, words), words.bounds
        ),
        lines=batches.list_array(lines.bounds, line_structs),
    )


def _find_nonblank_lines(
    data: np.ndarray, offsets: np.ndarray, words: batches.Spans
) -> tuple[batches.Spans, np.ndarray]:
    starts, ends, _ = batches.find_runs(data != ord("\n"), offsets)
    n_words = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    starts, ends, n_words = (column[n_words > 0] for column in (starts, ends, n_words))
    return batches.Spans(starts, ends, np.searchsorted(starts, offsets)), n_words


def _in_repeated_window(data: np.ndarray, words: batches.Spans) -> np.ndarray:
    word_hashes = batches.hash_spans(data, words.starts, words.ends)
    doc_indices, positions = batches.expand_counts(
        np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    window_starts = words.bounds[doc_indices] + positions
    window_hashes = doc_indices.astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        window_hashes = batches.mix64(
            window_hashes + word_hashes[window_starts + offset]
        )
    is_repeated, _ = batches.flag_duplicates(window_hashes)
    word_mask = np.zeros(len(word_hashes), bool)
    word_mask[window_starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return word_mask


def _normalised_line_hashes(texts: pa.Array, words_per_line: np.ndarray) -> np.ndarray:
    """Hash each line's word sequence after lowercasing it and replacing every digit with 0."""
    data, offsets = batches.byte_view(pc.utf8_lower(texts))
    data = np.where((data >= ord("0")) & (data <= ord("9")), np.uint8(ord("0")), data)
    words = batches.find_words(data, offsets)
    _, positions = batches.expand_counts(words_per_line)
    positional_hashes = batches.mix64(
        batches.hash_spans(data, words.starts, words.ends) + positions.astype(np.uint64)
    )
    return batches.reduce_groups(
        np.add, positional_hashes, batches.counts_to_offsets(words_per_line)
    ).view(np.int64)
