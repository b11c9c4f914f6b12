"""Find CSV field and record boundaries, vectorized with NumPy over batches of complete lines.

Quoting follows Python's ``csv`` module: a quote opens a quoted field only at the start of a field, and is a literal
character elsewhere in an unquoted field. Quote state is therefore tracked per run of consecutive quotes. An even-length
run leaves it unchanged, an odd-length run at the start of a field toggles it, and any other odd-length run resets it
to unquoted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _LF, _CR = b'"\n\r'


class _QuoteRuns(NamedTuple):
    """Runs of consecutive quotes. ``inside`` is whether a quoted field is open before each run and after the last."""

    starts: np.ndarray
    lengths: np.ndarray
    start_fields: np.ndarray
    inside: np.ndarray

    def outside(self, positions: np.ndarray) -> np.ndarray:
        return positions[~self.inside[np.searchsorted(self.starts, positions)]]


def ends_in_quoted_field(lines: bytes, separator: str, in_quotes: bool) -> bool:
    """Return whether ``lines`` ends inside a quoted field, given the initial state ``in_quotes``."""
    return (
        bool(_find_quote_runs(lines, separator, in_quotes).inside[-1])
        if _QUOTE in lines
        else in_quotes
    )


def find_record_ends(
    lines: bytes, separator: str, in_quotes: bool
) -> tuple[np.ndarray, bool]:
    """Return the offsets just past each unquoted line ending, and whether ``lines`` ends inside a quoted field."""
    data = np.frombuffer(lines, np.uint8)
    runs = _find_quote_runs(lines, separator, in_quotes)
    return runs.outside(np.flatnonzero((data == _LF) | (data == _CR))) + 1, bool(
        runs.inside[-1]
    )


def split_records(records: bytes, separator: str) -> pa.ListArray:
    """Split complete ``records`` into unquoted fields, skipping blank lines and replacing invalid UTF-8."""
    records = records.decode(errors="replace").encode() + b"\n"
    data = np.frombuffer(records, np.uint8)
    runs = _find_quote_runs(records, separator, False)
    delimiter_pos = runs.outside(
        np.flatnonzero((data == ord(separator)) | (data == _LF) | (data == _CR))
    )

    n_literal = np.where(runs.start_fields, (runs.lengths - 1) // 2, runs.lengths)
    n_syntax = runs.lengths - np.where(runs.inside[:-1], runs.lengths // 2, n_literal)
    syntax_quote_pos = np.repeat(
        runs.starts - (np.cumsum(n_syntax) - n_syntax), n_syntax
    ) + np.arange(n_syntax.sum())
    field_ends = (
        delimiter_pos
        - np.arange(len(delimiter_pos))
        - np.searchsorted(syntax_quote_pos, delimiter_pos)
    )

    is_record_end = data[delimiter_pos] != ord(separator)
    is_blank_line = (
        is_record_end
        & np.append(True, is_record_end[:-1])
        & (np.diff(delimiter_pos, prepend=-1) == 1)
    )
    field_offsets = np.append(0, field_ends[~is_blank_line]).astype(np.int32)
    content = np.delete(data, np.concatenate([delimiter_pos, syntax_quote_pos]))
    fields = pa.StringArray.from_buffers(
        len(field_offsets) - 1, pa.py_buffer(field_offsets), pa.py_buffer(content)
    )
    record_offsets = np.append(0, np.flatnonzero(is_record_end[~is_blank_line]) + 1)
    return pa.ListArray.from_arrays(record_offsets.astype(np.int32), fields)


def _find_quote_runs(lines: bytes, separator: str, in_quotes: bool) -> _QuoteRuns:
    data = np.frombuffer(lines, np.uint8)
    quote_pos = np.flatnonzero(data == _QUOTE)
    run_start_indices = np.flatnonzero(np.diff(quote_pos, prepend=-2) > 1)
    starts = quote_pos[run_start_indices]
    lengths = np.diff(run_start_indices, append=len(quote_pos))
    at_field_start = (starts == 0) | np.isin(
        data[starts - 1], [ord(separator), _LF, _CR]
    )
    is_odd = lengths % 2 == 1
    n_flips = np.cumsum(np.append(in_quotes, is_odd & at_field_start))
    n_flips_at_reset = np.maximum.accumulate(
        n_flips * np.append(False, is_odd & ~at_field_start)
    )
    return _QuoteRuns(
        starts, lengths, at_field_start, (n_flips - n_flips_at_reset) % 2 == 1
    )
