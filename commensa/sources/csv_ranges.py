"""Read CSV files with headers by byte range, supporting any file size and multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. A first pass therefore counts the quotes
in every range, and a prefix sum over each file's ranges gives every task its initial quote state (Ge, Li, Eilebrecht,
Chandramouli and Kossmann, 2019). Each range then yields the records that start in it, along with the file's header.
"""

import codecs
from collections.abc import Iterator
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from commensa.scaling.tasks import flat_map_records
from commensa.schemas import BOOLEAN, LONG, STRING, STRING_ARRAY, make_schema
from commensa.scratch import materialize
from commensa.sources.csv_syntax import (
    ends_in_quoted_field,
    find_record_ends,
    split_records,
)
from commensa.sources.ranges import END_OF_FILE, ByteRanges, LineReader

# ``block_no`` is the block's record offset within the range that begins at ``start``.
RANGE_BLOCKS_SCHEMA = make_schema(
    path=STRING,
    start=LONG,
    block_no=LONG,
    header=STRING_ARRAY,
    lines=ArrayType(STRING_ARRAY),
)
MAX_RECORD_BYTES = 256 << 20

_QUOTE_STATE_SCHEMA = make_schema(
    path=STRING, start=LONG, stop=LONG, from_outside=BOOLEAN, from_inside=BOOLEAN
)


class UnclosedQuoteError(ValueError):
    """Raised for an unterminated quoted field, which would otherwise cause the following lines to be lost."""


class CsvFile:
    """An open CSV file, positioned after its ``header``.

    If no ``separator`` is given, a tab in the first line identifies the file as TSV.
    """

    def __init__(self, path: str, separator: str | None = None):
        self._path, self._lines = path, LineReader(path)
        first_line = self._lines.read().removeprefix(codecs.BOM_UTF8)
        while first_line and not first_line.strip():
            first_line = self._lines.read()
        self.separator = separator or ("\t" if b"\t" in first_line else ",")
        header_record = self._completed(
            bytearray(first_line),
            ends_in_quoted_field(first_line, self.separator, False),
        )
        self.header = split_records(header_record, self.separator).flatten().to_pylist()

    def close(self) -> None:
        """Close the file."""
        self._lines.close()

    def count_quotes(self, start: int, stop: int) -> tuple[bool, bool]:
        """Return whether the range ends in a quoted field, for each initial state: (unquoted, quoted)."""
        states = False, True
        for chunk in self._lines.chunks(start, stop) if self._lines.can_split else ():
            transitions = {
                in_quotes: ends_in_quoted_field(chunk, self.separator, in_quotes)
                for in_quotes in set(states)
            }
            states = transitions[states[0]], transitions[states[1]]
        return states

    def records(self, start: int, stop: int, in_quotes: bool) -> Iterator[pa.ListArray]:
        """Yield the parsed records that start in the range, one chunk at a time."""
        skip_partial_record = in_quotes
        pending = bytearray()
        for chunk in self._lines.chunks(start, stop):
            ends, in_quotes = find_record_ends(chunk, self.separator, in_quotes)
            if len(ends):
                yield split_records(
                    pending + chunk[ends[0] if skip_partial_record else 0 : ends[-1]],
                    self.separator,
                )
                skip_partial_record = False
                pending = bytearray(chunk[ends[-1] :])
            elif not skip_partial_record:
                self._extend(pending, chunk)
        if pending:
            yield split_records(self._completed(pending, in_quotes), self.separator)

    def _completed(self, record: bytearray, in_quotes: bool) -> bytearray:
        """Read the rest of ``record``. Add the closing quote if a final single-line record is truncated inside quotes."""
        while in_quotes and (line := self._lines.read()):
            self._extend(record, line)
            in_quotes = ends_in_quoted_field(line, self.separator, in_quotes)
        if in_quotes and len(record.strip().splitlines()) > 1:
            raise UnclosedQuoteError(
                f"a quoted field is still open at the end of {self._path}"
            )
        return record + b'"' * in_quotes

    def _extend(self, record: bytearray, lines: bytes) -> None:
        record += lines
        if len(record) > MAX_RECORD_BYTES:
            raise UnclosedQuoteError(
                f"a quoted field of {self._path} goes on for over {MAX_RECORD_BYTES:,} bytes"
            )


def read_headers(files: DataFrame) -> DataFrame:
    """Return ``(path, size, header)`` for each file. Empty files have an empty ``header``."""

    def read_header(path: str, size: int) -> Iterator[tuple]:
        with closing(CsvFile(path)) as file:
            yield path, size, file.header

    return flat_map_records(
        files.select("path", "size"),
        read_header,
        make_schema(path=STRING, size=LONG, header=STRING_ARRAY),
    )


def read_blocks(files: DataFrame, separator: str | None = None) -> DataFrame:
    """Read the files in a materialized ``(path, size)`` DataFrame into ``RANGE_BLOCKS_SCHEMA`` rows.

    Use ``csv_blocks.parse_blocks`` to convert the blocks to typed rows.
    """
    ranges = ByteRanges(files)
    ranges_with_state = (
        _add_initial_quote_state(ranges, separator)
        if ranges.any_file_is_split
        else ranges.table.withColumn("inside", lit(False))
    )
    return ranges.spread(ranges_with_state).mapInArrow(
        partial(_read_ranges, separator), RANGE_BLOCKS_SCHEMA
    )


def _add_initial_quote_state(ranges: ByteRanges, separator: str | None) -> DataFrame:
    """Add ``inside``, which is true if a range's first line continues a quoted field. The window has one row per range."""

    def count_quotes(path: str, start: int, stop: int) -> Iterator[tuple]:
        if stop == END_OF_FILE:
            yield path, start, stop, None, None
            return
        with closing(CsvFile(path, separator)) as file:
            yield path, start, stop, *file.count_quotes(start, stop)

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_flips = coalesce(
        F.sum(col("from_outside").cast("int")).over(preceding_window), lit(0)
    )
    # A range whose final state is independent of its initial state resets the parity, so earlier flips are ignored.
    n_flips_at_reset = F.max(
        when(col("from_outside") == col("from_inside"), col("n_flips"))
    ).over(preceding_window)
    quote_states = flat_map_records(
        ranges.spread(), count_quotes, _QUOTE_STATE_SCHEMA
    ).withColumn("n_flips", n_flips)
    in_quotes = (col("n_flips") - coalesce(n_flips_at_reset, lit(0))) % 2 == 1
    return materialize(
        quote_states.select("path", "start", "stop", in_quotes.alias("inside")),
        "ranges",
    )


def _read_ranges(
    separator: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(RANGE_BLOCKS_SCHEMA)
    for path, start, stop, in_quotes in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with closing(CsvFile(path, separator)) as file:
            header, record_offset = (
                pa.array([file.header], schema.field("header").type),
                0,
            )
            for records in file.records(start, stop, in_quotes):
                lines = pa.ListArray.from_arrays([0, len(records)], records)
                yield pa.record_batch(
                    [[path], [start], [record_offset], header, lines], schema=schema
                )
                record_offset += len(records)
