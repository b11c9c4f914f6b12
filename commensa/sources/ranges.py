"""Split text files into byte ranges for parallel reads. Each line belongs to the range in which it starts."""

import gzip
import io
import math
from collections.abc import Iterator
from contextlib import closing
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    substring_index,
    when,
)

from commensa.scaling.tasks import get_conf_bytes
from commensa.sources import blocked_gzip
from commensa.sources.files import resolve_link_path, open_ranged_file
from commensa.sources.line_order import number_lines_per_file

END_OF_FILE = 2**63 - 1

# Gzip is splittable only if block-compressed, which must be detected from its content. The other codecs never are.
_GZIP = ("gz", "bgz")
_NEVER_SPLIT = ("bz2", "lz4", "zst")
_CHUNK_BYTES = 256 << 10


class LineReader:
    """Reads a file's lines as bytes, keeping line endings. Accepts any mix of LF, CRLF and CR by default."""

    def __init__(self, path: str, newline: str = ""):
        (file_system, location), suffix = (
            resolve_link_path(path),
            path.rpartition(".")[2],
        )
        self._path = path
        self._is_gzip = suffix in _GZIP
        self._line_end = newline
        self.position = 0
        self._file = (
            file_system.open_input_stream(location)
            if suffix in _NEVER_SPLIT
            else open_ranged_file(path)
        )
        self.can_split = (
            blocked_gzip.block_length(self._file, 0) > 0
            if self._is_gzip
            else suffix not in _NEVER_SPLIT
        )
        self._text = self._as_text(
            self._file if suffix in _NEVER_SPLIT else self._content_from(0)
        )

    def close(self) -> None:
        """Close the file."""
        self._text.close()
        self._file.close()

    def read(self, n_bytes: int = 1) -> bytes:
        """Read the complete lines that start within the next ``n_bytes``. Return empty bytes at EOF."""
        lines = (self._text.read(n_bytes - 1) + self._text.readline()).encode("latin-1")
        self.position += len(lines)
        return lines

    def chunks(self, start: int, stop: int) -> Iterator[bytes]:
        """Yield the unread lines of a byte range in size-limited chunks, each extended to the end of its last line.

        Seeks past earlier data without fetching it. If ``can_split`` is false, the first range contains all lines.
        """
        seek_offset = start - 1
        if not self.can_split:
            start, stop = 0, 0 if start else END_OF_FILE
        elif self._is_gzip:
            seek_offset, start, stop = self._unpacked_range(start, stop)
        if start > self.position:
            self._text.detach()
            self._text, self.position = (
                self._as_text(self._content_from(seek_offset)),
                start - 1,
            )
            self.read()
        while self.position < stop and (
            chunk := self.read(min(stop - self.position, _CHUNK_BYTES))
        ):
            yield chunk

    def _unpacked_range(self, start: int, stop: int) -> tuple[int, int, int]:
        """Return the offset of the first gzip block starting in a range, and the range's uncompressed start and stop.

        A line that starts on a block boundary belongs to the previous block. Skipped bytes need not be fully counted.
        """
        with open_ranged_file(self._path) as file:
            if (
                block_offset := blocked_gzip.find_first_block(file, start, stop)
            ) is None:
                return 0, 0, 0
            uncompressed_start = (
                blocked_gzip.uncompressed_size(
                    file, 0, block_offset, enough=self.position
                )
                + 1
            )
            if stop != END_OF_FILE:
                stop = uncompressed_start + blocked_gzip.uncompressed_size(
                    file, block_offset, stop
                )
        return block_offset, uncompressed_start if block_offset else 0, stop

    def _content_from(self, offset: int) -> BinaryIO:
        self._file.seek(offset)
        return (
            gzip.GzipFile(fileobj=self._file, mode="rb")
            if self._is_gzip
            else self._file
        )

    def _as_text(self, file: BinaryIO) -> io.TextIOWrapper:
        """Wrap ``file`` as Latin-1 text, so that character counts equal byte counts."""
        return io.TextIOWrapper(file, "latin-1", newline=self._line_end)


class ByteRanges:
    """Byte ranges for a materialized ``(path, size)`` DataFrame, sized using Spark's file split settings."""

    def __init__(self, files: DataFrame):
        spark, size = files.sparkSession, col("size")
        open_cost, max_bytes = (
            get_conf_bytes(spark, f"spark.sql.files.{key}")
            for key in ("openCostInBytes", "maxPartitionBytes")
        )
        n_files, n_bytes, max_file_size = (
            n or 0 for n in files.agg(count("*"), F.sum(size), F.max(size)).first()
        )
        total_cost = n_bytes + n_files * open_cost
        split_size = min(
            max_bytes,
            max(open_cost, total_cost // spark.sparkContext.defaultParallelism, 1),
        )
        self._n_tasks = max(1, math.ceil(total_cost / split_size))
        self.any_file_is_split = max_file_size > split_size

        max_start = when(
            substring_index("path", ".", -1).isin(*_NEVER_SPLIT), 0
        ).otherwise(size - 1)
        splits = files.filter(size > 0).withColumn(
            "start", explode(sequence(lit(0), max_start, lit(split_size)))
        )
        stop = when(
            col("start") + split_size <= max_start, col("start") + split_size
        ).otherwise(END_OF_FILE)
        self.table = splits.select("path", "start", stop.alias("stop"))

    def spread(self, ranges: DataFrame | None = None) -> DataFrame:
        """Repartition the ``(path, start, stop)`` rows of ``table``, or derived ``ranges``, evenly across tasks."""
        return (self.table if ranges is None else ranges).repartition(self._n_tasks)


def read_lines(files: DataFrame) -> DataFrame:
    """Read a materialized ``(path, size)`` listing into ``(path, line_no, value)``. Lines end at LF, CRLF or EOF."""
    lines = (
        ByteRanges(files)
        .spread()
        .mapInArrow(
            _read_ranges, "path string, _split long, _serial long, value string"
        )
    )
    return number_lines_per_file(lines, "path", "line_no").select(
        "path", "line_no", "value"
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start, stop in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with closing(LineReader(path, "\n")) as reader:
            line_offset = 0
            for chunk in reader.chunks(start, stop):
                lines = (
                    chunk.decode(errors="replace")
                    .replace("\r\n", "\n")
                    .removesuffix("\n")
                    .split("\n")
                )
                metadata = (
                    pa.repeat(path, len(lines)),
                    np.full(len(lines), start),
                    line_offset + np.arange(len(lines)),
                )
                yield pa.record_batch(
                    [*metadata, lines], names=["path", "_split", "_serial", "value"]
                )
                line_offset += len(lines)
