"""Test parallel reads of compressed tables against Python's standard readers, using synthetic files."""

import bz2
import gzip
import struct
import zlib
from contextlib import closing
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commensa.sources.csv_ranges import CsvFile
from commensa.sources.delimited import read_table
from commensa.sources.ranges import END_OF_FILE, LineReader
from tests.support.compare import assert_same_rows, with_settings
from tests.test_csv_ranges import (
    ANY_TEXT,
    PROFILES_SCHEMA,
    close_open_quote,
    count_nonempty_partitions,
    split_size_config,
    parse_csv_records,
)

HEADERS = st.sampled_from(["h\n", '\ufeff"two\nlines",h\r\n', "\n\r\nh\r"])


def make_bgzf_block(content):
    compressed = zlib.compress(content, wbits=-zlib.MAX_WBITS)
    header = (
        b"\x1f\x8b\x08\x04"
        + bytes(6)
        + struct.pack("<H2sHH", 6, b"BC", 2, len(compressed) + 25)
    )
    return header + compressed + struct.pack("<II", zlib.crc32(content), len(content))


def compress_bgzf(content, block_bytes, plain_gzip_indices=()):
    """Compress ``content`` as BGZF, writing the blocks at ``plain_gzip_indices`` as plain gzip members."""
    blocks = [
        *(
            content[offset : offset + block_bytes]
            for offset in range(0, len(content), block_bytes)
        ),
        b"",
    ]
    return b"".join(
        gzip.compress(block) if i in plain_gzip_indices else make_bgzf_block(block)
        for i, block in enumerate(blocks)
    )


def make_byte_ranges(file_size, split_size):
    return pairwise([*range(0, file_size, split_size), END_OF_FILE])


@settings(deadline=None, max_examples=300)
@given(
    ANY_TEXT,
    HEADERS,
    st.integers(1, 30),
    st.sets(st.integers(0, 12), max_size=3),
    st.integers(10, 200),
)
def test_reads_each_record_once_for_any_block_and_split_size(
    tmp_path_factory, body, header, block_bytes, plain_gzip_indices, split_size
):
    path = tmp_path_factory.getbasetemp() / "ranges.csv.gz"
    content = (header + close_open_quote(body)).encode()
    in_quotes, records, decompressed = False, [], b""
    for start, stop in make_byte_ranges(
        path.write_bytes(compress_bgzf(content, block_bytes, plain_gzip_indices)),
        split_size,
    ):
        with closing(CsvFile(f"file://{path}")) as record_reader, closing(
            CsvFile(f"file://{path}")
        ) as quote_scanner:
            records += [
                record
                for batch in record_reader.records(start, stop, in_quotes)
                for record in batch.to_pylist()
            ]
            in_quotes = quote_scanner.count_quotes(start, stop)[in_quotes]
        with closing(LineReader(f"file://{path}", "\n")) as line_reader:
            decompressed += b"".join(line_reader.chunks(start, stop))
    assert [record_reader.header, *records] == parse_csv_records(
        header.lstrip("\ufeff") + body
    ) and decompressed == content


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-40], lambda data: data[:300] + b"?" + data[301:]]
)
def test_corrupt_file_raises(tmp_path, damage):
    path = tmp_path / "damaged.gz"
    file_size = path.write_bytes(
        damage(compress_bgzf(b"".join(b"%d\n" % n**3 for n in range(500)), 400))
    )
    with pytest.raises((EOFError, gzip.BadGzipFile, zlib.error)):
        for start, stop in make_byte_ranges(file_size, 250):
            with closing(LineReader(f"file://{path}")) as line_reader:
                list(line_reader.chunks(start, stop))


def test_splits_bgzf_across_tasks_and_reads_other_codecs_once(spark, tmp_path):
    rows = [(f"S{n}", float(n), f"two\r\nlines {n**3}") for n in range(3000)]
    content = "".join(
        [
            "sample_id,abundance,species\n",
            *('{},{},"{}"\n'.format(*row) for row in rows),
        ]
    ).encode()
    files = {
        "a.csv.gz": compress_bgzf(content, 3000),
        "b.csv.gz": gzip.compress(content),
        "c.csv.bz2": bz2.compress(content),
    }
    for name, compressed in files.items():
        (tmp_path / name).write_bytes(compressed)

    with with_settings(spark, split_size_config(5000)):
        assert (
            count_nonempty_partitions(
                read_table(spark, str(tmp_path / "a.csv.gz"), PROFILES_SCHEMA)
            )
            > 4
        )
        df = read_table(spark, str(tmp_path), PROFILES_SCHEMA, line_number="row_no")

    assert_same_rows(df, [(*row, n) for n, row in enumerate(rows * 3, 1)])
