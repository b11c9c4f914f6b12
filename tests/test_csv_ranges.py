"""Test byte-range reads against Python's CSV reader, using synthetic valid and malformed files."""

import csv
import io
import random
from contextlib import closing
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from commensa.schemas import DOUBLE, STRING, make_schema
from commensa.sources import csv_ranges, ranges
from commensa.sources.csv_ranges import CsvFile, UnclosedQuoteError
from commensa.sources.csv_syntax import ends_in_quoted_field, split_records
from commensa.sources.delimited import read_table
from commensa.sources.files import Folder
from commensa.sources.matrices import melt_matrix_files
from tests.support.compare import assert_same_rows, to_tuples, with_settings

PROFILES_SCHEMA = make_schema(sample_id=STRING, abundance=DOUBLE, species=STRING)
ANY_TEXT = st.text('"",,\n\ra é', max_size=60)


def split_size_config(n_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def close_open_quote(text):
    return text + '"' * ends_in_quoted_field(text.encode(), ",", False)


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@settings(deadline=None, max_examples=1000)
@given(ANY_TEXT)
def test_split_records_matches_python_csv_reader(text):
    assert split_records(
        close_open_quote(text).encode(), ","
    ).to_pylist() == parse_csv_records(text)


@settings(deadline=None, max_examples=400)
@given(
    ANY_TEXT,
    st.sampled_from(["h\n", '﻿"two\nlines",h\r\n', "\n\r\nh\r"]),
    st.integers(1, 20),
)
def test_reads_each_record_once_for_any_split_size(
    tmp_path_factory, body, header, split_size
):
    path = tmp_path_factory.getbasetemp() / "ranges.csv"
    file_size, in_quotes, records = (
        path.write_bytes((header + close_open_quote(body)).encode()),
        False,
        [],
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(ranges, "_CHUNK_BYTES", 5)
        for start, stop in pairwise(range(0, file_size + split_size, split_size)):
            with closing(CsvFile(f"file://{path}")) as record_reader, closing(
                CsvFile(f"file://{path}")
            ) as quote_scanner:
                records += [
                    record
                    for batch in record_reader.records(start, stop, in_quotes)
                    for record in batch.to_pylist()
                ]
                in_quotes = quote_scanner.count_quotes(start, stop)[in_quotes]
    assert [record_reader.header, *records] == parse_csv_records(
        header.lstrip("﻿") + body
    )


@pytest.mark.parametrize("line_ends", [("\r\n", "\n"), ("\n", "\r\n")])
def test_reads_all_rows_with_mixed_line_endings(spark, tmp_path, line_ends):
    csv_text = "sample_id,abundance,species{0}S1,1,A a{0}S2,2,B b{1}S3,3,C c{1}S4,4,D d{0}".format(
        *line_ends
    )
    (tmp_path / "mixed.csv").write_bytes(csv_text.encode())
    expected = [
        ("S1", 1.0, "A a"),
        ("S2", 2.0, "B b"),
        ("S3", 3.0, "C c"),
        ("S4", 4.0, "D d"),
    ]
    assert_same_rows(
        read_table(spark, str(tmp_path / "mixed.csv"), PROFILES_SCHEMA), expected
    )


def test_parallel_read_preserves_order_with_multiline_fields_and_stray_quotes(
    spark, tmp_path
):
    rng = random.Random(1)
    embedded_csv_field = '"' + "S,1,a line that is no record\n" * 200 + '"'
    names = [
        *rng.choices(
            ["plain", '"a,""b"""', '"two\r\nlines"', '"\n"', '5" tall', "é"], k=1500
        ),
        embedded_csv_field,
    ]
    lines = (
        f"S{n},{n},{name}" + rng.choice(["\n", "\r\n", "\n\n"])
        for n, name in enumerate(rng.sample(names, 1501))
    )
    body = "".join(lines)
    (tmp_path / "a %41.csv").write_bytes(
        f"sample_id,abundance,species\r\n{body}".encode()
    )
    expected = [
        (sample_id, float(n), name, int(n) + 1)
        for sample_id, n, name in parse_csv_records(body)
    ]

    with with_settings(spark, split_size_config(2000)):
        assert (
            count_nonempty_partitions(read_table(spark, str(tmp_path), PROFILES_SCHEMA))
            > 8
        )
        assert_same_rows(
            read_table(spark, str(tmp_path), PROFILES_SCHEMA, line_number="row_no"),
            expected,
        )


def test_splits_large_multiline_file_with_default_config(spark, tmp_path):
    record_pair = f'S1,1,"two\nlines"\r\nS2,2,{"long name " * 20}\n'
    (tmp_path / "large.csv").write_bytes(
        f"sample_id,abundance,species\n{record_pair * 100_000}".encode()
    )

    df = read_table(spark, str(tmp_path), PROFILES_SCHEMA)

    assert count_nonempty_partitions(df) >= 3
    assert_same_rows(
        df.groupBy("species").count(),
        [("two\nlines", 100_000), ("long name " * 20, 100_000)],
    )


def test_unclosed_quote_raises_except_on_truncated_last_line(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "cut.csv").write_text('sample_id,abundance,species\nS1,1,"Alpha, th')
    (tmp_path / "open.csv").write_text(
        'sample_id,abundance,species\nS1,1,"Alpha\nS2,2,Beta\n'
    )

    assert to_tuples(read_table(spark, str(tmp_path / "cut.csv"), PROFILES_SCHEMA)) == [
        ("S1", 1.0, "Alpha, th")
    ]
    with pytest.raises(PythonException, match=r"still open at the end of .*open\.csv"):
        read_table(spark, str(tmp_path / "open.csv"), PROFILES_SCHEMA).collect()
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 15)
    with pytest.raises(UnclosedQuoteError, match="goes on"), closing(
        CsvFile(f"file://{tmp_path}/open.csv")
    ) as reader:
        list(reader.records(0, 30, False))


def test_melts_wide_matrix_in_parallel(spark, tmp_path):
    samples = [f"{n:04}" for n in range(3000)]
    records = [
        ["asv", *samples],
        *([f'"ASV\n{row}"', *(str(row * n) for n in range(3000))] for row in range(20)),
    ]
    (tmp_path / "batch.csv").write_bytes("\r\n".join(map(",".join, records)).encode())

    with with_settings(spark, split_size_config(40_000)):
        melted_df = melt_matrix_files(Folder(spark, str(tmp_path), ".csv").links())

    expected = [
        ("batch", f"ASV\n{row}", sample, row * int(sample))
        for row in range(20)
        for sample in samples
    ]
    assert count_nonempty_partitions(melted_df) > 4 and sorted(
        to_tuples(melted_df)
    ) == sorted(expected)


def test_lines_are_numbered_per_file_across_ranges(spark, tmp_path):
    lines = [f'{n} "open\rquote' if n % 7 else "" for n in range(1, 300)]
    (tmp_path / "a").write_bytes(
        "".join(line + ["\n", "\r\n"][n % 2] for n, line in enumerate(lines)).encode()
    )
    (tmp_path / "_b").write_bytes(b"no line end")

    with with_settings(spark, split_size_config(700)):
        lines_df = ranges.read_lines(Folder(spark, str(tmp_path)).links())

    assert_same_rows(lines_df.drop("path"), [*enumerate(lines, 1), (1, "no line end")])
