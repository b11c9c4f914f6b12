"""Tests for readers and writers on small files. All files, including corrupt ones, are synthetic."""

import gzip
import random
from math import inf

import pytest
from commensa.schemas import DOUBLE, STRING, MissingColumnError, make_schema
from commensa.scratch import materialize
from commensa.sources import commits, genomes
from commensa.sources.commits import CommitFolder, KeyedTable
from commensa.sources.csv_blocks import (
    resolve_columns,
    rejected_files,
    unpack_csv_files,
)
from commensa.sources.delimited import read_table, read_tables, write_table
from commensa.sources.files import read_folder
from commensa.sources.matrices import melt_counts
from tests.support.compare import assert_same_rows, create_df, to_tuples, with_settings
from tests.support.made_up import ERROR_PAGE, csv_bytes

ABUNDANCES_SCHEMA = make_schema(sample_id=STRING, abundance=DOUBLE)
SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize("slash", ["", "/"])
def test_genome_audit_counts_valid_and_invalid_downloads(spark, tmp_path, slash):
    valid_gzip = gzip.compress(b">c1\nACGT\n")
    for name, content in {
        "a": valid_gzip,
        "_b": valid_gzip,
        "cut": valid_gzip[:-4],
        "empty": b"",
        "page": ERROR_PAGE,
    }.items():
        (tmp_path / f"{name}.fna.gz").write_bytes(content)
    (tmp_path / "notes.txt").write_text("not a genome")

    audit_df = genomes.scan_genomes(spark, f"{tmp_path}{slash}")

    assert to_tuples(genomes.summarize_genome_audit(audit_df)) == [(5, 4, 3, 2)]
    assert_same_rows(
        genomes.filter_valid_genomes(audit_df).select("genome_id"), [("a",), ("_b",)]
    )
    assert_same_rows(
        genomes.find_invalid_genomes(audit_df),
        [("cut", "damaged"), ("empty", "empty"), ("page", "not_gzip")],
    )


@pytest.mark.parametrize("separator", [",", "\t"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, separator):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("a0 ,\t\"\\#\n\r'é\U0001f9a0", k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    rows = [
        (text, rng.choice([rng.random(), 1e-300, -inf, None]))
        for text in [*texts, None]
    ]

    write_table(
        create_df(spark, ABUNDANCES_SCHEMA, rows), str(tmp_path / "table"), separator
    )

    assert_same_rows(
        read_table(spark, str(tmp_path / "table"), ABUNDANCES_SCHEMA), rows
    )


def test_read_tables_resolves_columns_by_name_and_preserves_file_order(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        ",abundance,sample_id,Note\r\n0,1e-04,001,x\r\n1,NaN,NA,\r\n"
    )
    (tmp_path / "a!.tsv.gz").write_bytes(
        gzip.compress(b"sample_id\tabundance\tnote\tpeak.area\nS,2\t0.5\ty\t7\n")
    )
    (tmp_path / "b.csv").write_text("sample_id,share\nS3,1\n")

    result_df, rejected_df = read_tables(
        spark, str(tmp_path), ABUNDANCES_SCHEMA, line_number="row_no"
    )

    assert result_df.columns == [
        "sample_id",
        "abundance",
        "Note",
        "note_",
        "peak.area",
        "row_no",
    ]
    assert_same_rows(
        result_df,
        [
            ("001", 1e-4, "x", None, None, 1),
            (*[None] * 5, 2),
            ("S,2", 0.5, None, "y", "7", 3),
        ],
    )
    assert to_tuples(rejected_df) == [
        (f"file://{tmp_path}/b.csv", "missing column abundance")
    ]
    with pytest.raises(MissingColumnError, match=r"abundance in .*b\.csv"):
        read_table(spark, str(tmp_path), ABUNDANCES_SCHEMA)


@pytest.mark.parametrize("name", ['a "b", c', "two\nlines"])
def test_large_file_is_read_into_multiple_partitions(spark, tmp_path, name):
    rows = [(f"S{n}", float(n)) for n in range(500)] + [(name, 0.5)]
    (tmp_path / "one.csv").write_bytes(csv_bytes(ABUNDANCES_SCHEMA.names, rows))

    with with_settings(spark, SMALL_SPLIT_CONFIG):
        df = read_table(spark, str(tmp_path / "one.csv"), ABUNDANCES_SCHEMA)
        assert df.rdd.getNumPartitions() > 1
        assert_same_rows(df, rows)


def test_read_tables_handles_mixed_column_order_and_skips_markers_but_not_hidden_files(
    spark, tmp_path
):
    files = {
        "a +%20.csv": "sample_id,abundance\na,1",
        "b.csv": "abundance,sample_id\n2,b",
        "_SUCCESS": "",
    }
    for name, text in (files | {"_c.csv": "sample_id,abundance\nc,3"}).items():
        (tmp_path / name).write_text(text)

    result_df, rejected_df = read_tables(spark, str(tmp_path), ABUNDANCES_SCHEMA)

    assert_same_rows(result_df, [("a", 1.0), ("b", 2.0), ("c", 3.0)])
    assert rejected_df.isEmpty()


def test_rejects_file_with_too_many_columns(spark, tmp_path):
    for name, header in {
        "a": "x,y",
        "b": "x,z",
        "wild": "x," + ",".join(map(str, range(50))),
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"{header}\n1,2\n")

    blocks_df, column_names = resolve_columns(
        materialize(unpack_csv_files(read_folder(spark, tmp_path, ".csv"))),
        max_columns=10,
    )

    assert column_names == {None: ["x", "y", "z"]}
    assert to_tuples(rejected_files(blocks_df)) == [
        (f"file://{tmp_path}/wild.csv", "too_many_columns")
    ]


def test_melt_counts_returns_same_rows_for_wide_and_map_matrices(spark):
    wide_df = create_df(
        spark, "otu string, `001` long, `a.b` double", [("x", 0, 1e5), ("y", None, 2.0)]
    )
    map_rows = [("x", {"001": 0, "a.b": 10**5}), ("y", {"001": None, "a.b": 2})]
    map_df = create_df(spark, "otu string, counts map<string, long>", map_rows)
    for matrix_df in (wide_df, map_df):
        melted_df = melt_counts(matrix_df, "otu")
        assert melted_df.columns == ["asv", "sample_id", "count"]
        assert_same_rows(
            melted_df,
            [("x", "001", 0), ("x", "a.b", 10**5), ("y", "001", None), ("y", "a.b", 2)],
        )


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    folder = CommitFolder(spark, tmp_path)
    with pytest.raises(InterruptedError), folder.commit() as commit_path:
        create_df(spark, ABUNDANCES_SCHEMA, [("lost", 1.0)]).write.parquet(
            f"{commit_path}/rows"
        )
        raise InterruptedError
    with folder.commit() as commit_path:
        create_df(spark, ABUNDANCES_SCHEMA, [("kept", 1.0)]).write.parquet(
            f"{commit_path}/rows"
        )

    assert to_tuples(folder.read("rows", ABUNDANCES_SCHEMA)) == [("kept", 1.0)]


@pytest.mark.parametrize("keys_worth_naming", [0, 100])
def test_keyed_table_replaces_only_written_keys(
    spark, tmp_path, monkeypatch, keys_worth_naming
):
    monkeypatch.setattr(commits, "_KEYS_WORTH_NAMING", keys_worth_naming)
    table = KeyedTable(spark, tmp_path, ABUNDANCES_SCHEMA, "sample_id")
    table.replace(
        create_df(
            spark,
            ABUNDANCES_SCHEMA,
            [("001", 1.0), ("001", 2.0), ("1", 3.0), ("gone", 4.0), (None, 5.0)],
        )
    )
    table.replace(
        create_df(spark, ABUNDANCES_SCHEMA, [("001", 6.0)]),
        cleared=create_df(spark, "sample_id string", [("gone",)]),
    )
    table.replace(create_df(spark, ABUNDANCES_SCHEMA, [(None, 7.0)]))
    table.replace(create_df(spark, ABUNDANCES_SCHEMA, []))

    assert_same_rows(table.read(), [("001", 6.0), ("1", 3.0), (None, 7.0)])
    assert to_tuples(
        table.read(create_df(spark, "sample_id string", [("1",), ("1",)]))
    ) == [("1", 3.0)]
    edge_case_keys_df = create_df(
        spark, "sample_id string", zip([None, "001", "gone", "it's é\\", ""])
    )
    assert_same_rows(table.read(edge_case_keys_df), [("001", 6.0), (None, 7.0)])


def test_keyed_table_preserves_rows_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_MERGE_EVERY", 2)
    rng = random.Random(17)
    table = KeyedTable(spark, tmp_path, ABUNDANCES_SCHEMA, "sample_id")
    expected = {}
    for version in range(1, 8):
        deleted_key, *upserted_keys = rng.sample("abcde", 3)
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, float(version))
        table.replace(
            create_df(spark, ABUNDANCES_SCHEMA, zip(upserted_keys, [version] * 2)),
            create_df(spark, ABUNDANCES_SCHEMA, [(deleted_key, 0)]),
        )
        assert_same_rows(table.read(), expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
