"""Test bundles, directories and genome collections too large for a single task, using synthetic files."""

import gzip
import hashlib
import random
import zipfile

import pytest
from pyarrow import fs

from commensa.operators.markers import extract_regions
from commensa.plans.genome_store import GenomeStore
from commensa.plans.regions import read_contigs
from commensa.schemas import REGIONS_SCHEMA
from commensa.sources.files import Folder
from commensa.sources.listing import list_files, look_up_files
from tests.support import dna
from tests.support.compare import assert_same_rows, create_df, to_tuples, with_settings
from tests.support.made_up import csv_bytes

MODELS = {f"M{n}": random.Random(n).randbytes(2000) for n in range(200)}
MANIFEST = csv_bytes(
    ["id", "species", "file"],
    [(name, "A a", f"{name}.json") for name in (*MODELS, "absent")],
)
MEMBERS = {"x/data/manifest.csv": MANIFEST} | {
    f"x/data/{name}.json": content for name, content in MODELS.items()
}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parallel_listing_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {
        f"{prefix}{n}.zip": n % 5 for prefix in ("_", ".", "S", "é ") for n in range(50)
    }
    for name, size in (sizes | {"other.txt": 1}).items():
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "folder.zip").mkdir()

    parallel_listing = list_files(
        spark, fs.LocalFileSystem(), str(tmp_path), ".zip", files_per_task=40
    )
    serial_listing = list_files(
        spark,
        fs.SubTreeFileSystem("/", fs.LocalFileSystem()),
        str(tmp_path)[1:],
        ".zip",
    )

    assert dict(to_tuples(parallel_listing.files.select("name", "size"))) == sizes
    assert len(parallel_listing.files.inputFiles()) == 5 and parallel_listing[
        1:
    ] == serial_listing[1:] == (200, 200, 400, 4)
    assert_same_rows(parallel_listing.files, serial_listing.files)


def test_parallel_lookup_finds_files_by_name_on_any_filesystem_without_listing(
    spark, tmp_path
):
    sizes = {
        f"{prefix}{n}.zip": n % 5
        for prefix in ("_", ".", "S", "é %41")
        for n in range(50)
    }
    (tmp_path / "folder.zip").mkdir()
    for name, size in (sizes | {"unlisted.zip": 1, "folder.zip/inner.zip": 1}).items():
        (tmp_path / name).write_bytes(bytes(size))
    unmatched_names = (
        "absent.zip",
        "folder.zip",
        "folder.zip/inner.zip",
        "a\0.zip",
        "x" * 300,
        "x" * 5000,
        "..",
        "",
        None,
    )
    names_df = create_df(
        spark, "name string", zip([*sizes, "S1.zip", *unmatched_names])
    )

    listing = look_up_files(
        names_df, fs.SubTreeFileSystem("/", fs.LocalFileSystem()), str(tmp_path)[1:], 50
    )
    single_file_source = Folder(
        spark, str(tmp_path / "S2.zip"), among=names_df.toDF("stem")
    )

    assert_same_rows(listing.files.select("name", "size"), sizes.items())
    assert len(listing.files.inputFiles()) == 5 and to_tuples(
        single_file_source.stems()
    ) == [("S2.zip",)]


def test_extracts_regions_from_genome_store_without_shuffling_contigs(spark, tmp_path):
    contigs = {f"G{n}": dna.random_bases(random.Random(n), 60) for n in range(30)}
    for name, bases in contigs.items():
        (tmp_path / f"{name}.fna.gz").write_bytes(
            gzip.compress(f">c\n{bases}\n>other\nACGT".encode())
        )
    regions_df = create_df(
        spark,
        REGIONS_SCHEMA,
        [(name, "c", 11, 40, "-", "16S_rRNA") for name in (*contigs, "G0", "unknown")],
    )
    path = str(tmp_path / "it's a store")
    store = GenomeStore.create(spark, str(tmp_path), path)
    store.put_regions("genes", regions_df.limit(1))
    store.put_regions("genes", regions_df)
    for table in spark.catalog.listTables(pattern="genome_store_*"):
        spark.sql(f"DROP TABLE {table.name}")

    with with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
        },
    ):
        stored_regions_df = GenomeStore(spark, path).extract("genes")
        non_broadcast_df = extract_regions(
            read_contigs(spark, path), regions_df, broadcast_genomes=0
        )
        assert "Exchange" not in physical_plan(stored_regions_df)
        assert (
            "Exchange" not in physical_plan(non_broadcast_df).partition("FileScan")[0]
        )

    assert len(store.contigs().inputFiles()) <= spark.sparkContext.defaultParallelism
    expected = [
        (name, dna.other_strand(bases[10:40])) for name, bases in contigs.items()
    ]
    for extracted_df in (stored_regions_df, non_broadcast_df):
        assert_same_rows(extracted_df.select("genome_id", "sequence"), expected)
