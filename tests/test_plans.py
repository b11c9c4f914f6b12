"""Tests for job outputs, input rejection and work skipped on restart. All files, including corrupt ones, are synthetic."""

import gzip
import os
import random
import threading
import time

import pandas as pd
import pytest

from commensa import schemas
from commensa.plans import counts
from tests.support import dna
from tests.support.compare import (
    assert_same_rows,
    create_df,
    to_tuples,
    read_output_rows,
)
from tests.support.made_up import ERROR_PAGE, csv_bytes, zip_bytes

GENES = {f"G{i}": dna.random_bases(random.Random(i % 5), 60) for i in range(6)}
SHARES = {
    "zeta": {"A a": 3.0, "B b": 1.0},
    "001": {"A a": 1.0, "X x": 1.0},
    "beta": {"B b": 2.0},
    "none": {"X x": 1.0},
}


@pytest.fixture
def genome_folder(tmp_path):
    folder = tmp_path / "genomes"
    folder.mkdir()
    for genome_id, gene in GENES.items():
        (folder / f"{genome_id}.fna.gz").write_bytes(
            gzip.compress(f">c1\nTT{gene}TT\n".encode())
        )
    (folder / "empty.fna.gz").touch()
    (folder / "page.fna.gz").write_bytes(ERROR_PAGE)
    return folder


@pytest.fixture
def regions(spark):
    return create_df(
        spark,
        schemas.REGIONS_SCHEMA,
        [(genome_id, "c1", 3, 62, "+", "16S_rRNA") for genome_id in GENES],
    )


def write_archive(folder, sample_id, tradeoff=0.6, **extra_columns):
    folder.mkdir(exist_ok=True)
    base_row = {
        "sample_id": sample_id,
        "taxon": "A a",
        "tradeoff": tradeoff,
        "abundance": 1,
    }
    row_by_file = {
        "growth_rates.csv": base_row | {"growth_rate": 9} | extra_columns,
        "exchanges.csv": base_row | {"reaction": "r", "flux": -1},
        "annotations.csv": {"reaction": "r", "metabolite": "m", "description": "d"},
    }
    members = {
        name: csv_bytes(row, [row.values()]) for name, row in row_by_file.items()
    }
    (folder / f"{sample_id}.zip").write_bytes(zip_bytes(members))


def test_screens_counts_and_reports_asvs_without_sequence(spark, tmp_path):
    counts_df = create_df(
        spark,
        schemas.COUNTS_SCHEMA,
        [("good", "x", 1), ("bad", "y", 1), ("bad", "x", None), ("zero", "x", 0)],
    )
    sequences_df = create_df(spark, "seq_id string, sequence string", [("x", "acgt")])

    counts.screen_counts(counts_df, sequences_df, str(tmp_path / "screened"))
    counts.export_asv_fasta(counts_df, sequences_df, str(tmp_path / "asvs"))

    quarantined_df = spark.read.parquet(
        str(tmp_path / "screened/screening=quarantined")
    ).select("sample_id", "status")
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "screened/screening=accepted"))
    ) == [("good", "x", 1, "ok")]
    assert_same_rows(
        quarantined_df,
        [("bad", "bad_count"), ("bad", "bad_count"), ("zero", "no_reads")],
    )
    assert read_output_rows(tmp_path / "asvs/without_sequence", "seq_id") == [("y",)]
