"""Tests on a three-sample cohort with hand-calculated expected results, from hits to communities."""

import pytest

from commensa.operators import communities, hits, profiles
from commensa.schemas import CATALOG_SCHEMA, COUNTS_SCHEMA, TAXONOMY_KEY_SCHEMA
from tests.support.compare import assert_same_rows, create_df, to_tuples

HITS_SCHEMA = "hit_order long, asv string, accession string, query_length int, align_length int, pident double, bitscore double"
HITS = [
    (1, "a1", "G2", 253, 253, 100.0, 468.0),
    (2, "a1", "G1", 253, 253, 100.0, 468.0),
    (3, "a1", "G1", 253, 253, 100.0, 468.0),
    (4, "a1", "G3", 253, 253, 98.024, 440.0),
    (5, "a2", "G2", 253, 230, 97.0, 390.0),
    (6, "a3", "G3", 253, 200, 96.5, 331.0),
    (7, "a4", "G4", 253, 253, 99.605, 462.0),
    (8, "a5", "G9", 253, 253, 100.0, 468.0),
]
READS = {
    "S1": dict(a1=40, a2=20, a3=10, a4=20, a6=10),
    "S2": dict(a4=30, a5=10, a1=0),
    "S3": dict(a1=0),
}
KEY = [
    ("G1", "Alpha", "Alpha one", "Alpha one X1"),
    ("G1", "Alpha", "Alpha one", "Alpha one X1b"),
    ("G2", "Alpha", "Alpha one", "Alpha one X2"),
    ("G3", "Beta", "Beta sp.", "Beta lavalensis"),
    ("G4", "Gamma", "Gamma three", "Gamma three Z"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return create_df(
        spark,
        CATALOG_SCHEMA,
        [("m1", "Alpha", "Alpha one"), ("m2", "Beta", "Beta lavalensis")],
    )


def test_exclude_samples_treats_string_as_single_id(spark):
    samples_df = create_df(spark, "sample_id string", zip(["S1", "S", "1"]))
    assert_same_rows(profiles.exclude_samples(samples_df, "S1"), zip(["S", "1"]))
