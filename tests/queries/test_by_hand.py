"""Test queries against hand-computed results for a small synthetic cohort with boundary values at each threshold."""

from datetime import UTC, datetime
from math import inf, log, nan

import pytest

from commensa.queries import communities, counts, coverage, hits, tradeoffs
from tests.support.compare import assert_same_rows
from tests.support.made_up import write_tables

TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
# Fields: ASV, genome ID, alignment length (query length is 253), percent identity, bit score.
HITS = [
    *[
        ("x", "G1", 230, 97.0, 9.0),
        ("x", "G2", 253, 100.0, 9.0),
        ("x", "G9", 253, 100.0, inf),
    ],
    *[("y", "G2", 229, 99.0, 8.0), ("y", "G3", 253, 99.0, 8.0)],
    *[
        ("z", "G4", 253, 96.9, 7.0),
        ("w", "G5", 253, nan, 7.0),
        ("cut", "G1", 253, 99.0, None),
    ],
]
TAXONOMY_KEY = [
    *[("G1", "A", "A a", None, "F")] * 2,
    ("G2", "A", "A sp.", "A lavalensis", "F"),
    ("G3", "B", "B b", None, "F"),
    *[("G4", "C", "C c", None, None), ("G4", "D", None, None, None)],
]
PROFILES = [
    *[
        ("S", 1.0, "A", "A a"),
        ("S", 2.0, "A", "A a"),
        ("S", 1.0, "B", "B b"),
        ("S", 16.0, "A", "A old"),
    ],
    *[
        ("S", 5.0, None, None),
        ("S", nan, "A", "A a"),
        ("T", 1.0, "B", "B b"),
        ("U", 1.0, "C", "C c"),
    ],
]
# (sample ID, attempt) -> number of growing taxa, out of five, at each tradeoff.
SWEEPS = {("S", 2): {0.3: 5, 0.5: 4, 0.9: 3}, ("S", 1): {1.0: 5}, ("T", 1): {0.3: 3}}

EXPECTED = {
    hits.hit_quality_histogram: [
        (True, 110, 1, True, 1),
        (True, 111, 1, False, 3),
        (False, 100, 2, False, 3),
    ],
    hits.tied_hit_consensus: [
        ("x", 2, 2, 1, 1, "genus", "A"),
        ("y", 2, 2, 2, 1, "family", "F"),
        ("z", 1, 1, 2, 0, "species", "C c"),
        ("w", 1, 0, 0, 0, "none", None),
    ],
    hits.indistinguishable_genomes: [
        *[(genome_id, "G1", 3, 2, 3) for genome_id in ("G1", "G2", "G3")],
        *[("G4", "G4", 1, 1, 1), ("G5", "G5", 1, 1, 0)],
    ],
    hits.reference_integrity_audit: [
        *[
            ("G1", "ok", 3, 2, 1, True),
            ("G2", "empty", 0, 2, 1, True),
            ("G3", "not_gzip", 0, 1, 1, True),
        ],
        *[
            ("G4", "missing", 0, 1, 2, False),
            ("G5", "missing", 0, 1, 0, False),
            ("G9", "missing", 0, 1, 0, False),
        ],
    ],
    counts.amplicon_found_fraction: [("S", 2, 0.6)],
    counts.read_retention_funnel: [
        ("S", 100, 90, 80, 60, 20),
        ("T", 7, 7, 7, 7, 0),
        ("V", 0, 0, 0, 0, 0),
    ],
    counts.copy_number_corrected_abundance: [
        *[
            ("S", "G1", 40, 2, 2 / 7),
            ("S", "G2", 20, 1, 2 / 7),
            ("S", "G4", 20, 1, 2 / 7),
            ("S", "G5", 10, 1, 1 / 7),
        ],
        ("T", "G1", 7, 2, 1.0),
    ],
    counts.amplicon_shotgun_agreement: [("S", 2, 2, 1, 0.75), ("T", 1, 1, 0, 0.0)],
    counts.sample_diversity: [
        (
            "S",
            100,
            5,
            -(0.4 * log(0.4) + 0.4 * log(0.2) + 0.2 * log(0.1)),
            1 / 0.26,
            "x",
            0.4,
        ),
        *[("T", 7, 1, 0.0, 1.0, "x", 1.0), ("V", 0, 0, None, None, None, None)],
    ],
    coverage.override_effects: [
        ("species", "A old", "A a", 1, 1, 16.0, False, True),
        ("genus", "B", None, 2, 2, 2.0, True, False),
    ],
    coverage.rank_coverage_comparison: [
        *[
            ("S", 25.0, 0.16, 0.8, 0.64, 0.2),
            ("T", 1.0, 1.0, 1.0, 0.0, 0.0),
            ("U", 1.0, 0.0, 0.0, 0.0, 0.0),
        ],
    ],
    coverage.catalog_usage: [
        *[
            ("M10", "A a", True, 1, 1 / 3, 0.15, 0.15),
            ("M2", "A a", False, 1, 1 / 3, 0.15, 0.15),
        ],
        *[
            ("M3", "B b", True, 2, 2 / 3, 0.525, 1.0),
            ("M4", "A lavalensis", True, 0, 0.0, None, None),
        ],
        ("M5", None, False, 0, 0.0, None, None),
    ],
    coverage.drop_unevaluable_samples: [
        (sample_id, row_no, species, genus, abundance)
        for row_no, (sample_id, abundance, genus, species) in enumerate(PROFILES)
        if row_no in (0, 1, 2, 3, 4, 6)
    ],
    communities.apply_medium: [
        *[
            ("S", "r", 2, 2.0, True),
            ("S", "s", 1, 0.0, False),
            ("S", "t", 1, 0.0, True),
        ],
        *[("T", "r", 1, 2.0, True), ("T", "t", 1, 0.0, True)],
    ],
    communities.cutoff_sensitivity: [
        *[(cutoff, 2, 1, 3, 2, 0.4) for cutoff in (0.0001, 0.001, 0.01)],
        (0.05, 2, 1, 2, 1, 1.15 / 3),
    ],
    communities.taxon_cooccurrence: [("A a", "B b", 1, 1, 2, 0.5, 1.0)],
    tradeoffs.choose_tradeoff: [("S", 0.5, 0.5, True), ("T", None, 0.5, False)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    read_counts = [
        ("S", "x", 30),
        ("S", "x", 10),
        ("S", "y", 20),
        ("S", "z", 20),
        ("S", "w", 10),
        ("S", "cut", 10),
    ]
    read_counts += [("T", "x", 7), ("T", "y", None), ("V", "x", 0)]
    regions = [
        (1, 9, "+", "16S_rRNA"),
        (1, 9, "-", "16S_rRNA"),
        (11, 19, "+", "16S_rRNA"),
        (21, 29, "+", "5S_rRNA"),
    ]
    genome_files = {"G1": b"\x1f\x8b", "G2": b"", "G3": b"<html>"}
    models = [
        ("M10", "A", "A a", ["r", "r", "s"]),
        ("M2", "A", "A a", ["u"]),
        ("M3", "B", "B b", ["r", "t", None]),
    ]
    tables = {
        "search_hits": [
            (
                row_no,
                asv,
                "0",
                genome_id,
                "gene",
                253,
                length,
                length,
                identity,
                bit_score,
                0.0,
                1,
            )
            for row_no, (asv, genome_id, length, identity, bit_score) in enumerate(HITS)
        ],
        "taxonomy_key": TAXONOMY_KEY,
        "asv_counts": [(*row, "batch", TIMESTAMP, TIMESTAMP) for row in read_counts],
        "rrna_regions": [("G1", "c", *region, None) for region in regions],
        "genome_files": [
            (f"{genome_id}.fna.gz", TIMESTAMP, content)
            for genome_id, content in genome_files.items()
        ],
        "taxon_profiles": [(row_no, *row) for row_no, row in enumerate(PROFILES)],
        "model_catalog": [
            *models,
            ("M4", "A", "A lavalensis", None),
            ("M5", None, None, []),
        ],
        "taxon_overrides": [
            (1, "A new", "lost"),
            (2, "A old", "A then"),
            (3, "A then", "A a"),
            (4, "B", None),
        ],
        "diet_medium": [("r", 1.0), ("r", 2.0), ("r", inf), ("s", None), ("t", 0.0)],
        "tradeoff_rates": [
            (
                sample_id,
                f"taxon {n}",
                tradeoff,
                0.2,
                1.1e-6 if n < n_growing else 1e-6,
                attempt,
                TIMESTAMP,
            )
            for (sample_id, attempt), sweep in SWEEPS.items()
            for tradeoff, n_growing in sweep.items()
            for n in range(5)
        ],
    }
    return str(write_tables(tmp_path_factory.mktemp("by-hand"), tables))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_cap_hit_targets_keeps_all_rows_of_500th_target(spark, tmp_path):
    scores = [(f"r{n:03}", 1000 - n) for n in range(499)] + [
        ("tie b", 7),
        ("tie a", 1),
        ("tie a", 7),
        ("a null", None),
    ]
    hit_rows = [
        (row_no, "x", "0", "G", title, 1, 1, 1, 1.0, 1.0, 1.0, score)
        for row_no, (title, score) in enumerate(scores)
    ]

    capped_df = hits.cap_hit_targets(
        spark, str(write_tables(tmp_path, {"search_hits": hit_rows}))
    )

    boundary_df = capped_df.filter("target_rank >= 499").select(
        "title", "score", "target_rank"
    )
    assert_same_rows(
        boundary_df, [("r498", 502, 499), ("tie a", 1, 500), ("tie a", 7, 500)]
    )
    assert capped_df.count() == 501
