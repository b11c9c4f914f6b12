"""Tests for count screening when one sample exceeds the per-task row limit."""

import pyarrow.parquet as pq

from commensa.plans.counts import screen_counts
from commensa.schemas import COUNTS_SCHEMA
from tests.support.compare import assert_same_rows, create_df


def test_large_sample_is_split_across_tasks_without_losing_rows(spark, tmp_path):
    pool_rows = [("POOL", f"a{n % 1500}", 1) for n in range(2000)]
    counts_df = create_df(
        spark,
        COUNTS_SCHEMA,
        [*pool_rows, ("S", "a0", None), ("S", None, 2), (None, "a0", 1)],
    )
    sequences_df = create_df(spark, "seq_id string, sequence string", [("a0", "ACGT")])

    checks_df = screen_counts(
        counts_df, sequences_df, str(tmp_path / "out"), rows_per_task=100
    )

    assert_same_rows(
        checks_df,
        [
            ("POOL", 2000, 0, 500, 0, 1499, 2000, "ok"),
            ("S", 2, 0, 0, 1, 1, 2, "bad_count"),
        ],
    )
    other_rows = [
        ("S", "a0", None, "bad_count"),
        ("S", None, 2, "bad_count"),
        (None, "a0", 1, None),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("screening"),
        [(*r, "ok") for r in pool_rows] + other_rows,
    )
    assert (
        max(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*/*.parquet")
        )
        < 300
    )
