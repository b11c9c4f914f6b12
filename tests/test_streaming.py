"""Tests that each stream recovers from a crash in its second batch with unchanged results. All files are synthetic."""

import os
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from commensa.sources import commits
from commensa.streaming.counts import DailyYieldStream, SampleAbundanceStream
from commensa.streaming.hits import BestHitStream, HitFileStream
from commensa.streaming.profiles import UnmatchedTaxaStream
from commensa.streaming.results import (
    ArchiveFolderStream,
    GrowthArchiveStream,
    TradeoffProgressStream,
)
from tests.support.compare import (
    assert_same_rows,
    bytes_read_from_files,
    create_df,
    to_tuples,
    with_settings,
)
from tests.support.made_up import ERROR_PAGE, zip_bytes


def march_timestamp(day):
    return datetime(2024, 3, day, 23, tzinfo=UTC)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a runner that streams two batches, crashing and restarting right after the second batch's first commit."""
    input_dir = str(tmp_path / "inbox")
    write_marker = commits.write_text

    def commit_then_crash(*args):
        write_marker(*args)
        raise ConnectionError("made-up crash")

    def run(stream_class, first_batch, second_batch, *stream_args):
        def create_stream():
            return stream_class(spark, tmp_path / "tables", *stream_args)

        create_df(spark, stream_class.schema, first_batch).write.parquet(input_dir)
        create_stream().catch_up(input_dir)
        create_df(spark, stream_class.schema, second_batch).write.parquet(
            input_dir, mode="append"
        )
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patched.setattr(commits, "write_text", commit_then_crash)
            create_stream().catch_up(input_dir)
        stream = create_stream()
        stream.catch_up(input_dir)
        return stream

    return run


def test_later_reads_update_sample_relative_abundances(spark, replay):
    hits_df = create_df(
        spark,
        "asv string, accession string, bitscore double",
        [("x", "G1", 9.0), ("y", "G2", 9.0)],
    )
    first_batch = [("S", "x", 1), ("S", "y", 2), ("T", "x", 5)]
    second_batch = [("S", "x", 3), ("S", "unknown", 2), ("T", "y", 0)]

    result_df = replay(
        SampleAbundanceStream, first_batch, second_batch, hits_df
    ).result()

    assert_same_rows(
        result_df,
        [
            ("S", "G1", 4, 0.5),
            ("S", "G2", 2, 0.25),
            ("S", None, 2, 0.25),
            ("T", "G1", 5, 1.0),
        ],
    )


def test_restart_with_different_best_hits_raises(spark, tmp_path):
    hits_df = create_df(
        spark,
        "asv string, accession string, bitscore double",
        [("x", "G1", 9.0), ("y", "G2", 9.0)],
    )
    SampleAbundanceStream(spark, tmp_path, hits_df.filter("asv = 'x'"))
    with pytest.raises(ValueError, match="best hits differ"):
        SampleAbundanceStream(spark, tmp_path, hits_df)


def test_bytes_read_per_batch_stay_bounded_and_scratch_tables_are_cleaned_up(
    spark, tmp_path
):
    stream = UnmatchedTaxaStream(
        spark, tmp_path / "tables", create_df(spark, "species string", [])
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    input_dir = str(tmp_path / "inbox")
    bytes_per_batch = []
    initial_entries = set(os.listdir(checkpoint_dir))
    for batch in range(10):
        columns = (
            "id",
            f"concat('S{batch}-', md5(string(id)))",
            "1D",
            "'genus'",
            "string(id % 3)",
        )
        spark.range(10_000).selectExpr(*columns).toDF(
            *stream.schema.names
        ).write.parquet(input_dir, mode="append")
        bytes_before = bytes_read_from_files(spark)
        # Hadoop does not count vectored reads.
        with with_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            stream.catch_up(input_dir)
        bytes_per_batch.append(bytes_read_from_files(spark) - bytes_before)

    assert 300_000 < bytes_per_batch[9] < 1.2 * bytes_per_batch[1]
    assert sum(n for (n,) in to_tuples(stream.result().select("n_samples"))) == 100_000
    assert set(os.listdir(checkpoint_dir)) == initial_entries


def test_daily_yield_includes_late_rows_and_ignores_duplicates(replay):
    on_time = ("BLANK", "x", 5, "b1", march_timestamp(1), march_timestamp(4))
    undated = ("S", "x", None, "b1", None, march_timestamp(2))
    late = ("S", "x", 7, "b2", march_timestamp(1), march_timestamp(30))

    result_df = replay(
        DailyYieldStream, [on_time, on_time, undated], [late, on_time, undated]
    ).result()

    assert_same_rows(
        result_df, [(date(2024, 3, 1), 2, 2, 2, 12, 5, 1), (None, 1, 1, 1, 0, 0, 0)]
    )


def test_higher_scoring_hit_replaces_earlier_ties(replay):
    def make_hit(order, asv, accession, bitscore):
        return (
            order,
            asv,
            "0",
            accession,
            "title",
            1,
            1,
            1,
            90.0 + order,
            bitscore,
            0.0,
            1,
        )

    first_batch = [
        make_hit(1, "x", "G1", 5.0),
        make_hit(2, "x", "G2", 5.0),
        make_hit(7, "y", "G2", 5.0),
        make_hit(8, "z", "G1", 1.0),
    ]
    second_batch = [
        make_hit(4, "x", "G3", 6.0),
        make_hit(5, "y", "G2", 5.0),
        make_hit(6, "y", "G9", 5.0),
        make_hit(9, "z", "G0", None),
    ]

    assert_same_rows(
        replay(BestHitStream, first_batch, second_batch).result(),
        [
            ("x", "G3", 4, 6.0, 94.0, 1, 1),
            ("y", "G2", 5, 5.0, 95.0, 3, 2),
            ("z", "G1", 8, 1.0, 98.0, 1, 1),
        ],
    )


def test_unmatched_taxa_counts_distinct_samples_across_batches(spark, replay):
    catalog_df = create_df(spark, "species string", [("known",)])
    rules_df = create_df(
        spark,
        "rule_order long, a string, b string",
        [(1, "typo", "known"), (2, "old", "new")],
    )
    first_batch = [
        (5, "S", 0.1, None, "new"),
        (6, "S", 0.5, None, "typo"),
        (7, None, 0.2, None, "other"),
    ]
    second_batch = [
        (1, "S", 0.3, None, "old"),
        (2, "T", 0.2, None, "new"),
        (3, "T", 0.0, None, "other"),
    ]

    result_df = replay(
        UnmatchedTaxaStream, first_batch, second_batch, catalog_df, rules_df
    ).result()

    assert_same_rows(result_df, [("new", 3, 2, 0.3, 1), ("other", 1, 0, 0.2, 7)])


def test_rerun_retracts_previous_sample_progress(replay):
    first_batch = [
        ("S", "a", 0.1, 1.0, 0.5, 1),
        ("S", "a", 0.2, 1.0, 0.5, 1),
        ("T", "a", 0.1, 1.0, 0.5, 2),
    ]
    second_batch = [
        ("S", "b", 0.1, 1.0, 0.0, 2),
        ("T", "b", 0.1, 1.0, 1e-6, 2),
        ("T", "c", 0.3, 1.0, 0.5, 1),
    ]

    assert_same_rows(
        replay(TradeoffProgressStream, first_batch, second_batch).result(),
        [(0.1, 2, 3, 1, 1 / 3)],
    )


def test_appends_archives_exactly_once_and_quarantines_corrupt_files(replay):
    archive = zip_bytes(
        {
            "growth_rates.csv": "sample_id,growth_rate\n007,0.5\n007,0\n",
            "exchanges.csv": "sample_id,flux\n007,1\n",
            "annotations.csv": "reaction,metabolite\nr,m\n",
        }
    )
    first_batch = [
        ("growth/007.zip", march_timestamp(1), archive),
        ("growth/007.zip.tmp", march_timestamp(1), archive),
    ]
    second_batch = [
        ("growth/007 (copy).zip", march_timestamp(2), archive),
        ("growth/bad.zip", march_timestamp(2), ERROR_PAGE),
    ]

    stream = replay(GrowthArchiveStream, first_batch, second_batch)

    assert to_tuples(stream.result()) == [("007", 2, 4, 2, 2)]
    assert to_tuples(stream.tables().annotations) == [("r", "m", None)]
    assert to_tuples(stream.quarantine()) == [("growth/bad.zip", "not_zip")]


def test_archive_folder_stream_ingests_new_files_and_preserves_extra_columns(
    spark, tmp_path
):
    stream = ArchiveFolderStream(spark, tmp_path / "tables")
    input_dir = tmp_path / "growth"
    input_dir.mkdir()
    (input_dir / "empty.zip").touch()
    for name, rates in {
        "a 1": "sample_id\na\n",
        "_b": "sample_id,solver\nb,exact\n",
    }.items():
        members = {
            "growth_rates.csv": rates,
            "exchanges.csv": "",
            "annotations.csv": "reaction,formula\nr,H2O\n",
        }
        (input_dir / f"{name}.zip").write_bytes(zip_bytes(members))
        stream.catch_up(input_dir)

    rates, _, annotations = stream.tables()
    assert_same_rows(
        rates.select("path", "solver"), [("a 1.zip", None), ("_b.zip", "exact")]
    )
    assert to_tuples(stream.quarantine()) == [("empty.zip", "empty")]
    assert to_tuples(annotations) == [("r", None, None, "H2O")]


def make_hit_line(identity, bitscore="8.4"):
    return f"x\tN/A\tG1\tgene\t4\t4\t4\t{identity}\t{bitscore}\t0.1\t4\n"


def test_ingests_hit_files_exactly_once_regardless_of_name_or_mtime(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "hits"
    write_marker = commits.write_text
    input_dir.mkdir()

    def commit_then_crash(*args):
        write_marker(*args)
        raise ConnectionError("made-up crash")

    (input_dir / "b.tsv").write_text(make_hit_line(99))
    HitFileStream(spark, tmp_path / "tables").catch_up(input_dir)
    (input_dir / "_a.tsv").write_text(
        f"Warning\n\n{make_hit_line(97, 'NA')}{make_hit_line(98)}"
    )
    os.utime(input_dir / "_a.tsv", (0, 0))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patched.setattr(commits, "write_text", commit_then_crash)
        HitFileStream(spark, tmp_path / "tables").catch_up(input_dir)
    stream = HitFileStream(spark, tmp_path / "tables")
    stream.catch_up(input_dir)

    assert to_tuples(stream.result()) == [
        ("x", "G1", "gene", 98.0, 8.4, "_a.tsv", 4, 2, 1)
    ]
    expected_quarantined = [
        ("_a.tsv", 1, "wrong_field_count"),
        ("_a.tsv", 3, "no_bitscore"),
    ]
    assert_same_rows(stream.quarantine().drop("value"), expected_quarantined)


def test_running_stream_detects_new_hit_file(spark, tmp_path):
    stream = HitFileStream(spark, tmp_path / "tables")
    deadline = time.monotonic() + 120
    query = stream.start(tmp_path, interval="1 second")
    try:
        (tmp_path / "late.tmp").write_text(make_hit_line(99))
        (tmp_path / "late.tmp").rename(tmp_path / "late.tsv")
        while HitFileStream(spark, tmp_path / "tables").result().isEmpty():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(1)
    finally:
        query.stop()
