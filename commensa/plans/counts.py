"""Prepare the annotation inputs: the long-format counts table and a FASTA of its ASVs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from commensa.functions.numbers import sum_where
from commensa.operators.chimeras import screen_chimeras
from commensa.operators.counts import (
    ROWS_PER_TASK,
    build_fasta_records,
    has_positive_count,
    require_counts,
    validate_samples,
)
from commensa.scaling.joins import fan_out_join, with_match_flag, lookup_join, anti_join
from commensa.scaling.tasks import run_concurrently, estimate_partition_count
from commensa.scratch import materialize
from commensa.sources.delimited import write_table
from commensa.sources.fasta import read_fasta, write_fasta
from commensa.sources.files import Folder
from commensa.sources.matrices import MATRIX_SUFFIX, melt_matrix_files
from commensa.sources.paths import join_path, escape_glob, require_path_absent
from commensa.sources.reports import log_rows
from commensa.sources.tables import save_table

log = logging.getLogger(__name__)

_SHARDS_PER_TASK = 8


def melt_count_matrices(
    spark: SparkSession, matrix_path: str, out_path: str
) -> DataFrame:
    """Unpivot a matrix CSV, or a folder of them, into a counts CSV and return the rows with their batch ID."""
    require_path_absent(spark, out_path)
    counts = materialize(
        melt_matrix_files(Folder(spark, matrix_path, MATRIX_SUFFIX).links()), "cells"
    )
    write_table(counts.drop("batch_id"), out_path)
    return counts


def screen_counts(
    counts: DataFrame,
    sequences: DataFrame,
    out_dir: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Quarantine samples whose abundances would be undefined and return the ``validate_samples`` result.

    Writes every row with its sample's ``status`` in a single pass, partitioned into ``screening=accepted`` and
    ``screening=quarantined``. Each task handles about ``rows_per_task`` rows, so large control samples do not cause skew.
    """
    require_path_absent(require_counts(counts).sparkSession, out_dir)
    checks = materialize(validate_samples(counts, sequences, rows_per_task), "checks")
    screening = when(col("status") == "ok", "accepted").otherwise("quarantined")
    statuses = checks.select("sample_id", "status", screening.alias("screening"))
    rows_per_shard = max(1, rows_per_task // _SHARDS_PER_TASK)
    large_samples = checks.filter(col("n_rows") > rows_per_shard).select(
        "sample_id", col("n_rows").alias("_n_rows")
    )
    n_tasks = max(estimate_partition_count(counts), counts.count() // rows_per_task)
    screened = fan_out_join(
        statuses,
        counts,
        "sample_id",
        rows_per_shard,
        materialize(large_samples, "large-samples"),
        n_tasks,
    )
    screened = counts.filter(col("sample_id").isNull()).unionByName(
        screened, allowMissingColumns=True
    )
    screened.write.partitionBy("screening").parquet(out_dir)
    return checks


def remove_chimeras(
    counts: DataFrame, sequences: DataFrame, hits: DataFrame, out_dir: str
) -> DataFrame:
    """Filter out chimeric ASVs and write the remaining counts to ``counts.parquet`` for annotation.

    ``removed_reads`` is a CSV report of the reads removed per sample. The ``screen_chimeras`` result, with each ASV's
    total ``reads``, is saved as ``asvs.parquet`` and returned.
    """
    require_path_absent(spark := require_counts(counts).sparkSession, out_dir)
    screened = materialize(screen_chimeras(sequences, hits), "screened")
    total_reads = sum_where(has_positive_count(), "count")
    chimeras = screened.filter(col("status") == "chimera")
    removed_reads = sum_where(has_positive_count() & col("_chimeric"), "count").alias(
        "reads_removed"
    )
    sample_stats = (
        with_match_flag(counts, chimeras, "asv", "_chimeric")
        .groupBy("sample_id")
        .agg(total_reads.alias("reads"), removed_reads)
    )
    asv_stats = lookup_join(
        screened, counts.groupBy("asv").agg(total_reads.alias("reads")), "asv"
    ).fillna({"reads": 0})
    return run_concurrently(
        spark,
        lambda: save_table(asv_stats, join_path(out_dir, "asvs.parquet")),
        lambda: anti_join(counts, chimeras, "asv").write.parquet(
            join_path(out_dir, "counts.parquet")
        ),
        lambda: write_table(sample_stats, join_path(out_dir, "removed_reads")),
    )[0]


def export_asv_fasta(
    counts: DataFrame, sequences: DataFrame, out_dir: str
) -> DataFrame:
    """Write ASVs with reads to ``fasta`` and read it back; report those with no usable sequence in ``without_sequence``."""
    spark = require_counts(counts).sparkSession
    fasta_path = join_path(out_dir, "fasta")
    require_path_absent(spark, out_dir)
    records = materialize(build_fasta_records(counts, sequences), "records")
    missing_sequences = records.filter(col("sequence").isNull()).select("seq_id")
    run_concurrently(
        spark,
        lambda: write_fasta(records.dropna(subset="sequence"), fasta_path),
        lambda: write_table(missing_sequences, join_path(out_dir, "without_sequence")),
        lambda: log_rows(
            log, missing_sequences, "counted ASVs without a usable sequence"
        ),
    )
    return read_fasta(spark, escape_glob(fasta_path))
