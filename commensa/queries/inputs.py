"""Shared query inputs derived from the cohort's packed file tables."""

from pyspark.sql import DataFrame, SparkSession

from commensa.operators.markers import format_markers
from commensa.scaling.tasks import ensure_min_partitions
from commensa.scratch import materialize
from commensa.sources.files import select_packed_files
from commensa.sources.genomes import GENOME_SUFFIX, deduplicate_contigs, unpack_genomes
from commensa.sources.results import (
    ARCHIVE_SUFFIX,
    parse_archive_table,
    unpack_archives,
)
from commensa.sources.tables import cohort_table


def genome_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded genome files."""
    return select_packed_files(
        cohort_table(spark, data_dir, "genome_files"), "file_name", GENOME_SUFFIX
    )


def load_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloaded genomes and decompress them with ``unpack_genomes``."""
    return unpack_genomes(ensure_min_partitions(genome_files(spark, data_dir)))


def load_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract markers from all genomes and materialize them to avoid recomputation."""
    contigs = deduplicate_contigs(load_genomes(spark, data_dir))
    return materialize(
        format_markers(contigs, cohort_table(spark, data_dir, "rrna_regions")),
        "markers",
    )


def work_files(
    spark: SparkSession, data_dir: str, folder: str, suffix: str
) -> DataFrame:
    """Load files matching ``folder`` and ``suffix`` from the simulator's working directory."""
    return select_packed_files(
        cohort_table(spark, data_dir, "work_files"), "file_path", suffix, folder
    )


def load_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result archives with enough partitions to use all cores."""
    return ensure_min_partitions(work_files(spark, data_dir, "growth", ARCHIVE_SUFFIX))


def load_result_rows(
    spark: SparkSession, data_dir: str, table_name: str, *extra_cols: str
) -> DataFrame:
    """Load the rows of one result table from all readable archives."""
    return parse_archive_table(
        unpack_archives(load_archive_files(spark, data_dir), [table_name]),
        table_name,
        extra_cols,
    )
