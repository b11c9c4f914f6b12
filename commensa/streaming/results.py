"""Streams that process simulator results incrementally, making them available before all samples finish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substring_index,
    to_json,
    try_divide,
)
from pyspark.sql.types import DataType, StructType

from commensa.operators.growth import above_tolerance
from commensa.operators.tradeoffs import merge_attempts, tradeoff_summary
from commensa.plans.stores import TradeoffStore
from commensa.scaling.tasks import run_concurrently, ensure_min_partitions
from commensa.schemas import (
    ATTEMPT_RATES_SCHEMA,
    DOUBLE,
    LONG,
    PACKED_FILES_SCHEMA,
    STRING,
    make_schema,
)
from commensa.scratch import materialize
from commensa.sources.commits import CommitFolder, KeyedTable
from commensa.sources.csv_blocks import resolve_columns, rejected_files
from commensa.sources.files import select_packed_files, estimate_task_count
from commensa.sources.paths import join_path, escape_glob
from commensa.sources.results import (
    ARCHIVE_SUFFIX,
    TABLE_SCHEMAS,
    Results,
    merge_archive_results,
    unpack_archives,
    write_results,
)
from commensa.streaming.base import FileStream
from commensa.streaming.folders import FolderStream

_PROGRESS_SCHEMA = make_schema(
    tradeoff=DOUBLE,
    n_samples=LONG,
    n_members=LONG,
    n_growing=LONG,
    fraction_growing=DOUBLE,
)
_COUNT_COLUMNS = ("n_samples", "n_members", "n_growing")


class TradeoffProgressStream(FileStream):
    """Incrementally aggregate the cohort's fraction of growing members per tradeoff.

    Each micro-batch subtracts its samples' previous counts and adds their current counts, so a rerun retracts
    the earlier result without recomputing the other samples.
    """

    schema = ATTEMPT_RATES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rates = TradeoffStore(spark, join_path(folder, "rates"))
        self._summaries = CommitFolder(spark, join_path(folder, "summaries"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.rates.n_writes() > batch_id:
            return
        previous_df = self.rates.read(batch_df)
        merged_df = materialize(merge_attempts(previous_df, batch_df), "rates")
        # Commit the summary first, because it reads the rows that are about to be replaced.
        if len(self._summaries.commits()) <= batch_id:
            deltas_df = _compute_signed_counts(previous_df, -1).union(
                _compute_signed_counts(merged_df, 1)
            )
            summary_df = (
                self.result()
                .select("tradeoff", *_COUNT_COLUMNS)
                .union(deltas_df)
                .groupBy("tradeoff")
                .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
                .filter(col("n_samples") > 0)
                .withColumn("fraction_growing", try_divide("n_growing", "n_members"))
            )
            with self._summaries.commit() as commit_path:
                summary_df.write.parquet(join_path(commit_path, "summary"))
        self.rates.replace(merged_df)

    def result(self) -> DataFrame:
        return self._summaries.read(
            "summary", _PROGRESS_SCHEMA, self._summaries.commits()[-1:]
        )


def _compute_signed_counts(rates_df: DataFrame, sign: int) -> DataFrame:
    return tradeoff_summary(rates_df).select(
        "tradeoff", lit(sign), sign * col("n_taxa"), sign * col("n_growing")
    )


class GrowthArchiveStream(FileStream):
    """Merge the tables from ``growth/*.zip`` archives in incoming packed files, preserving all columns."""

    schema = PACKED_FILES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._merged = CommitFolder(spark, join_path(folder, "merged"))
        self._known = KeyedTable(
            spark,
            join_path(folder, "known_annotations"),
            make_schema(_line=STRING),
            "_line",
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return select_packed_files(source_df, "file_path", ARCHIVE_SUFFIX, "growth")

    def unpack(self, batch_df: DataFrame) -> DataFrame:
        """Unpack a micro-batch's archives into CSV blocks."""
        return unpack_archives(ensure_min_partitions(batch_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._known.n_writes() > batch_id:
            return
        blocks_df, column_names = resolve_columns(
            materialize(self.unpack(batch_df), "archives")
        )
        batch_results = merge_archive_results(blocks_df, column_names, keep=["path"])
        annotations_df = materialize(
            batch_results.annotations.withColumn("_line", to_json(struct("*"))),
            "annotations",
        )
        annotations_df = self._known.missing(annotations_df)
        if len(self._merged.commits()) <= batch_id:
            with self._merged.commit() as commit_path:
                run_concurrently(
                    self.spark,
                    lambda: write_results(
                        batch_results._replace(
                            annotations=annotations_df.drop("_line")
                        ),
                        commit_path,
                    ),
                    lambda: rejected_files(blocks_df).write.parquet(
                        join_path(commit_path, "quarantine")
                    ),
                )
        self._known.replace(annotations_df)

    def tables(self) -> Results:
        """Return the merged results committed so far. Rates and exchanges include their source archive's ``path``."""

        def read_merged_table(
            table_name: str, **leading_columns: DataType
        ) -> DataFrame:
            if table_paths := [
                escape_glob(join_path(commit_path, table_name))
                for commit_path in self._merged.commits()
            ]:
                return self.spark.read.option("mergeSchema", True).parquet(*table_paths)
            return self._merged.read(
                table_name,
                StructType(
                    [*make_schema(**leading_columns), *TABLE_SCHEMAS[table_name]]
                ),
            )

        return Results(
            read_merged_table("growth_rates", path=STRING),
            read_merged_table("exchanges", path=STRING),
            read_merged_table("annotations"),
        )

    def quarantine(self) -> DataFrame:
        """Return ``(path, reason)`` rows for the corrupt archives."""
        return self._merged.read("quarantine", make_schema(path=STRING, reason=STRING))

    def result(self) -> DataFrame:
        """Return per-sample counts of source archives, growth rates, rates above tolerance, and exchanges."""
        rates_df, exchanges_df, _ = self.tables()
        records_df = rates_df.select(
            "sample_id",
            "path",
            lit(True).alias("is_rate"),
            above_tolerance().alias("grows"),
        ).union(exchanges_df.select("sample_id", "path", lit(False), lit(False)))
        return (
            records_df.dropna(subset="sample_id")
            .groupBy("sample_id")
            .agg(
                count_distinct("path").alias("n_archives"),
                count_if("is_rate").alias("n_rates"),
                count_if("grows").alias("n_growing"),
                count_if(~col("is_rate")).alias("n_exchanges"),
            )
        )


class ArchiveFolderStream(FolderStream, GrowthArchiveStream):
    """Merge growth archives from the folder where a simulator moves its completed ``*.zip`` files.

    The ``path`` column contains only the file name.
    """

    suffix = ARCHIVE_SUFFIX

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def unpack(self, batch_df: DataFrame) -> DataFrame:
        n_tasks = estimate_task_count(
            self.spark, *batch_df.agg(count("*"), F.sum("size")).first()
        )
        return unpack_archives(batch_df.repartition(n_tasks)).withColumn(
            "path", substring_index("path", "/", -1)
        )
