"""Streaming report of unmatched species in incoming taxon profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from commensa.operators.coverage import unmatched_rows
from commensa.operators.overrides import apply_overrides
from commensa.operators.profiles import positive_abundances
from commensa.schemas import DOUBLE, LONG, PROFILES_SCHEMA, STRING, make_schema
from commensa.scratch import materialize
from commensa.sources.commits import KeyedTable
from commensa.sources.paths import join_path
from commensa.sources.tables import concat_tables
from commensa.streaming.base import FileStream

_SEEN_TAXA_SCHEMA = make_schema(sample_id=STRING, taxon=STRING)
_REPORT_SCHEMA = make_schema(
    taxon=STRING, n_rows=LONG, n_samples=LONG, max_abundance=DOUBLE, first_row=LONG
)


class UnmatchedTaxaStream(FileStream):
    """Tracks the species that have no matching model after overrides are applied.

    Each micro-batch merges its aggregates into the persisted report. Seen ``(sample_id, taxon)`` pairs are also
    persisted, so a sample that spans several batches is counted only once.
    """

    schema = PROFILES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        overrides: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._overrides = overrides
        self._sightings = KeyedTable(
            spark,
            join_path(folder, "sightings"),
            _SEEN_TAXA_SCHEMA,
            _SEEN_TAXA_SCHEMA.names,
        )
        self._report = KeyedTable(
            spark, join_path(folder, "report"), _REPORT_SCHEMA, "taxon"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        renamed = apply_overrides(
            positive_abundances(stream_df, "species", "row_no"),
            self._overrides,
            "species",
        )
        return unmatched_rows(
            renamed.filter(col("species").isNotNull()), self._catalog, "species"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sightings.n_writes() > batch_id:
            return
        sample_stats = materialize(_aggregate_per_sample(batch_df), "sums")
        new_pairs = materialize(
            self._sightings.missing(
                sample_stats.select(_SEEN_TAXA_SCHEMA.names).dropna()
            ),
            "new-sightings",
        )
        # Write the report first, because a replay must identify the same sample-taxon pairs as new.
        if self._report.n_writes() <= batch_id:
            partial_aggregates = [
                self._report.read(sample_stats),
                sample_stats,
                new_pairs.withColumn("n_samples", lit(1)),
            ]
            self._report.replace(_merge_taxon_totals(concat_tables(partial_aggregates)))
        self._sightings.replace(new_pairs)

    def result(self) -> DataFrame:
        return self._report.read()


def _aggregate_per_sample(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(col("species").alias("taxon"), "sample_id").agg(
        count("*").alias("n_rows"),
        F.max("abundance").alias("max_abundance"),
        F.min("row_no").alias("first_row"),
    )


def _merge_taxon_totals(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy("taxon").agg(
        F.sum("n_rows").alias("n_rows"),
        coalesce(F.sum("n_samples"), lit(0)).alias("n_samples"),
        F.max("max_abundance").alias("max_abundance"),
        F.min("first_row").alias("first_row"),
    )
