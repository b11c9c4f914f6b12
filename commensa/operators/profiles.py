"""Cleaning, aggregation and sample selection for long-format abundance tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from commensa.functions.numbers import is_finite_above
from commensa.scaling.joins import lookup_join, anti_join, with_share
from commensa.scaling.ranking import with_row_number
from commensa.schemas import require_abundances

SampleIds = str | Iterable[str] | DataFrame


def positive_abundances(profiles: DataFrame, *columns: str) -> DataFrame:
    """Select ``sample_id``, ``columns`` and ``abundance`` from rows with a finite, positive abundance."""
    return profiles.filter(is_finite_above("abundance")).select(
        "sample_id", *columns, "abundance"
    )


def collapse_taxa(profiles: DataFrame, rank: str) -> DataFrame:
    """Sum abundance per sample and taxon, dropping rows where either key is null."""
    valid_rows = profiles.filter(col("sample_id").isNotNull() & col(rank).isNotNull())
    return valid_rows.groupBy("sample_id", rank).agg(
        F.sum("abundance").alias("abundance")
    )


def taxon_shares(profiles: DataFrame, rank: str) -> DataFrame:
    """Return each non-null taxon's relative abundance as ``(sample_id, taxon, share)``, regardless of input units."""
    taxon_totals = collapse_taxa(
        positive_abundances(require_abundances(profiles, rank), rank), rank
    )
    shares = with_share(taxon_totals, "sample_id", "abundance", "share")
    return shares.select("sample_id", col(rank).alias("taxon"), "share")


def exclude_samples(df: DataFrame, sample_ids: SampleIds) -> DataFrame:
    """Drop rows whose ``sample_id`` is null or in ``sample_ids`` (a single ID, an iterable or a DataFrame)."""
    df = df.filter(col("sample_id").isNotNull())
    if isinstance(sample_ids, DataFrame):
        return anti_join(df, sample_ids, "sample_id")
    return df.filter(
        ~col("sample_id").isin(
            [sample_ids] if isinstance(sample_ids, str) else list(sample_ids)
        )
    )


def list_samples(df: DataFrame, order_column: str | None = None) -> DataFrame:
    """Return distinct samples with ``first_row`` set to their minimum ``order_column``, or their ID by default."""
    valid_rows = df.filter(col("sample_id").isNotNull())
    return valid_rows.groupBy("sample_id").agg(
        F.min(order_column or "sample_id").alias("first_row")
    )


def first_samples(
    df: DataFrame, limit: int | None = None, order_column: str | None = None
) -> DataFrame:
    """Return all rows of the first ``limit`` samples in order of appearance, with a 1-based ``sample_position``."""
    samples = list_samples(df, order_column)
    sort_keys = ["first_row", "sample_id"]
    if limit is not None:
        samples = samples.orderBy(sort_keys).limit(limit)
    positions = with_row_number(samples, [], sort_keys, "sample_position")
    return lookup_join(
        df,
        positions.select("sample_id", col("sample_position").cast("int")),
        "sample_id",
        "inner",
    )


def pending_samples(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of ``samples`` with no matching ``sample_id`` in ``results``."""
    return anti_join(samples, results, "sample_id")
