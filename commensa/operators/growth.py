"""Summaries of merged growth rates and annotations. Duplicate archives and rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, struct, when

from commensa.functions.numbers import sum_where
from commensa.operators.tradeoffs import GROWTH_TOLERANCE
from commensa.scaling.joins import with_group_aggregates
from commensa.scaling.ranking import lower_median, with_row_number, rank_values
from commensa.schemas import ANNOTATIONS_SCHEMA, GROWTH_RATES_SCHEMA
from commensa.scratch import materialize


def above_tolerance() -> Column:
    """Return a predicate for rows whose growth rate exceeds ``GROWTH_TOLERANCE``."""
    return col("growth_rate") > GROWTH_TOLERANCE


def summarize_communities(rates: DataFrame) -> DataFrame:
    """Compute the abundance-weighted growth rate, growing taxon count and fastest taxon per sample and tradeoff."""
    deduplicated = (
        rates.select(GROWTH_RATES_SCHEMA.names)
        .dropna(subset=["sample_id", "taxon", "tradeoff", "abundance"])
        .distinct()
    )
    per_taxon = deduplicated.groupBy("sample_id", "tradeoff", "taxon").agg(
        sum_where(above_tolerance(), col("abundance") * col("growth_rate")).alias(
            "weighted"
        ),
        F.max(when(above_tolerance(), col("growth_rate"))).alias("top_rate"),
    )
    fastest = F.min(
        when(col("top_rate").isNotNull(), struct(-col("top_rate"), "taxon"))
    )
    return per_taxon.groupBy("sample_id", "tradeoff").agg(
        count("*").alias("n_taxa"),
        count("top_rate").alias("n_growing"),
        F.sum("weighted").alias("community_rate"),
        fastest["taxon"].alias("fastest_taxon"),
    )


def rank_taxa(rates: DataFrame, tradeoff: float) -> DataFrame:
    """Rank the taxa that grow at ``tradeoff`` by the lower median of their above-tolerance growth rates."""
    deduplicated = (
        rates.filter(col("tradeoff") == tradeoff)
        .select("sample_id", "taxon", "growth_rate")
        .dropna()
        .distinct()
    )
    ranked = rank_values(
        deduplicated.withColumn("grows", above_tolerance()),
        ["taxon", "grows"],
        "growth_rate",
    )
    sample_counts = ranked.groupBy("taxon").agg(
        count_distinct("sample_id").alias("n_samples")
    )
    growth_stats = (
        ranked.filter("grows")
        .groupBy("taxon")
        .agg(
            count_distinct("sample_id").alias("n_growing"),
            avg("growth_rate").alias("mean_rate"),
            lower_median("growth_rate").alias("median_rate"),
        )
    )
    return with_row_number(
        sample_counts.join(growth_stats, "taxon"),
        [],
        [desc("median_rate"), "taxon"],
        "position",
    )


def annotation_variants(annotations: DataFrame) -> DataFrame:
    """Return distinct annotations with their archive (``path``) count and the number of variants per reaction."""
    variants = annotations.groupBy(ANNOTATIONS_SCHEMA.names).agg(
        count_distinct("path").alias("n_archives")
    )
    return with_group_aggregates(
        materialize(variants, "annotations"), "reaction", n_variants=count("*")
    )
