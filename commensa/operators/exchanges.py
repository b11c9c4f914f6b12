"""Metabolite production, consumption and cross-feeding within communities.

Fluxes are per unit of taxon abundance: positive for export and negative for import.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnan,
    lit,
    try_divide,
    when,
)

from commensa.operators.communities import import_limits
from commensa.scaling.graphs import page_rank
from commensa.scaling.joins import lookup_join, with_group_aggregates
from commensa.scaling.products import layered_pair_totals
from commensa.scratch import materialize

MIN_UPTAKE = 1e-6
# A community is considered diet-limited when its uptake reaches this fraction of the import limit.
LIMITING_SHARE = 0.95


def aggregate_taxon_fluxes(exchanges: DataFrame) -> DataFrame:
    """Sum abundance-weighted ``exported`` and ``imported`` flux per sample, reaction and taxon (null if none).

    Incomplete and duplicate rows are dropped, so duplicate archives do not affect the result.
    """
    deduplicated = (
        exchanges.select("sample_id", "reaction", "taxon", "abundance", "flux")
        .dropna()
        .distinct()
    )
    flux = col("flux")
    weighted_flux = col("abundance") * F.abs("flux")
    return deduplicated.groupBy("sample_id", "reaction", "taxon").agg(
        F.sum(when(flux > 0, weighted_flux)).alias("exported"),
        F.sum(when(flux < 0, weighted_flux)).alias("imported"),
    )


def reaction_totals(exchanges: DataFrame) -> DataFrame:
    """Compute production, consumption, and producer and consumer counts per sample and reaction."""
    return (
        aggregate_taxon_fluxes(exchanges.filter(col("flux") != 0))
        .groupBy("sample_id", "reaction")
        .agg(
            coalesce(F.sum("exported"), lit(0.0)).alias("production"),
            coalesce(F.sum("imported"), lit(0.0)).alias("consumption"),
            count("exported").alias("n_producers"),
            count("imported").alias("n_consumers"),
        )
    )


def metabolite_totals(exchanges: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return ``reaction_totals`` joined with each reaction's metabolite name."""
    metabolite_names = annotations.groupBy("reaction").agg(
        F.min("metabolite").alias("metabolite")
    )
    return lookup_join(reaction_totals(exchanges), metabolite_names, "reaction").select(
        "sample_id",
        "reaction",
        "metabolite",
        "production",
        "consumption",
        "n_producers",
        "n_consumers",
    )


def diet_uptake(exchanges: DataFrame, medium: DataFrame) -> DataFrame:
    """Count communities with net uptake, and those at the import limit, for each reaction in the diet or results."""
    net_import = coalesce(F.sum("imported"), lit(0.0)) - coalesce(
        F.sum("exported"), lit(0.0)
    )
    uptakes = (
        aggregate_taxon_fluxes(exchanges)
        .groupBy("sample_id", "reaction")
        .agg(net_import.alias("uptake"))
    )
    limits = import_limits(medium)
    valid_uptake = when((col("uptake") > MIN_UPTAKE) & ~isnan("uptake"), col("uptake"))
    return (
        lookup_join(uptakes, limits, "reaction")
        .unionByName(limits, allowMissingColumns=True)
        .fillna({"import_limit": 0.0})
        .groupBy("reaction", "import_limit")
        .agg(
            count(valid_uptake).alias("n_using"),
            count_if(valid_uptake >= LIMITING_SHARE * col("import_limit")).alias(
                "n_limited"
            ),
            avg(valid_uptake).alias("mean_uptake"),
            F.max(valid_uptake).alias("max_uptake"),
        )
    )


def cross_feeding_flows(exchanges: DataFrame) -> DataFrame:
    """Compute the flow from each producer to each consumer, summed over the cohort.

    Within a sample and reaction, the smaller of supply and demand is allocated in proportion to each taxon's flux.
    """
    fluxes = materialize(
        aggregate_taxon_fluxes(exchanges.filter(col("abundance") > 0)), "amounts"
    )
    with_totals = with_group_aggregates(
        fluxes,
        ["sample_id", "reaction"],
        supply=F.sum("exported"),
        demand=F.sum("imported"),
    )
    matrix_entries = materialize(
        with_totals.dropna(subset=["supply", "demand"]).select(
            "sample_id",
            "reaction",
            "taxon",
            try_divide("exported", greatest("supply", "demand")).alias("left"),
            col("imported").alias("right"),
        ),
        "traded",
    )
    flows = layered_pair_totals(
        matrix_entries, item="taxon", row="reaction", layer="sample_id"
    )
    reaction_counts = layered_pair_totals(
        matrix_entries, item="taxon", row="sample_id", layer="reaction"
    ).drop("total")
    return flows.join(reaction_counts, ["first", "second"]).toDF(
        "producer", "consumer", "flow", "n_samples", "n_reactions"
    )


def cross_feeding_edges(exchanges: DataFrame) -> DataFrame:
    """Build ``(src, dst, weight)`` edges counting the sample-reaction pairs where ``src`` imports and ``dst`` exports."""
    roles = (
        exchanges.dropna(subset=["sample_id", "reaction", "taxon"])
        .groupBy("sample_id", "reaction", "taxon")
        .agg(
            F.max(when(col("flux") < 0, 1)).alias("left"),
            F.max(when(col("flux") > 0, 1)).alias("right"),
        )
    )
    edges = layered_pair_totals(
        materialize(roles, "roles"), item="taxon", row="reaction", layer="sample_id"
    )
    return edges.select("first", "second", "total").toDF("src", "dst", "weight")


def keystone_scores(exchanges: DataFrame) -> DataFrame:
    """Compute each taxon's consumer count and PageRank in the ``cross_feeding_edges`` graph."""
    edges = materialize(cross_feeding_edges(exchanges), "links")
    consumer_counts = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("n_consumers")
    )
    return lookup_join(page_rank(edges), consumer_counts, "node").select(
        col("node").alias("taxon"),
        coalesce("n_consumers", lit(0)).alias("n_consumers"),
        "score",
    )
