"""Build each sample's community (the taxa above an abundance cutoff that have a model) and its import limits.

A community has at most one member per catalog taxon, so after matching, per-sample windows and lists are bounded by
the catalog size regardless of the sample's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from commensa.functions.numbers import is_finite, sum_where
from commensa.operators.profiles import taxon_shares
from commensa.scaling.joins import lookup_join
from commensa.scaling.products import pair_totals
from commensa.scaling.tasks import collect_bounded
from commensa.schemas import STRING_ARRAY, require_columns, require_rank
from commensa.scratch import materialize

DEFAULT_CUTOFF = 0.0001
TRIAL_CUTOFFS = (0.0001, 0.001, 0.01, 0.05)
MAX_DIETS = 10_000


def select_model_per_taxon(catalog: DataFrame, rank: str) -> DataFrame:
    """Return ``(taxon, model_id)`` with the lowest model id for each taxon."""
    require_columns(catalog, ["id", require_rank(rank)], "the model catalog")
    return catalog.groupBy(col(rank).alias("taxon")).agg(F.min("id").alias("model_id"))


def match_taxa(
    profiles: DataFrame,
    catalog: DataFrame,
    rank: str = "species",
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return ``(sample_id, taxon, share, model_id)`` for shares above ``cutoff``; unmatched taxa get a null id."""
    shares = taxon_shares(profiles, rank).filter(col("share") > cutoff)
    return lookup_join(shares, select_model_per_taxon(catalog, rank), "taxon")


def community_members(matched: DataFrame) -> DataFrame:
    """Keep the ``match_taxa`` rows that have a model and add ``abundance``, the share renormalised per sample."""
    abundance = col("share") / F.sum("share").over(Window.partitionBy("sample_id"))
    return matched.filter(col("model_id").isNotNull()).select(
        "sample_id", "taxon", "model_id", "share", abundance.alias("abundance")
    )


def build_communities(
    profiles: DataFrame,
    catalog: DataFrame,
    rank: str = "species",
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the ``community_members`` of every sample from raw or cleaned profiles."""
    return community_members(match_taxa(profiles, catalog, rank, cutoff))


def community_manifest(matched: DataFrame) -> DataFrame:
    """Summarise ``match_taxa`` per sample: the taxon count, and the count, fraction and abundance with a model."""
    return matched.groupBy("sample_id").agg(
        count("*").alias("n_taxa"),
        count("model_id").alias("n_matched"),
        (count("model_id") / count("*")).alias("matched_fraction"),
        sum_where(col("model_id").isNotNull(), "share").alias("matched_abundance"),
    )


def model_exchanges(catalog: DataFrame) -> DataFrame:
    """Return ``(model_id, exchanges)`` with each model's distinct reactions, or an empty array if none are listed."""
    empty_array = array().cast(STRING_ARRAY)
    exchanges = (
        coalesce("exchanges", empty_array)
        if "exchanges" in catalog.columns
        else empty_array
    )
    return catalog.select(
        col("id").alias("model_id"),
        sort_array(array_distinct(array_compact(exchanges))).alias("exchanges"),
    )


def import_limits(medium: DataFrame) -> DataFrame:
    """Return ``(reaction, import_limit)`` with each reaction's maximum finite flux, or null if it has none."""
    require_columns(medium, ["reaction", "flux"], "the medium")
    return medium.groupBy("reaction").agg(
        F.max(when(is_finite("flux"), col("flux"))).alias("import_limit")
    )


def apply_medium(
    members: DataFrame, catalog: DataFrame, medium: DataFrame
) -> DataFrame:
    """Return each sample's exchange reactions with the medium's import limit, defaulting to 0."""
    reactions = (
        lookup_join(members, model_exchanges(catalog), "model_id")
        .select("sample_id", explode("exchanges").alias("reaction"))
        .groupBy("sample_id", "reaction")
        .agg(count("*").alias("n_members"))
    )
    return lookup_join(reactions, import_limits(medium), "reaction").withColumns(
        {
            "import_limit": coalesce("import_limit", lit(0.0)),
            "in_medium": col("import_limit").isNotNull(),
        }
    )


def compare_diets(limits: DataFrame, diets: DataFrame) -> DataFrame:
    """Return the stored ``apply_medium`` rows whose limit differs under any of the ``diets``, with change statistics.

    ``diets`` contains the rows of several diets, identified by ``bundle``. Ties on the limit go to the first diet by
    name. Each reaction is compared once, regardless of how many samples contain it.
    """
    diet_names = collect_bounded(diets.select("bundle").distinct(), MAX_DIETS, "diets")[
        0
    ].to_pylist()
    diet_limits = (
        diets.filter(is_finite("flux"))
        .groupBy("bundle", "reaction")
        .agg(F.max("flux").alias("limit"))
    )
    current_limit = col("current_limit")
    limit = coalesce("limit", lit(0.0))
    limits = limits.select(
        "sample_id", "reaction", "n_members", col("import_limit").alias("current_limit")
    )
    diet_name = explode(lit(diet_names).cast(STRING_ARRAY))
    reactions = (
        limits.select("reaction", current_limit)
        .distinct()
        .withColumn("bundle", diet_name)
    )
    changes = (
        lookup_join(reactions, diet_limits, ["bundle", "reaction"])
        .groupBy("reaction")
        .agg(
            count_distinct(limit).alias("n_limits"),
            count_if(limit < current_limit).alias("n_lower"),
            count_if(limit > current_limit).alias("n_higher"),
            F.min(limit).alias("min_limit"),
            min_by("bundle", struct(limit, "bundle")).alias("min_diet"),
            F.max(limit).alias("max_limit"),
            min_by("bundle", struct(-limit, "bundle")).alias("max_diet"),
        )
        .filter(col("n_lower") + col("n_higher") > 0)
    )
    return lookup_join(
        limits, materialize(changes, "diet-changes"), "reaction", "inner"
    )


def compare_cutoffs(
    profiles: DataFrame,
    catalog: DataFrame,
    rank: str = "species",
    cutoffs: Sequence[float] = TRIAL_CUTOFFS,
) -> DataFrame:
    """Return one row per cutoff with community sizes and retained abundance, computed in a single pass."""
    sample_aggs, cutoff_aggs = [], []
    for i, cutoff in enumerate(cutoffs):
        is_member = col("model_id").isNotNull() & (col("share") > cutoff)
        sample_aggs += [
            count_if(is_member).alias(f"size_{i}"),
            sum_where(is_member, "share").alias(f"kept_{i}"),
        ]
        size = col(f"size_{i}")
        cutoff_aggs.append(
            struct(
                lit(float(cutoff)).alias("cutoff"),
                count_if(size > 0).alias("n_samples"),
                count_if(size == 0).alias("n_lost"),
                coalesce(F.sum(size), lit(0)).alias("n_members"),
                coalesce(F.max(size), lit(0)).alias("max_members"),
                avg(f"kept_{i}").alias("mean_kept"),
            )
        )
    shares = lookup_join(
        taxon_shares(profiles, rank), select_model_per_taxon(catalog, rank), "taxon"
    )
    return (
        shares.groupBy("sample_id")
        .agg(*sample_aggs)
        .agg(array(*cutoff_aggs).alias("rows"))
        .select(inline("rows"))
    )


def cooccurrence(members: DataFrame) -> DataFrame:
    """Compute the shared community count, Jaccard index and lift for each pair of co-occurring taxa."""
    presence = materialize(members.select("sample_id", "taxon"), "members")
    n_samples = presence.agg(count_distinct("sample_id")).scalar()
    pairs = (
        pair_totals(
            presence.withColumns({"left": lit(1), "right": lit(1)}),
            item="taxon",
            row="sample_id",
        )
        .filter(col("first") < col("second"))
        .select(
            col("first").alias("species_a"),
            col("second").alias("species_b"),
            col("total").cast("long").alias("n_both"),
        )
    )
    prevalence = presence.groupBy("taxon").count()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, prevalence.toDF(f"species_{side}", f"n_{side}"), f"species_{side}"
        )
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return pairs.withColumns(
        {
            "jaccard": n_both / (n_a + n_b - n_both),
            "lift": n_both / n_a * n_samples / n_b,
        }
    )
