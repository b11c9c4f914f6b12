"""Compare model catalogs and identify the samples affected by a new model release.

``catalogs`` is the materialized output of ``bundles.model_catalogs`` with checksums added.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)

from commensa.functions.text import exact_column
from commensa.operators.communities import DEFAULT_CUTOFF
from commensa.scaling.joins import lookup_join
from commensa.scaling.tasks import collect_bounded
from commensa.schemas import STRING_ARRAY

MAX_RELEASES = 10_000


def compare_catalogs(catalogs: DataFrame) -> DataFrame:
    """Return each catalog row with its ``checksum``, bundle counts per model and species, and model version count.

    A version is a distinct (genus, species, checksum) tuple, with null treated as a value. Any remaining catalog
    columns are appended.
    """
    model_stats = catalogs.groupBy("id").agg(
        count_distinct("_bundle").alias("_n_bundles"),
        count_distinct(struct("genus", "species", "_checksum")).alias("_n_versions"),
    )
    species_stats = catalogs.groupBy("species").agg(
        count_distinct("_bundle").alias("_n_species_bundles")
    )
    count_cols = ["_n_bundles", "_n_species_bundles", "_n_versions"]
    leading_cols = [
        "_bundle",
        "id",
        "genus",
        "species",
        "file",
        "_checksum",
        *count_cols,
    ]
    output_cols = [
        "file_path",
        "model_id",
        *(name.lstrip("_") for name in leading_cols[2:]),
    ]
    extra_cols = [
        name
        for name in catalogs.columns
        if name not in (*leading_cols, "_member", "_place")
    ]
    compared = lookup_join(
        lookup_join(catalogs, model_stats, "id"), species_stats, "species"
    ).fillna(0, count_cols)
    return compared.select(*leading_cols, *map(exact_column, extra_cols)).toDF(
        *output_cols,
        *(
            f"listed_{name}" if name.lower() in output_cols else name
            for name in extra_cols
        ),
    )


def differing_models(compared: DataFrame) -> DataFrame:
    """Filter the ``compare_catalogs`` output to models that have multiple versions or are missing from some catalogs."""
    n_catalogs = compared.agg(count_distinct("file_path")).scalar()
    models = compared.dropna(subset="model_id").withColumn(
        "n_lacking", n_catalogs - col("n_bundles")
    )
    return models.filter((col("n_versions") > 1) | (col("n_lacking") > 0))


def release_impact(
    shares: DataFrame, catalogs: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarize model changes between consecutive releases for each sample in the materialized ``taxon_shares``.

    Counts the species above ``cutoff`` whose model was added, removed or changed. Samples with no such species do not
    need to be rebuilt or simulated again.
    """
    paths = collect_bounded(
        catalogs.select("_bundle").distinct(), MAX_RELEASES, "releases"
    )
    successors = dict(pairwise(sorted(paths[0].to_pylist())))
    old_paths, new_paths = (
        lit(list(releases)).cast(STRING_ARRAY)
        for releases in (successors, successors.values())
    )

    first_model = (
        F.min(struct("id", "_place", "_checksum")).dropFields("_place").alias("model")
    )
    models = (
        catalogs.dropna(subset=["id", "species"])
        .groupBy("_bundle", "species")
        .agg(first_model)
    )
    old_models = models.withColumn(
        "_bundle", try_element_at(map_from_arrays(old_paths, new_paths), col("_bundle"))
    )
    changes = (
        old_models.toDF("file_path", "taxon", "old")
        .join(models.toDF("file_path", "taxon", "new"), ["file_path", "taxon"], "full")
        .filter(
            array_contains(new_paths, col("file_path"))
            & ~col("old").eqNullSafe(col("new"))
        )
    )
    impact = (
        lookup_join(shares.filter(col("share") > cutoff), changes, "taxon", "inner")
        .groupBy("sample_id", "file_path")
        .agg(
            count_if(isnull("old")).alias("n_gained"),
            count_if(isnull("new")).alias("n_lost"),
            count_if(isnotnull("old") & isnotnull("new")).alias("n_changed"),
            F.sum("share").alias("affected_share"),
        )
    )
    sample_releases = (
        shares.select("sample_id")
        .distinct()
        .withColumn("file_path", explode(new_paths))
    )
    joined = sample_releases.join(impact, ["sample_id", "file_path"], "left")
    return joined.withColumn("rebuild", isnotnull("affected_share")).fillna(0)
