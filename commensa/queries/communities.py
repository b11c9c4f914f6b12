"""Queries on sample communities and compositions."""

from pyspark.sql import DataFrame, SparkSession

from commensa.learning.community_types import find_community_types
from commensa.learning.compositions import Compositions
from commensa.learning.ordination import ordinate
from commensa.operators import communities
from commensa.operators.counts import CONTROL_SAMPLES
from commensa.operators.neighbours import nearest_neighbours
from commensa.operators.profiles import (
    SampleIds,
    exclude_samples,
    first_samples,
    taxon_shares,
)
from commensa.operators.releases import release_impact
from commensa.plans.stores import CommunityStore
from commensa.queries import shared_sql
from commensa.queries.inputs import work_files
from commensa.scaling.tasks import ensure_min_partitions
from commensa.schemas import MEDIUM_SCHEMA
from commensa.scratch import materialize, scratch_path
from commensa.sources import bundles
from commensa.sources.delimited import write_table
from commensa.sources.files import select_packed_files
from commensa.sources.tables import cohort_table, read_cohort_tables

TRIAL_SAMPLES = 10

_COMMUNITIES_CTE = shared_sql.communities_cte()


def _load_profiles_and_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_cohort_tables(spark, data_dir, "taxon_profiles", "model_catalog")


def _load_genus_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxon_shares(cohort_table(spark, data_dir, "taxon_profiles"), "genus")


def select_samples(
    spark: SparkSession,
    data_dir: str,
    excluded_ids: SampleIds = CONTROL_SAMPLES,
    limit: int | None = TRIAL_SAMPLES,
) -> DataFrame:
    """Select all rows of the first ``limit`` samples in file order for a trial run, skipping ``excluded_ids``."""
    selected = first_samples(
        exclude_samples(cohort_table(spark, data_dir, "taxon_profiles"), excluded_ids),
        limit,
        "row_no",
    )
    return selected.select(
        "row_no", "sample_id", "sample_position", "abundance", "genus", "species"
    )


SELECT_SAMPLES_SQL = """
WITH places AS (
    SELECT sample_id, (row_number() OVER (ORDER BY min(row_no)))::INT AS sample_position
    FROM taxon_profiles WHERE sample_id NOT IN ('POOL_CTRL', 'BLANK') GROUP BY sample_id)
SELECT row_no, sample_id, sample_position, abundance, genus, species
FROM taxon_profiles JOIN places USING (sample_id) WHERE sample_position <= 10
"""


def build_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a community store and return each sample's modelled species above the cutoff, with rescaled shares."""
    store = CommunityStore(spark, scratch_path(spark, "communities"))
    store.build(*_load_profiles_and_catalog(spark, data_dir))
    return store.members()


BUILD_COMMUNITIES_SQL = f"WITH {_COMMUNITIES_CTE} SELECT * FROM members"


def community_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample counts of species above the cutoff and the count and share with a model; also write a CSV."""
    matched = communities.match_taxa(*_load_profiles_and_catalog(spark, data_dir))
    manifest = materialize(communities.community_manifest(matched), "manifest")
    write_table(manifest, scratch_path(spark, "community-manifest"))
    return manifest


COMMUNITY_MANIFEST_SQL = f"""
WITH {_COMMUNITIES_CTE}
SELECT sample_id, count(*) AS n_taxa, count(model_id) AS n_matched, n_matched / n_taxa AS matched_fraction,
       sum(if(model_id IS NULL, 0, share)) AS matched_abundance
FROM shares WHERE share > 0.0001 GROUP BY sample_id
"""


def apply_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's import limits: the diet flux for every reaction its members can exchange."""
    profiles, catalog, medium = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_catalog", "diet_medium"
    )
    return communities.apply_medium(
        communities.build_communities(profiles, catalog), catalog, medium
    )


APPLY_MEDIUM_SQL = f"""
WITH {_COMMUNITIES_CTE},
listed AS (SELECT DISTINCT id AS model_id, unnest(exchanges) AS reaction FROM model_catalog),
diet AS (SELECT reaction, max(flux) AS flux FROM diet_medium WHERE isfinite(flux) GROUP BY reaction)
SELECT sample_id, reaction, count(*) AS n_members, coalesce(flux, 0) AS import_limit, flux IS NOT NULL AS in_medium
FROM members JOIN listed USING (model_id) LEFT JOIN diet USING (reaction) WHERE reaction IS NOT NULL GROUP BY ALL
"""


def cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare community size, which drives simulation cost, with retained abundance across abundance cutoffs."""
    return communities.compare_cutoffs(*_load_profiles_and_catalog(spark, data_dir))


CUTOFF_SENSITIVITY_SQL = f"""
WITH {_COMMUNITIES_CTE},
cutoffs AS (SELECT unnest([0.0001, 0.001, 0.01, 0.05]::DOUBLE[]) AS cutoff),
per_sample AS (
    SELECT cutoff, sample_id, count(model_id) FILTER (share > cutoff) AS size,
           sum(if(share > cutoff AND model_id IS NOT NULL, share, 0)) AS kept
    FROM shares, cutoffs GROUP BY cutoff, sample_id)
SELECT cutoff, count(*) FILTER (size > 0) AS n_samples, count(*) FILTER (size = 0) AS n_lost,
       coalesce(sum(size), 0)::BIGINT AS n_members, coalesce(max(size), 0) AS max_members, avg(kept) AS mean_kept
FROM cutoffs LEFT JOIN per_sample USING (cutoff) GROUP BY cutoff
"""


def taxon_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, Jaccard similarity and lift for pairs of modelled species across communities."""
    return communities.cooccurrence(
        communities.build_communities(*_load_profiles_and_catalog(spark, data_dir))
    )


TAXON_COOCCURRENCE_SQL = f"""
WITH {_COMMUNITIES_CTE},
counted AS (SELECT sample_id, taxon, count(*) OVER (PARTITION BY taxon) AS n FROM members),
pairs AS (
    SELECT a.taxon AS species_a, b.taxon AS species_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b ON a.sample_id = b.sample_id AND a.taxon < b.taxon GROUP BY ALL)
SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT sample_id) FROM members) / (n_a * n_b) AS lift
FROM pairs
"""


def nearest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's five nearest neighbours by genus composition, to detect duplicate or swapped samples."""
    return nearest_neighbours(_load_genus_shares(spark, data_dir))


def community_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples into four types by genus composition and write each type's mean vector as CSV."""
    clusters = find_community_types(
        Compositions.of(_load_genus_shares(spark, data_dir))
    )
    write_table(clusters.means, scratch_path(spark, "type-means"))
    return clusters.samples.withColumnRenamed("n_taxa", "n_genera")


def profile_ordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample onto the three principal axes of genus composition and write the axes as CSV."""
    ordination = ordinate(Compositions.of(_load_genus_shares(spark, data_dir)))
    write_table(ordination.axes, scratch_path(spark, "ordination-axes"))
    return ordination.scores


def diet_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sample import limits that the bundled diets would change, with their minimum and maximum."""
    profiles, catalog, medium = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_catalog", "diet_medium"
    )
    limits = communities.apply_medium(
        communities.build_communities(profiles, catalog), catalog, medium
    )
    files = work_files(spark, data_dir, "bundles", bundles.BUNDLE_SUFFIX)
    diets = bundles.bundle_table(files, bundles.MEDIUM_MEMBER, MEDIUM_SCHEMA).rows
    return communities.compare_diets(materialize(limits, "limits"), diets)


def model_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the samples whose communities change with each model release, so only those are simulated again."""
    profiles, releases = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_releases"
    )
    files = ensure_min_partitions(
        select_packed_files(releases, "file_path", bundles.BUNDLE_SUFFIX, "releases")
    )
    catalogs = materialize(
        bundles.with_checksums(bundles.model_catalogs(files).rows, files), "catalogs"
    )
    return release_impact(
        materialize(taxon_shares(profiles, "species"), "shares"), catalogs
    )
