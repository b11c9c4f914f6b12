"""Queries measuring model catalog coverage of the taxonomic profiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from commensa.operators import coverage, overrides
from commensa.operators.profiles import positive_abundances
from commensa.plans import coverage as coverage_jobs
from commensa.queries.shared_sql import (
    BOTH_RANKS_CTE,
    POSITIVE_PROFILES_CTE,
    RENAMES_CTE,
    cleaned_profiles_cte,
    communities_cte,
    renamed_profiles_cte,
)
from commensa.scaling.tasks import run_concurrently
from commensa.schemas import RANKS
from commensa.scratch import scratch_path
from commensa.sources.tables import read_cohort_tables, concat_tables


def _compute_coverage(spark: SparkSession, data_dir: str) -> coverage.Coverage:
    profiles, catalog, rules = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_catalog", "taxon_overrides"
    )
    return coverage.check_coverage(profiles, catalog, overrides=rules)


def check_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coverage check at species rank, write its reports, and return the cleaned abundances."""
    profiles, catalog, rules = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_catalog", "taxon_overrides"
    )
    out_dir = scratch_path(spark, "coverage")
    return coverage_jobs.check_model_coverage(
        profiles, catalog, out_dir, overrides=rules
    ).post_qc


CHECK_MODEL_COVERAGE_SQL = (
    f"WITH RECURSIVE {cleaned_profiles_cte('species')} SELECT * FROM cleaned"
)


def unmatched_taxa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species and genera without a model, ranked by frequency, and write them to CSV."""
    profiles, catalog = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_catalog"
    )

    def report_unmatched(rank: str) -> DataFrame:
        unmatched = coverage.check_coverage(profiles, catalog, rank).unmatched
        coverage_jobs.write_unmatched(
            unmatched, scratch_path(spark, f"unmatched-{rank}")
        )
        return unmatched.select(lit(rank).alias("level"), "*")

    return concat_tables(
        run_concurrently(spark, *(partial(report_unmatched, rank) for rank in RANKS))
    )


UNMATCHED_TAXA_REPORT_SQL = f"""
WITH {BOTH_RANKS_CTE}
SELECT level, taxon, count(*) AS n_rows, median(abundance) AS median_abundance, avg(abundance) AS mean_abundance,
       max(abundance) AS max_abundance, row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, taxon) AS position
FROM by_level ANTI JOIN modelled USING (level, taxon) WHERE taxon IS NOT NULL GROUP BY level, taxon
"""


def override_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxon renamed by the override rules, its final name, and whether it has a model before and after."""
    tables = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "taxon_overrides", "model_catalog"
    )
    return overrides.describe_overrides(*tables)


OVERRIDE_EFFECTS_SQL = f"""
WITH RECURSIVE {BOTH_RANKS_CTE}, {RENAMES_CTE},
changed AS (
    SELECT level, old_name, new_name, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
           sum(abundance) AS total_abundance
    FROM by_level JOIN renames ON old_name = taxon WHERE new_name IS DISTINCT FROM old_name GROUP BY ALL)
SELECT *, EXISTS (FROM modelled m WHERE m.level = c.level AND taxon = old_name) AS modelled_before,
       EXISTS (FROM modelled m WHERE m.level = c.level AND taxon = new_name) AS modelled_after
FROM changed c
"""


def suggest_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest override rules by fuzzy matching unmodelled species to catalog names, and write them to CSV."""
    proposals = overrides.propose_overrides(
        *read_cohort_tables(spark, data_dir, "taxon_profiles", "model_catalog")
    )
    coverage_jobs.write_overrides(proposals, scratch_path(spark, "suggested-overrides"))
    return proposals


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total abundance of modelled taxa per sample, and whether the sample can be simulated."""
    return _compute_coverage(spark, data_dir).samples


SAMPLE_COVERAGE_SQL = f"""
WITH RECURSIVE {renamed_profiles_cte("species")}
SELECT sample_id, count(DISTINCT taxon) AS n_taxa, count(DISTINCT species) AS n_modelled, n_modelled > 0 AS usable,
       sum(abundance) FILTER (species IS NOT NULL) AS found_fraction
FROM renamed LEFT JOIN (SELECT DISTINCT species FROM model_catalog) ON species = taxon
WHERE sample_id IS NOT NULL AND taxon IS NOT NULL GROUP BY sample_id
"""


def drop_unevaluable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep positive-abundance rows, including unmodelled taxa, for samples that can be simulated without overrides."""
    profiles, catalog = read_cohort_tables(
        spark, data_dir, "taxon_profiles", "model_catalog"
    )
    return coverage.drop_unevaluable_samples(
        positive_abundances(profiles, "row_no", *RANKS), catalog, "species"
    )


DROP_UNEVALUABLE_SAMPLES_SQL = f"""
WITH {POSITIVE_PROFILES_CTE}
SELECT sample_id, row_no, species, genus, abundance FROM positive
WHERE sample_id IN (SELECT sample_id FROM positive SEMI JOIN model_catalog USING (species))
"""


def found_fraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of per-sample modelled abundance across the cohort."""
    return _compute_coverage(spark, data_dir).found_summary


FOUND_FRACTION_SUMMARY_SQL = f"""
WITH RECURSIVE {cleaned_profiles_cte("species")},
found AS (SELECT sum(abundance) AS x FROM cleaned GROUP BY sample_id),
fenced AS (
    SELECT x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER () AS q,
           x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM found)
SELECT count(*) AS n_samples, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
"""


def rank_coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sample's modelled abundance at species and genus rank to help choose a rank."""
    return coverage.compare_ranks(
        *read_cohort_tables(spark, data_dir, "taxon_profiles", "model_catalog")
    )


RANK_COVERAGE_COMPARISON_SQL = f"""
WITH {POSITIVE_PROFILES_CTE},
flagged AS (
    SELECT *, (species IN (SELECT species FROM model_catalog)) IS TRUE AS by_species,
           (genus IN (SELECT genus FROM model_catalog)) IS TRUE AS by_genus
    FROM positive WHERE sample_id IS NOT NULL)
SELECT sample_id, sum(abundance) AS total_abundance,
       sum(if(by_species, abundance, 0)) / total_abundance AS species_share,
       sum(if(by_genus, abundance, 0)) / total_abundance AS genus_share,
       sum(if(by_genus AND NOT by_species, abundance, 0)) / total_abundance AS genus_only_share,
       sum(if(genus IS NULL AND species IS NULL, abundance, 0)) / total_abundance AS unnamed_share
FROM flagged GROUP BY sample_id
"""


def catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort prevalence and abundance of each model's species, including unused models."""
    return coverage.model_usage(
        *read_cohort_tables(spark, data_dir, "taxon_profiles", "model_catalog")
    )


CATALOG_USAGE_SQL = f"""
WITH {communities_cte()}
SELECT id AS model_id, species, species IS NOT NULL AND id = min(id) OVER (PARTITION BY species) AS chosen,
       count(share) AS n_samples,
       coalesce(count(share) / nullif((SELECT count(DISTINCT sample_id) FROM shares), 0), 0) AS prevalence,
       avg(share) AS mean_share, max(share) AS max_share
FROM model_catalog LEFT JOIN shares ON taxon = species GROUP BY id, species
"""


def greedy_models_to_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily rank up to ten missing species whose models would most improve poorly covered samples."""
    return coverage.pick_models_to_add(
        *read_cohort_tables(spark, data_dir, "taxon_profiles", "model_catalog")
    )
