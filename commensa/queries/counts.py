"""Queries over ASV read counts and derived abundances."""

from pyspark.sql import DataFrame, SparkSession

from commensa.operators import amplicons, counts
from commensa.operators.hits import select_best_hits
from commensa.operators.rarefaction import rarefy
from commensa.operators.reassignment import N_PASSES, reassign_reads
from commensa.plans import annotation
from commensa.plans import counts as count_jobs
from commensa.queries.shared_sql import (
    ANNOTATED_COUNTS_CTE,
    BEST_HITS_CTE,
    PATCHED_TAXONOMY_CTE,
    TOP_HITS_CTE,
    communities_cte,
)
from commensa.scratch import scratch_path
from commensa.sources.tables import cohort_table, read_cohort_tables


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate counts before annotation and quarantine samples whose abundances would be undefined."""
    tables = read_cohort_tables(spark, data_dir, "asv_counts", "asv_sequences")
    return count_jobs.screen_counts(*tables, scratch_path(spark, "screened-counts"))


VALIDATE_COUNTS_SQL = """
SELECT sample_id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches, n_rows - count(DISTINCT asv) AS n_repeated,
       count(*) FILTER (count IS NULL OR count < 0) AS n_bad,
       count(DISTINCT asv) FILTER (seq_id IS NULL) AS n_unsequenced,
       coalesce(sum(count) FILTER (count > 0), 0)::BIGINT AS reads,
       CASE WHEN n_bad > 0 THEN 'bad_count' WHEN reads = 0 THEN 'no_reads' ELSE 'ok' END AS status
FROM asv_counts LEFT JOIN (SELECT DISTINCT seq_id FROM asv_sequences WHERE sequence <> '') ON seq_id = asv
GROUP BY sample_id
"""


def export_asv_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ASVs with positive read counts as FASTA for annotation, then read back and return the records."""
    tables = read_cohort_tables(spark, data_dir, "asv_counts", "asv_sequences")
    return count_jobs.export_asv_fasta(*tables, scratch_path(spark, "asv-export"))


EXPORT_ASV_FASTA_SQL = """
SELECT DISTINCT seq_id, seq_id || ' size=' || reads AS header, upper(sequence) AS sequence
FROM asv_sequences JOIN (SELECT asv, sum(count) AS reads FROM asv_counts WHERE count > 0 GROUP BY asv) ON asv = seq_id
WHERE regexp_full_match(seq_id, '[!-~]+') AND regexp_full_match(sequence, '[A-Za-z]+')
"""


def sample_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth, richness and diversity per sample to detect low depth or low evenness before modelling."""
    return counts.diversity(cohort_table(spark, data_dir, "asv_counts"))


SAMPLE_DIVERSITY_SQL = """
WITH per_asv AS (
    SELECT sample_id, asv, sum(count) FILTER (count > 0) AS n FROM asv_counts GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY sample_id) AS p FROM per_asv)
SELECT sample_id, coalesce(sum(n), 0)::BIGINT AS reads, count(n) AS richness, 0 - sum(p * ln(p)) AS shannon,
       1 / sum(p * p) AS inverse_simpson, first(asv ORDER BY n DESC, asv) FILTER (n > 0) AS top_asv, max(p) AS top_share
FROM shares GROUP BY sample_id
"""


def approx_asv_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch, monthly and cumulative distinct ASV counts to check whether richness has saturated."""
    return counts.estimate_richness(cohort_table(spark, data_dir, "asv_counts"))


def rarefy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsample 5,000 reads from each sample with at least that many, to normalize sequencing depth."""
    return rarefy(cohort_table(spark, data_dir, "asv_counts"))


def annotate_counts_from_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative abundances and annotate each ASV with its best-hit genome from an external aligner."""
    tables = read_cohort_tables(spark, data_dir, "asv_counts", "search_hits")
    return annotation.annotate_from_hits(
        "cohort", *tables, scratch_path(spark, "annotation")
    ).abundances


ANNOTATE_COUNTS_FROM_HITS_SQL = f"WITH {ANNOTATED_COUNTS_CTE} SELECT * FROM annotated"


def map_genomes_to_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map genome IDs in the annotated abundances to genus and species, and export the sorted profiles."""
    asv_counts, hits, taxonomy_key = read_cohort_tables(
        spark, data_dir, "asv_counts", "search_hits", "taxonomy_key"
    )
    abundances = amplicons.genome_abundances(asv_counts, select_best_hits(hits))
    return annotation.export_profiles(
        abundances, taxonomy_key, scratch_path(spark, "profiles")
    )


MAP_GENOMES_TO_TAXA_SQL = f"""
WITH {ANNOTATED_COUNTS_CTE}, {PATCHED_TAXONOMY_CTE}
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY abundance DESC, genus NULLS LAST, species NULLS LAST)
           AS position,
       abundance, genus, species
FROM annotated LEFT JOIN patched_key ON id = genome_id WHERE abundance > 0
"""


def amplicon_found_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sample's reads assigned to modelled species, using raw counts and hits."""
    tables = read_cohort_tables(
        spark, data_dir, "asv_counts", "search_hits", "taxonomy_key", "model_catalog"
    )
    return amplicons.modelled_read_share(*tables)


AMPLICON_FOUND_FRACTION_SQL = f"""
WITH {ANNOTATED_COUNTS_CTE}, {PATCHED_TAXONOMY_CTE}
SELECT sample_id, count(DISTINCT species) AS n_species, sum(abundance) AS found_fraction
FROM annotated JOIN patched_key ON id = genome_id
WHERE abundance > 0 AND species IN (SELECT species FROM model_catalog) GROUP BY sample_id
"""


def read_retention_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads retained per sample at each stage from sequencing to metabolic model matching."""
    tables = read_cohort_tables(
        spark, data_dir, "asv_counts", "search_hits", "taxonomy_key", "model_catalog"
    )
    return amplicons.retention_funnel(*tables)


READ_RETENTION_FUNNEL_SQL = f"""
WITH {BEST_HITS_CTE}, {PATCHED_TAXONOMY_CTE},
fates AS (
    SELECT sample_id, greatest(count, 0) AS n, accession IS NOT NULL AS hit,
           accession IN (SELECT id FROM patched_key WHERE species IS NOT NULL) AS named,
           accession IN (SELECT id FROM patched_key WHERE species IN (SELECT species FROM model_catalog)) AS modelled,
           pident < 97 OR 10 * query_length::BIGINT > 11 * align_length::BIGINT AS weak
    FROM asv_counts LEFT JOIN best USING (asv))
SELECT sample_id, sum(n)::BIGINT AS reads, sum(if(hit, n, 0))::BIGINT AS reads_hit,
       sum(if(named, n, 0))::BIGINT AS reads_named, sum(if(modelled, n, 0))::BIGINT AS reads_modelled,
       sum(if(modelled AND weak, n, 0))::BIGINT AS reads_weak
FROM fates GROUP BY sample_id
"""


def copy_number_corrected_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct abundances for each genome's 16S copy number so they reflect cells rather than reads."""
    return amplicons.correct_copy_number(
        *read_cohort_tables(
            spark, data_dir, "asv_counts", "search_hits", "rrna_regions"
        )
    )


COPY_NUMBER_CORRECTED_ABUNDANCE_SQL = f"""
WITH {BEST_HITS_CTE},
genes AS (
    SELECT genome_id AS accession, count(DISTINCT (seq_id, start_pos, end_pos)) AS n
    FROM rrna_regions WHERE product = '16S_rRNA' GROUP BY ALL),
summed AS (
    SELECT sample_id, accession AS genome_id, sum(count)::BIGINT AS reads, coalesce(n, 1) AS copies
    FROM asv_counts JOIN best USING (asv) LEFT JOIN genes USING (accession) WHERE count > 0 GROUP BY ALL)
SELECT *, reads / copies / sum(reads / copies) OVER (PARTITION BY sample_id) AS abundance FROM summed
"""


def amplicon_shotgun_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genus-level relative abundances for samples with both amplicon and shotgun profiles."""
    tables = read_cohort_tables(
        spark, data_dir, "asv_counts", "search_hits", "taxonomy_key", "taxon_profiles"
    )
    return amplicons.compare_with_shotgun(*tables)


AMPLICON_SHOTGUN_AGREEMENT_SQL = f"""
WITH {BEST_HITS_CTE}, {communities_cte(rank="genus")},
genera AS (SELECT id AS accession, min(genus) AS taxon FROM taxonomy_key WHERE genus IS NOT NULL GROUP BY id),
amplicon AS (
    SELECT sample_id, taxon, sum(count) / sum(sum(count)) OVER (PARTITION BY sample_id) AS share
    FROM asv_counts JOIN best USING (asv) JOIN genera USING (accession) WHERE count > 0 GROUP BY sample_id, taxon)
SELECT sample_id, count(a.share) AS n_amplicon, count(s.share) AS n_shotgun, count(a.share + s.share) AS n_shared,
       sum(least(coalesce(a.share, 0), coalesce(s.share, 0))) AS overlap
FROM amplicon a FULL JOIN shares s USING (sample_id, taxon) GROUP BY ALL HAVING n_amplicon > 0 AND n_shotgun > 0
"""


def reassign_ambiguous_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute reads of ASVs with tied best hits across candidate species, weighted by within-sample abundance."""
    return reassign_reads(
        *read_cohort_tables(
            spark, data_dir, "asv_counts", "search_hits", "taxonomy_key"
        )
    )


REASSIGN_AMBIGUOUS_READS_SQL = f"""
WITH RECURSIVE {TOP_HITS_CTE},
candidates AS (
    SELECT DISTINCT asv, species FROM top_hits JOIN taxonomy_key ON id = accession WHERE species IS NOT NULL),
per_asv AS (SELECT sample_id, asv, sum(count) AS n FROM asv_counts WHERE count > 0 GROUP BY ALL),
passes AS (
    SELECT 0 AS pass, sample_id, asv, species, n, count(*) OVER (PARTITION BY sample_id, asv) AS ways, n / ways AS part
    FROM per_asv JOIN candidates USING (asv)
    UNION ALL
    SELECT pass + 1, sample_id, asv, species, n, ways, n * total / sum(total) OVER (PARTITION BY sample_id, asv)
    FROM (SELECT *, sum(part) OVER (PARTITION BY sample_id, species) AS total FROM passes WHERE pass < {N_PASSES}))
SELECT sample_id, species, sum(part) AS reads, sum(part) / sum(sum(part)) OVER (PARTITION BY sample_id) AS abundance,
       sum(if(ways = 1, n, 0))::BIGINT AS unique_reads
FROM passes WHERE pass = {N_PASSES} GROUP BY sample_id, species QUALIFY sum(part) >= 0.001
"""
