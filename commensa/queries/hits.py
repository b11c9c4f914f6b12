"""Queries over alignment hits."""

from pyspark.sql import DataFrame, SparkSession

from commensa.operators import hits, taxonomy
from commensa.queries.inputs import genome_files
from commensa.queries.shared_sql import (
    BEST_HITS_CTE,
    PATCHED_TAXONOMY_CTE,
    TOP_HITS_CTE,
)
from commensa.scratch import materialize, scratch_path
from commensa.sources.delimited import write_table
from commensa.sources.tables import cohort_table, read_cohort_tables


def cap_hit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit merged search results to the top 500 database records per ASV."""
    capped_hits = hits.cap_targets(cohort_table(spark, data_dir, "search_hits"))
    return capped_hits.select(
        "hit_order", "asv", "accession", "title", "score", "target_rank"
    )


CAP_HIT_TARGETS_SQL = """
WITH ranked AS (
    SELECT asv, title, row_number() OVER (PARTITION BY asv ORDER BY max(score) DESC NULLS LAST, title) AS place
    FROM search_hits GROUP BY asv, title)
SELECT hit_order, asv, accession, title, score, place::INT AS target_rank
FROM search_hits JOIN ranked USING (asv, title) WHERE place <= 500
"""


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits tied for the highest bit score per ASV, to inspect the candidates before tie-breaking."""
    return hits.top_hits(cohort_table(spark, data_dir, "search_hits"))


TOP_HITS_SQL = f"WITH {TOP_HITS_CTE} SELECT * FROM top_hits"


def pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ASVs by whether their best hit passes both quality checks."""
    best_hits = hits.select_best_hits(
        cohort_table(spark, data_dir, "search_hits"),
        "pident",
        "query_length",
        "align_length",
    )
    return hits.pass_counts(hits.flag_hits(best_hits))


PASS_COUNTS_SQL = f"""
WITH {BEST_HITS_CTE}
SELECT if(isnan(pident), NULL, pident >= 97) AND query_length / nullif(align_length, 0) <= 1.1 AS passed,
       count(*) AS n_asvs
FROM best WHERE passed IS NOT NULL GROUP BY ALL
"""


def best_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ASV's best hit with its quality flags and a label listing all tied genomes, and write it to TSV."""
    columns = (
        "asv",
        "hit_order",
        "accession",
        "title",
        "query_length",
        "align_length",
        "pident",
        "bitscore",
    )
    best_hits = hits.best_hit(
        cohort_table(spark, data_dir, "search_hits").select(*columns)
    )
    report = materialize(hits.flag_hits(best_hits).drop("query_length"), "best-hits")
    write_table(report, scratch_path(spark, "best-hit-report"), sep="\t")
    return report


BEST_HIT_REPORT_SQL = f"""
WITH {TOP_HITS_CTE}, {BEST_HITS_CTE},
ties AS (
    SELECT asv, count(*) AS n_top, string_agg(DISTINCT accession, ';' ORDER BY accession) AS genomes
    FROM top_hits GROUP BY asv)
SELECT asv, hit_order, accession, title, align_length, pident, bitscore, n_top,
       concat_ws(';', genomes, align_length, if(isnan(pident), 'NaN', printf('%.15g', pident))) AS name,
       query_length / nullif(align_length, 0) AS length_ratio,
       CASE WHEN NOT isnan(pident) THEN pident >= 97 END AS pident_ok,
       length_ratio <= 1.1 AS length_ratio_ok, pident_ok AND length_ratio_ok AS passed
FROM best JOIN ties USING (asv)
"""


def hit_quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ASVs by identity check result and length ratio to assess the pass rate and the choice of cutoff."""
    return hits.quality_histogram(cohort_table(spark, data_dir, "search_hits"))


HIT_QUALITY_HISTOGRAM_SQL = f"""
WITH {BEST_HITS_CTE},
bins AS (
    SELECT pident >= 97 AND NOT isnan(pident) AS pident_ok,
           ceil(100 * query_length::BIGINT / align_length)::BIGINT AS ratio_pct, count(*) AS n_asvs
    FROM best WHERE align_length > 0 GROUP BY ALL)
SELECT *, pident_ok AND ratio_pct <= 110 AS passed, (sum(n_asvs) OVER (PARTITION BY passed))::BIGINT AS n_same_verdict
FROM bins
"""


def tied_hit_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific taxon shared by each ASV's tied best hits, exposing arbitrary species assignments."""
    return taxonomy.consensus_taxa(
        *read_cohort_tables(spark, data_dir, "search_hits", "taxonomy_key")
    )


TIED_HIT_CONSENSUS_SQL = f"""
WITH {TOP_HITS_CTE}
SELECT asv, count(DISTINCT accession) AS n_genomes, count(DISTINCT species) AS n_species,
       count(DISTINCT genus) AS n_genera, count(DISTINCT family) AS n_families,
       CASE 1 WHEN n_species THEN 'species' WHEN n_genera THEN 'genus' WHEN n_families THEN 'family' ELSE 'none' END
           AS level,
       CASE 1 WHEN n_species THEN min(species) WHEN n_genera THEN min(genus) WHEN n_families THEN min(family) END
           AS taxon
FROM top_hits LEFT JOIN taxonomy_key ON id = accession GROUP BY asv
"""


def indistinguishable_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of genomes linked by tied best hits, which the amplicons cannot distinguish."""
    return taxonomy.tied_genome_groups(
        *read_cohort_tables(spark, data_dir, "search_hits", "taxonomy_key")
    )


INDISTINGUISHABLE_GENOMES_SQL = f"""
WITH RECURSIVE {TOP_HITS_CTE},
links AS (SELECT DISTINCT a.accession AS src, b.accession AS dst FROM top_hits a JOIN top_hits b USING (asv)),
reach AS (
    SELECT src AS origin, src AS genome_id FROM links GROUP BY src HAVING min(dst) = src
    UNION SELECT origin, dst FROM reach JOIN links ON src = genome_id),
grouped AS (SELECT genome_id, min(origin) AS group_id FROM reach GROUP BY genome_id),
sizes AS (
    SELECT group_id, count(DISTINCT genome_id) AS n_genomes, count(DISTINCT asv) AS n_asvs,
           count(DISTINCT species) AS n_species
    FROM grouped JOIN top_hits ON accession = genome_id LEFT JOIN taxonomy_key ON id = genome_id GROUP BY group_id)
SELECT * FROM grouped JOIN sizes USING (group_id)
"""


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile genome IDs across downloads, predicted genes, hits, the taxonomy key and the model catalog."""
    tables = read_cohort_tables(
        spark, data_dir, "rrna_regions", "search_hits", "taxonomy_key", "model_catalog"
    )
    return taxonomy.audit_genome_ids(genome_files(spark, data_dir), *tables)


REFERENCE_INTEGRITY_AUDIT_SQL = f"""
WITH {PATCHED_TAXONOMY_CTE},
files AS (
    SELECT left(file_name, length(file_name) - 7) AS genome_id,
           CASE WHEN octet_length(content) = 0 THEN 'empty'
                WHEN hex(content[1:2]) = '1F8B' THEN 'ok' ELSE 'not_gzip' END AS status
    FROM genome_files WHERE ends_with(file_name, '.fna.gz')),
regions AS (SELECT genome_id, count(DISTINCT (seq_id, start_pos, end_pos)) AS n FROM rrna_regions GROUP BY ALL),
hit AS (SELECT accession AS genome_id, count(DISTINCT asv) AS n FROM search_hits GROUP BY ALL),
named AS (
    SELECT id AS genome_id, count(*) AS n, bool_or(species IN (SELECT species FROM model_catalog)) AS has_model
    FROM patched_key GROUP BY id)
SELECT genome_id, coalesce(status, 'missing') AS file_status, coalesce(regions.n, 0) AS n_regions,
       coalesce(hit.n, 0) AS n_asvs, coalesce(named.n, 0) AS n_taxonomies, coalesce(has_model, false) AS modelled
FROM files FULL JOIN regions USING (genome_id) FULL JOIN hit USING (genome_id) FULL JOIN named USING (genome_id)
"""
