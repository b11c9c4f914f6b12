"""Common table expressions (CTEs) shared by the SQL queries. CTEs that apply overrides require ``WITH RECURSIVE``."""

TOP_HITS_CTE = """top_hits AS (
    SELECT * FROM search_hits WHERE isfinite(bitscore) QUALIFY bitscore = max(bitscore) OVER (PARTITION BY asv))"""

BEST_HITS_CTE = """best AS (
    SELECT * FROM search_hits WHERE isfinite(bitscore)
    QUALIFY row_number() OVER (PARTITION BY asv ORDER BY bitscore DESC, accession, hit_order) = 1)"""

ANNOTATED_COUNTS_CTE = f"""{BEST_HITS_CTE},
annotated AS (
    SELECT sample_id, asv, count, accession AS genome_id,
           CASE WHEN count(count) OVER whole = count(*) OVER whole
                THEN count / nullif(sum(count) OVER whole, 0) END AS abundance
    FROM asv_counts LEFT JOIN best USING (asv) WINDOW whole AS (PARTITION BY sample_id))"""

PATCHED_TAXONOMY_CTE = """patched_key AS (
    SELECT DISTINCT id, genus, CASE WHEN contains(strain, 'lavalensis') THEN strain ELSE species END AS species
    FROM taxonomy_key)"""

POSITIVE_PROFILES_CTE = "positive AS (SELECT * FROM taxon_profiles WHERE isfinite(abundance) AND abundance > 0)"

BOTH_RANKS_CTE = f"""{POSITIVE_PROFILES_CTE},
by_level AS (
    SELECT 'species' AS level, species AS taxon, sample_id, abundance FROM positive
    UNION ALL SELECT 'genus', genus, sample_id, abundance FROM positive),
modelled AS (
    SELECT 'species' AS level, species AS taxon FROM model_catalog UNION SELECT 'genus', genus FROM model_catalog)"""

RENAMES_CTE = """rules AS (
    SELECT a, last(b ORDER BY rule_order) AS b, min(rule_order) AS place
    FROM taxon_overrides WHERE a IS NOT NULL GROUP BY a),
walk AS (
    SELECT a AS old_name, b AS new_name, place FROM rules
    UNION ALL
    SELECT old_name, b, rules.place FROM walk JOIN rules ON a = new_name AND rules.place > walk.place),
renames AS (SELECT old_name, last(new_name ORDER BY place) AS new_name FROM walk GROUP BY old_name)"""

LATEST_RATES_CTE = """latest AS (
    SELECT * FROM tradeoff_rates QUALIFY attempt = max(attempt) OVER (PARTITION BY sample_id))"""

GROWING_TAXA_CTE = f"""{LATEST_RATES_CTE},
growing_taxa AS (
    SELECT sample_id, tradeoff, count(DISTINCT taxon) AS n_taxa,
           count(DISTINCT taxon) FILTER (isfinite(growth_rate) AND growth_rate > 1e-6) AS n_growing
    FROM latest WHERE isfinite(tradeoff) GROUP BY ALL)"""


def renamed_profiles_cte(rank: str) -> str:
    """Build the ``renamed`` CTE: positive-abundance rows with overrides applied to ``taxon``."""
    return f"""{POSITIVE_PROFILES_CTE}, {RENAMES_CTE},
renamed AS (
    SELECT row_no, sample_id, abundance, CASE WHEN old_name IS NULL THEN {rank} ELSE new_name END AS taxon
    FROM positive LEFT JOIN renames ON old_name = {rank})"""


def cleaned_profiles_cte(rank: str) -> str:
    """Build the ``cleaned`` CTE: the output of the coverage check."""
    return f"""{renamed_profiles_cte(rank)},
cleaned AS (
    SELECT sample_id, taxon AS {rank}, sum(abundance) AS abundance FROM renamed
    WHERE sample_id IS NOT NULL AND taxon IN (SELECT {rank} FROM model_catalog) GROUP BY ALL)"""


def communities_cte(
    profiles_table: str = "taxon_profiles",
    rank: str = "species",
    cutoff: float = 0.0001,
) -> str:
    """Build the ``shares`` and ``members`` CTEs. In ``shares``, ``model_id`` is null for taxa without a model."""
    return f"""sums AS (
    SELECT sample_id, {rank} AS taxon, sum(abundance) AS amount FROM {profiles_table}
    WHERE isfinite(abundance) AND abundance > 0 AND sample_id IS NOT NULL AND {rank} IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT sample_id, taxon, model_id, amount / sum(amount) OVER (PARTITION BY sample_id) AS share
    FROM sums LEFT JOIN (SELECT {rank} AS taxon, min(id) AS model_id FROM model_catalog GROUP BY ALL) USING (taxon)),
members AS (
    SELECT *, share / sum(share) OVER (PARTITION BY sample_id) AS abundance
    FROM shares WHERE share > {cutoff} AND model_id IS NOT NULL)"""
