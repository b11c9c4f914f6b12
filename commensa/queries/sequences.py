"""Queries over genomes, their marker genes and the ASV sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan

from commensa.learning.genus_classifier import GenusClassifier, get_genus_labels
from commensa.learning.holdout import with_holdout_flag
from commensa.operators import search, words
from commensa.operators.amplicons import best_genomes
from commensa.operators.genome_similarity import find_similar_pairs
from commensa.operators.hits import MIN_IDENTITY
from commensa.operators.markers import locate_regions, marker_genes
from commensa.operators.variants import cluster_variants
from commensa.plans.counts import remove_chimeras
from commensa.plans.marker_database import MarkerDatabase, export_dereplicated
from commensa.plans.regions import train_gene_finder
from commensa.queries.inputs import genome_files, load_markers, load_genomes
from commensa.scaling.joins import lookup_join, semi_join
from commensa.scaling.tasks import ensure_min_partitions
from commensa.scratch import materialize, scratch_path
from commensa.sources import genomes
from commensa.sources.hits import write_hits
from commensa.sources.tables import cohort_table, read_cohort_tables, save_table

# Primer sites flanking the 16S amplicon, and the plausible range of amplicon lengths.
LEFT_MOTIF = "GATTACAGGCTA"
RIGHT_MOTIF = "CCATGGTTAGCA"
MIN_AMPLICON, MAX_AMPLICON = 200, 320


def _load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    markers = load_markers(spark, data_dir)
    kmer_index = materialize(words.build_kmer_index(markers), "index")
    return cohort_table(spark, data_dir, "asv_sequences"), markers, kmer_index


def genome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting genome files that were found, are non-empty, have a gzip header and fully decompress."""
    unpacked = genomes.unpack_genomes(
        ensure_min_partitions(genome_files(spark, data_dir)), with_contigs=False
    )
    return genomes.summarize_genome_audit(genomes.audit_genomes(unpacked))


def locate_marker_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the regions between the two primer sites on both strands of every genome."""
    contigs = genomes.extract_contigs(load_genomes(spark, data_dir)).drop("seq_id")
    return locate_regions(contigs, LEFT_MOTIF, RIGHT_MOTIF, MIN_AMPLICON, MAX_AMPLICON)


def build_kmer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the search index, and return every 28-mer of each marker with its position."""
    database = MarkerDatabase(spark, scratch_path(spark, "marker-database"))
    database.add_markers(load_markers(spark, data_dir))
    return words.index_entries(
        database.index(), database.markers(), database.word_length()
    )


def search_marker_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search both strands for up to 500 scored ungapped hits per ASV, and write them to hit files."""
    hits = materialize(
        search.search_sequences(*_load_search_inputs(spark, data_dir)), "hits"
    )
    write_hits(search.as_hit_lines(hits), scratch_path(spark, "hits"))
    return hits.drop("header")


def gapped_marker_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best marker for each ASV using gapped alignment."""
    return search.search_with_gaps(*_load_search_inputs(spark, data_dir))


def gapped_marker_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 gapped marker hits per ASV, with alignment length and identity."""
    return search.search_sequences(
        *_load_search_inputs(spark, data_dir), with_gaps=True
    ).drop("header")


def dereplicate_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 16S genes across genomes and report which sequences cannot distinguish species."""
    genes = marker_genes(load_markers(spark, data_dir))
    taxonomy_key = cohort_table(spark, data_dir, "taxonomy_key")
    return export_dereplicated(genes, taxonomy_key, scratch_path(spark, "dereplicated"))


def conserved_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find k-mers present in at least 5% of markers, which indicate conserved regions and make searches expensive."""
    return words.frequent_words(load_markers(spark, data_dir))


def similar_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-identical genomes so redundant strains can be excluded from the database."""
    return find_similar_pairs(
        genomes.concat_genome_contigs(
            ensure_min_partitions(genome_files(spark, data_dir))
        )
    )


def cluster_asv_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ASVs by single linkage at a minimum of 97% identity."""
    return cluster_variants(
        ensure_min_partitions(cohort_table(spark, data_dir, "asv_sequences"))
    )


def screen_chimeras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect chimeric ASVs and save the counts with them removed.

    A chimera has no high-quality hit and is spliced from two parent ASVs that each have one.
    """
    tables = read_cohort_tables(
        spark, data_dir, "asv_counts", "asv_sequences", "search_hits"
    )
    return remove_chimeras(*tables, scratch_path(spark, "without-chimeras"))


def predict_marker_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 16S gene finder on 80% of the genomes, run it on all genomes, and save the predicted regions."""
    contigs = genomes.deduplicate_contigs(load_genomes(spark, data_dir))
    known_regions = with_holdout_flag(
        cohort_table(spark, data_dir, "rrna_regions"), "genome_id"
    )
    finder = train_gene_finder(
        contigs,
        known_regions.filter(~col("held_out")),
        scratch_path(spark, "gene-finder"),
    )
    predictions = save_table(
        finder.predict(contigs), scratch_path(spark, "predicted-regions")
    )
    return with_holdout_flag(
        predictions.select("genome_id", "seq_id", "strand", "start_pos", "end_pos"),
        "genome_id",
    )


def classify_asv_genus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ASV's genus from its sequence.

    For comparison, ``hit_genus`` holds the genus of the external aligner's best hit if it meets ``MIN_IDENTITY``.
    """
    sequences, hits, taxonomy_key = read_cohort_tables(
        spark, data_dir, "asv_sequences", "search_hits", "taxonomy_key"
    )
    labels = get_genus_labels(taxonomy_key)
    genes = lookup_join(
        marker_genes(load_markers(spark, data_dir)), labels, "genome_id", "inner"
    )
    classifier = GenusClassifier.fit(genes, scratch_path(spark, "genus-classifier"))

    high_identity_hits = best_genomes(hits, "pident").filter(
        (col("pident") >= MIN_IDENTITY) & ~isnan("pident")
    )
    hit_genera = lookup_join(
        high_identity_hits, semi_join(labels, genes, "genus"), "genome_id"
    )
    return lookup_join(
        classifier.predict(sequences),
        hit_genera.select("asv", col("genus").alias("hit_genus")),
        "asv",
    )
