"""Build a marker database's regions table for unannotated genomes, by gene prediction or primer matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from commensa.learning.gene_finder import GeneFinder
from commensa.operators.markers import (
    MARKER_GENE,
    extract_regions,
    locate_regions,
    marker_genes,
)
from commensa.plans.genome_store import GenomeStore
from commensa.schemas import REGIONS_SCHEMA
from commensa.scratch import materialize
from commensa.sources.delimited import write_table
from commensa.sources.files import read_folder
from commensa.sources.genomes import GENOME_SUFFIX, deduplicate_contigs, unpack_genomes


def read_contigs(spark: SparkSession, genome_folder: str) -> DataFrame:
    """Read the contigs that regions can reference from a download folder or a ``GenomeStore``."""
    if (store := GenomeStore(spark, genome_folder)).exists():
        return store.contigs()
    return deduplicate_contigs(
        unpack_genomes(read_folder(spark, genome_folder, GENOME_SUFFIX))
    )


def train_gene_finder(
    contigs: DataFrame, known_regions: DataFrame, model_path: str
) -> GeneFinder:
    """Train a gene finder on the 16S genes in ``known_regions`` and save the model."""
    genes = extract_regions(contigs, marker_genes(known_regions)).select("sequence")
    return GeneFinder.fit(materialize(genes, "genes"), model_path)


def find_genes(contigs: DataFrame, model_path: str, out_path: str) -> None:
    """Predict 16S genes with a saved model and write them as a regions CSV."""
    write_table(
        GeneFinder.load(contigs.sparkSession, model_path).predict(contigs), out_path
    )


def find_amplicons(
    contigs: DataFrame,
    left_primer: str,
    right_primer: str,
    min_length: int,
    max_length: int,
    out_path: str,
) -> None:
    """Write the regions between two primer sites as a CSV. No model is needed, but the sites must match exactly."""
    amplicons = locate_regions(
        contigs, left_primer.upper(), right_primer.upper(), min_length, max_length
    )
    write_table(
        amplicons.withColumn("product", lit(MARKER_GENE)).select(REGIONS_SCHEMA.names),
        out_path,
    )
