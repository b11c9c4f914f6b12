"""Predict 16S genes in genomes from sequence alone.

The model is a table of all k-mers in the training genes, with each k-mer's mean offsets to the gene's start and end.
Every matching k-mer in a contig votes for a gene location, and locations with enough votes are reported.
The table is broadcast if its row count is within the threshold. Otherwise, a fixed-size Bloom filter (no false
negatives) prunes non-matching contig k-mers before the join. Each k-mer that reaches the join is encoded as three
small integers: its bases, contig ID and position.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)

from commensa.functions.dna import orient_to_strand, plain_bases
from commensa.operators.markers import MARKER_GENE
from commensa.operators.words import distinct_sequences, sequence_words
from commensa.scaling.joins import BROADCAST_ROWS, lookup_join
from commensa.schemas import REGIONS_SCHEMA
from commensa.scratch import materialize
from commensa.sources.paths import join_path, read_text, write_text

_KMER_LENGTH = 16
# Number of 64-bit rows in the Bloom filter.
_FILTER_ROWS = 1 << 21
# This many k-mers at one location imply about 27 bases shared with known genes, too many to occur by chance.
_MIN_VOTES = 12
# Allowed variation in the length of complete genes and between votes for one gene, as a fraction of the median length.
_TOLERANCE = 0.1


@dataclass(frozen=True)
class GeneFinder:
    """A k-mer voting model, consisting of the k-mer table for both strands and the median gene length."""

    words: DataFrame
    gene_length: int

    @classmethod
    def fit(cls, genes: DataFrame, path: str) -> "GeneFinder":
        """Train on the materialized, strand-oriented ``sequence`` of known genes and save the model to ``path``."""
        gene_length = (
            genes.agg(percentile_approx(length("sequence"), 0.5)).first()[0] or 0
        )
        sequences = distinct_sequences(genes).withColumn("length", length("bases"))
        is_full_length = F.abs(col("length") - gene_length) <= _TOLERANCE * gene_length

        def average_offset(offset: Column) -> Column:
            """Average over full-length genes, since fragments bias offsets low; use the rest if none has the k-mer."""
            return F.round(
                coalesce(avg(when(is_full_length, offset)), avg(offset))
            ).cast("int")

        kmer_stats = (
            sequence_words(sequences, "bases", _KMER_LENGTH, "length")
            .groupBy("kmer")
            .agg(
                count("*").alias("support"),
                average_offset(col("pos") - 1).alias("upstream"),
                average_offset(col("length") - col("pos") + 1 - _KMER_LENGTH).alias(
                    "downstream"
                ),
            )
        )
        is_forward = col("strand") == "+"
        upstream = col("upstream")
        downstream = col("downstream")
        kmer_stats.withColumn("strand", explode(lit(["+", "-"]))).select(
            orient_to_strand(col("kmer")).alias("kmer"),
            "strand",
            "support",
            when(is_forward, upstream).otherwise(downstream).alias("to_start"),
            (when(is_forward, downstream).otherwise(upstream) + _KMER_LENGTH - 1).alias(
                "to_end"
            ),
        ).write.parquet(join_path(path, "words"))
        write_text(
            genes.sparkSession,
            join_path(path, "settings.json"),
            json.dumps({"gene_length": gene_length}),
        )
        return cls.load(genes.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GeneFinder":
        """Load the model from ``path``."""
        settings = json.loads(read_text(spark, join_path(path, "settings.json")))
        return cls(spark.read.parquet(join_path(path, "words")), **settings)

    def predict(
        self, contigs: DataFrame, broadcast_rows: int = BROADCAST_ROWS
    ) -> DataFrame:
        """Predict gene regions in ``deduplicate_contigs`` output. Regions on one contig and strand never overlap."""
        contig_id = monotonically_increasing_id().alias("contig_no")
        sequence_columns = length("sequence").alias("length"), _encode_bases(
            plain_bases("sequence")
        ).alias("bases")
        contigs = materialize(
            contigs.select(contig_id, "genome_id", "seq_id", *sequence_columns),
            "contigs",
        )
        votes = (
            self._known(
                sequence_words(contigs, "bases", _KMER_LENGTH, "contig_no"),
                broadcast_rows,
            )
            .groupBy(
                "contig_no",
                "strand",
                expr("pos - to_start").alias("start"),
                expr("pos + to_end").alias("end"),
            )
            .agg(count("*").alias("n_votes"), F.sum("support").alias("support"))
        )
        votes = lookup_join(votes, contigs.drop("bases"), "contig_no")
        partition_keys = ["genome_id", "seq_id", "strand"]
        # Window partitions are bounded: each holds the votes of one contig, which already fit in a single row.
        position_window = Window.partitionBy(partition_keys).orderBy("start", "end")
        is_new_gene = (
            col("start") - lag("start").over(position_window)
            > _TOLERANCE * self.gene_length
        )
        genes = (
            votes.withColumn("gene_no", count_if(is_new_gene).over(position_window))
            .groupBy(*partition_keys, "length", "gene_no")
            .agg(
                F.sum("n_votes").alias("n_votes"),
                F.max(struct("support", "start", "end")).alias("best"),
            )
            .filter(col("n_votes") >= _MIN_VOTES)
            .select(
                *partition_keys, "best.start", least("best.end", "length").alias("end")
            )
        )
        max_previous_end = F.max("end").over(
            position_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            genes.withColumn(
                "start_pos", greatest("start", max_previous_end + 1, lit(1))
            )
            .withColumns(
                {
                    "end_pos": col("end"),
                    "product": lit(MARKER_GENE),
                    "note": lit(None).cast("string"),
                }
            )
            .filter(col("start_pos") <= col("end_pos"))
            .select(*REGIONS_SCHEMA.names, "note")
        )

    def _known(self, contig_kmers: DataFrame, broadcast_rows: int) -> DataFrame:
        """Inner-join contig k-mers, already encoded with ``_encode_bases``, to the model's k-mer table."""
        model_kmers = self.words.withColumn("kmer", _encode_bases(col("kmer")))
        if model_kmers.count() <= broadcast_rows:
            return contig_kmers.join(broadcast(model_kmers), "kmer")
        filter_row = pmod(xxhash64("kmer"), lit(_FILTER_ROWS)).alias("row")
        mask = expr(
            "shiftleft(1L, hash(kmer) & 63) | shiftleft(1L, shiftright(hash(kmer), 6) & 63)"
        )
        bloom_filter = broadcast(
            model_kmers.groupBy(filter_row).agg(bit_or(mask).alias("bits"))
        )
        candidates = (
            contig_kmers.withColumn("row", filter_row)
            .join(bloom_filter, "row")
            .filter(mask.bitwiseAND(col("bits")) == mask)
        )
        packed_kmer = conv("kmer", 4, 10).cast("long")
        candidates, model_kmers = (
            df.withColumn("kmer", packed_kmer)
            for df in (candidates.drop("row", "bits"), model_kmers)
        )
        return candidates.join(model_kmers.hint("merge"), "kmer")


def _encode_bases(bases: Column) -> Column:
    """Encode A, C, G and T in ``plain_bases`` output as the digits 0 to 3."""
    return translate(bases, "ACGT", "0123")
