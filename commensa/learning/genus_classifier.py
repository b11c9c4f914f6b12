"""Classify an ASV's genus from its sequence alone.

Each k-mer in the training genes splits one vote across genera in proportion to its frequency in each, so conserved
k-mers carry little signal and genus-specific k-mers dominate. The model is applied with joins, regardless of its size.
Votes are integers and both strands are indexed, so a sequence and its reverse complement get the same prediction.

A conserved k-mer votes for thousands of genera. To limit the fan-out, k-mers with identical votes share a *pattern*:
a sequence's k-mers are first counted per pattern, and only those counts are expanded by genus.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    struct,
    xxhash64,
)

from commensa.functions.dna import orient_to_strand, plain_bases, sequence_key
from commensa.operators.taxonomy import genome_names
from commensa.operators.words import distinct_sequences, sequence_words
from commensa.scaling.joins import fan_out_join, lookup_join, with_group_aggregates
from commensa.scaling.tasks import estimate_partition_count
from commensa.scratch import materialize
from commensa.sources.paths import join_path, read_text, write_text

MIN_SEQUENCE_LENGTH = 50

_KMER_LENGTH = 16
_VOTE_SCALE = 1_000_000
# Added to the vote total to keep the confidence low when only a few k-mers match by chance.
_VOTE_PSEUDOCOUNT = 5 * _VOTE_SCALE


def get_genus_labels(taxonomy_key: DataFrame) -> DataFrame:
    """Return ``(genome_id, genus)`` for the genomes that map to exactly one genus in ``taxonomy_key``."""
    by_genome = genome_names(taxonomy_key, "genus").dropna().groupBy("genome_id")
    return (
        by_genome.agg(F.min("genus").alias("genus"), count("*").alias("n"))
        .filter(col("n") == 1)
        .drop("n")
    )


@dataclass(frozen=True)
class GenusClassifier:
    """Lookup tables ``(word, pattern)`` and ``(pattern, genus, votes)``, with a fallback genus for unmatched sequences."""

    words: DataFrame
    patterns: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, genes: DataFrame, path: str) -> "GenusClassifier":
        """Fit on a materialized table of ``(genus, sequence)`` and save the model to ``path``."""
        examples = genes.select(
            "genus", plain_bases("sequence").alias("bases")
        ).distinct()
        examples = with_group_aggregates(examples, "genus", n_examples=count("*"))
        examples = examples.repartition(estimate_partition_count(genes), "bases")
        frequencies = (
            sequence_words(examples, "bases", _KMER_LENGTH, "genus", "n_examples")
            .groupBy("kmer", "genus")
            .agg(
                ceil(count("*") * _VOTE_SCALE / F.max("n_examples")).alias("frequency")
            )
        )
        kmer_votes = with_group_aggregates(
            frequencies, "kmer", total=F.sum("frequency")
        )
        votes = ceil(_VOTE_SCALE * col("frequency") / col("total")).alias("votes")
        kmer_votes = kmer_votes.select("kmer", "genus", votes)
        kmer_votes = materialize(
            with_group_aggregates(
                kmer_votes, "kmer", pattern=bit_xor(xxhash64("genus", "votes"))
            ),
            "votes",
        )
        kmer_votes.select("pattern", "genus", "votes").distinct().write.parquet(
            join_path(path, "patterns")
        )
        (
            kmer_votes.select("kmer", "pattern")
            .distinct()
            .withColumn("strand", explode(lit(["+", "-"])))
            .select(xxhash64(orient_to_strand(col("kmer"))).alias("word"), "pattern")
            .write.parquet(join_path(path, "words"))
        )
        most_common = (
            genes.groupBy("genus").count().orderBy(desc("count"), "genus").first()
        )
        settings = {"fallback": most_common.genus if most_common else None}
        write_text(
            genes.sparkSession, join_path(path, "settings.json"), json.dumps(settings)
        )
        return cls.load(genes.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GenusClassifier":
        """Load the model saved at ``path``."""
        settings = json.loads(read_text(spark, join_path(path, "settings.json")))
        return cls(
            *(
                spark.read.parquet(join_path(path, name))
                for name in ("words", "patterns")
            ),
            **settings,
        )

    def predict(self, sequences: DataFrame) -> DataFrame:
        """Return ``(asv, genus, confidence)`` for each distinct record that is long enough to classify."""
        valid_sequences = sequences.filter(length("sequence") >= MIN_SEQUENCE_LENGTH)
        kmers = sequence_words(
            distinct_sequences(valid_sequences), "bases", _KMER_LENGTH, "sequence_key"
        )
        matched = lookup_join(
            kmers.select("sequence_key", xxhash64("kmer").alias("word")),
            self.words,
            "word",
        )
        predictions = (
            fan_out_join(
                materialize(matched.groupBy("sequence_key", "pattern").count(), "met"),
                self.patterns,
                "pattern",
            )
            .groupBy("sequence_key", "genus")
            .agg(F.sum(col("count") * col("votes")).alias("votes"))
            .groupBy("sequence_key")
            .agg(
                F.min(struct(-col("votes"), "genus"))["genus"].alias("genus"),
                (F.max("votes") / (F.sum("votes") + _VOTE_PSEUDOCOUNT)).alias(
                    "confidence"
                ),
            )
        )
        records = valid_sequences.select(
            col("seq_id").alias("asv"), sequence_key("sequence").alias("sequence_key")
        )
        return lookup_join(records.distinct(), predictions, "sequence_key").select(
            "asv",
            coalesce("genus", lit(self.fallback)).alias("genus"),
            coalesce("confidence", lit(0.0)).alias("confidence"),
        )
