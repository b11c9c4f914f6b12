"""Extraction, naming and dereplication of marker genes from genomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    instr,
    least,
    left,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from commensa.functions.dna import orient_to_strand, plain_bases, sequence_key
from commensa.operators.taxonomy import genome_names
from commensa.scaling.joins import broadcast_if_small, lookup_join
from commensa.schemas import REGIONS_SCHEMA, require_columns
from commensa.scratch import materialize

MARKER_GENE = "16S_rRNA"

_SCAN_STRIDE = 256
_BROADCAST_GENOMES = 250_000


def locate_regions(
    contigs: DataFrame,
    left_motif: str,
    right_motif: str,
    min_length: int,
    max_length: int,
) -> DataFrame:
    """Find the regions between each ``left_motif`` and the nearest downstream ``right_motif``, on both strands.

    ``start_pos`` and ``end_pos`` are 1-based and inclusive on the forward contig; ``sequence`` is oriented to the
    region's strand. Contigs are neither shuffled nor reversed: the minus strand is searched with the motif's
    reverse complement, and only the few chunks that contain a motif are scanned base by base.
    """
    id_columns = [
        name for name in contigs.columns if name not in ("header", "sequence")
    ]
    flank_length = max_length + len(right_motif)
    motif_pos = col("at")
    is_forward = col("strand") == "+"
    motif_sites = (
        contigs.select(
            *id_columns, plain_bases("sequence").cast("binary").alias("bases")
        )
        .withColumn("strand", explode(lit(["+", "-"])))
        .withColumn("motif", orient_to_strand(lit(left_motif)).cast("binary"))
        .withColumn(
            "offset", explode(sequence(lit(0), F.length("bases"), lit(_SCAN_STRIDE)))
        )
        .filter(
            contains(
                substring(
                    "bases", col("offset") + 1, _SCAN_STRIDE + len(left_motif) - 1
                ),
                "motif",
            )
        )
        .withColumn(
            "at", explode(sequence(col("offset") + 1, col("offset") + _SCAN_STRIDE))
        )
        .filter(substring("bases", motif_pos, len(left_motif)) == col("motif"))
    )
    right_flank = substring("bases", motif_pos + len(left_motif), flank_length)
    left_flank = substring(
        "bases",
        greatest(motif_pos - flank_length, lit(1)),
        least(motif_pos - 1, lit(flank_length)),
    )
    length = col("length")
    start = when(is_forward, motif_pos + len(left_motif)).otherwise(motif_pos - length)
    return (
        motif_sites.withColumn(
            "downstream",
            orient_to_strand(
                when(is_forward, right_flank).otherwise(left_flank).cast("string")
            ),
        )
        .withColumn("length", instr("downstream", right_motif) - 1)
        .filter(length.between(min_length, max_length))
        .select(
            *id_columns,
            "strand",
            start.alias("start_pos"),
            (start + length - 1).alias("end_pos"),
            left("downstream", length).alias("sequence"),
        )
    )


def regions_by_genome(regions: DataFrame) -> DataFrame:
    """Collect each genome's distinct valid regions into ``(genome_id, regions)``, to be joined before exploding."""
    valid_regions = require_columns(
        regions, REGIONS_SCHEMA.names, "the regions"
    ).filter(col("strand").isin("+", "-") & col("start_pos").between(1, col("end_pos")))
    return valid_regions.groupBy("genome_id").agg(
        collect_set(struct(*REGIONS_SCHEMA.names[1:])).alias("regions")
    )


def cut_regions(contigs: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Extract the ``regions`` that lie within each contig, orienting each sequence to its strand.

    If ``keep_unmatched`` is set, contig rows with no matching region are retained.
    """
    start, end = col("start_pos"), col("end_pos")
    contig_regions = F.filter(
        "regions",
        lambda r: (r["seq_id"] == col("seq_id"))
        & (r["end_pos"] <= F.length("sequence")),
    )
    return (
        contigs.withColumn(
            "region",
            (
                explode_outer(contig_regions)
                if keep_unmatched
                else explode(contig_regions)
            ),
        )
        .withColumns({name: col("region")[name] for name in REGIONS_SCHEMA.names[2:]})
        .withColumn(
            "sequence", orient_to_strand(substring("sequence", start, end - start + 1))
        )
        .drop("regions", "region", "record_no", "header")
    )


def extract_regions(
    contigs: DataFrame, regions: DataFrame, broadcast_genomes: int = _BROADCAST_GENOMES
) -> DataFrame:
    """Join ``regions`` to ``contigs``, which has one row per ``(genome_id, seq_id)``, and apply ``cut_regions``.

    Regions are broadcast if their genome count is within ``broadcast_genomes``. Otherwise they are shuffled to match
    the partitioning of ``GenomeStore`` contigs; only contigs from other sources are shuffled as well.
    """
    # Materializing discards the regions' partitioning, so Spark cannot repartition the contigs to match it.
    by_genome = materialize(regions_by_genome(regions), "regions")
    return cut_regions(
        contigs.join(broadcast_if_small(by_genome, broadcast_genomes), "genome_id")
    )


def assign_marker_headers(markers: DataFrame) -> DataFrame:
    """Number each genome's markers and add a ``<genome_id> <record_no> <product>`` header to trace hits to genomes.

    Window partitions are bounded because all of a genome's markers come from a single file.
    """
    genome_window = Window.partitionBy("genome_id").orderBy(
        "seq_id", "start_pos", "end_pos", "strand", "product"
    )
    return markers.withColumn("record_no", row_number().over(genome_window)).select(
        "genome_id",
        "record_no",
        "product",
        concat_ws(" ", "genome_id", col("record_no").cast("string"), "product").alias(
            "header"
        ),
        "sequence",
    )


def format_markers(contigs: DataFrame, regions: DataFrame) -> DataFrame:
    """Build marker database records by extracting the regions of all products and assigning headers."""
    return assign_marker_headers(extract_regions(contigs, regions))


def marker_genes(markers: DataFrame) -> DataFrame:
    """Filter markers or regions to 16S genes."""
    return markers.filter(col("product") == MARKER_GENE)


def dereplicate(markers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Deduplicate markers by sequence, keeping the first in sort order and adding marker, genome and species counts."""
    keyed = markers.withColumn("sequence_key", sequence_key("sequence"))
    representatives = keyed.groupBy("sequence_key").agg(
        F.min(struct("genome_id", "record_no", "header", "sequence")).alias("lowest"),
        count("*").alias("n_records"),
    )
    distinct_counts = (
        lookup_join(
            keyed.select("sequence_key", "genome_id"),
            genome_names(taxonomy, "species"),
            "genome_id",
        )
        .groupBy("sequence_key")
        .agg(
            count_distinct("genome_id").alias("n_genomes"),
            count_distinct("species").alias("n_species"),
        )
    )
    return representatives.join(distinct_counts, "sequence_key").select(
        "sequence_key",
        "lowest.*",
        F.length("lowest.sequence").alias("n_bases"),
        "n_records",
        "n_genomes",
        "n_species",
    )


def representative_map(markers: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map each marker to its representative from ``dereplicate``."""
    representative_ids = representatives.select(
        "sequence_key", "genome_id", "record_no"
    ).toDF("sequence_key", "representative_genome_id", "representative_record_no")
    keyed = markers.select(
        "genome_id", "record_no", sequence_key("sequence").alias("sequence_key")
    )
    return lookup_join(keyed, representative_ids, "sequence_key").drop("sequence_key")
