"""Best-hit selection and quality checks for ASV alignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    desc_nulls_last,
    expr,
    isnan,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from commensa.functions.numbers import is_finite, plain_decimal
from commensa.scaling.joins import lookup_join

# Hit quality thresholds: minimum percent identity and maximum ratio of ASV length to alignment length.
MIN_IDENTITY = 97.0
MAX_LENGTH_RATIO = 1.1
# Maximum number of database records that a search reports per ASV.
MAX_TARGETS = 500


def select_best_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Select the ``accession`` and ``columns`` of each ASV's best hit in a single aggregation.

    The best hit has the highest finite bit score. Ties are broken by lowest accession, then by input order.
    """
    tie_breakers = ["hit_order", *columns] if columns else []
    best_hit_struct = F.min(
        struct((-col("bitscore")).alias("rank"), "accession", *tie_breakers)
    )
    return (
        hits.filter(is_finite("bitscore"))
        .groupBy("asv")
        .agg(best_hit_struct.alias("winner"))
        .select("asv", *(f"winner.{name}" for name in ("accession", *columns)))
    )


def top_hits(hits: DataFrame) -> DataFrame:
    """Return all hits tied for their ASV's highest finite bit score."""
    max_scores = (
        hits.filter(is_finite("bitscore"))
        .groupBy("asv")
        .agg(F.max("bitscore").alias("bitscore"))
    )
    return lookup_join(hits, max_scores, ["asv", "bitscore"], "left_semi")


def top_genomes(hits: DataFrame) -> DataFrame:
    """Return the distinct ``(asv, genome_id)`` pairs among the top hits."""
    return top_hits(hits).select("asv", col("accession").alias("genome_id")).distinct()


def label_tied_hits(tied_hits: DataFrame) -> DataFrame:
    """Select one top hit per ASV, adding the tie count ``n_top`` and a label such as ``G1;G2;253;100``.

    The label, ``name``, lists the tied genomes, then the selected hit's alignment length and identity.
    """
    other_columns = [
        name
        for name in tied_hits.columns
        if name not in ("asv", "accession", "hit_order")
    ]
    per_asv = tied_hits.groupBy("asv").agg(
        F.min(struct("accession", "hit_order", *other_columns)).alias("winner"),
        count("*").alias("n_top"),
        sort_array(collect_set("accession")).alias("genomes"),
    )
    label = concat_ws(
        ";", "genomes", col("align_length").cast("string"), plain_decimal(col("pident"))
    )
    return per_asv.select("asv", "winner.*", "n_top", "genomes").select(
        *tied_hits.columns, "n_top", label.alias("name")
    )


def best_hit(hits: DataFrame) -> DataFrame:
    """Return the full row of each ASV's best hit, with the columns added by ``label_tied_hits``."""
    return label_tied_hits(top_hits(hits))


def flag_hits(
    best_hits: DataFrame,
    min_identity: float = MIN_IDENTITY,
    max_ratio: float = MAX_LENGTH_RATIO,
) -> DataFrame:
    """Add identity and length ratio flags using inclusive thresholds. Failing hits are still used for annotation."""
    ratio = try_divide("query_length", "align_length")
    identity_ok = when(~isnan("pident"), col("pident") >= min_identity)
    ratio_ok = ratio <= max_ratio
    return best_hits.withColumns(
        {
            "length_ratio": ratio,
            "pident_ok": identity_ok,
            "length_ratio_ok": ratio_ok,
            "passed": identity_ok & ratio_ok,
        }
    )


def pass_counts(flagged_hits: DataFrame) -> DataFrame:
    """Count passing and failing ASVs, excluding those where ``passed`` is null."""
    return (
        flagged_hits.filter(col("passed").isNotNull())
        .groupBy("passed")
        .agg(count("*").alias("n_asvs"))
    )


def quality_histogram(
    hits: DataFrame,
    min_identity: float = MIN_IDENTITY,
    max_ratio: float = MAX_LENGTH_RATIO,
) -> DataFrame:
    """Count ASVs by identity flag and length ratio (integer percent) to show whether the cutoff suits the data."""
    # Use integer arithmetic so that 253/230 is exactly 110%.
    ratio_pct = expr(
        "(100L * query_length + pmod(-100L * query_length, align_length)) div align_length"
    )
    identity_ok = (col("pident") >= min_identity) & ~isnan("pident")
    return (
        select_best_hits(hits, "pident", "query_length", "align_length")
        .filter(col("align_length") > 0)
        .groupBy(identity_ok.alias("pident_ok"), ratio_pct.alias("ratio_pct"))
        .agg(count("*").alias("n_asvs"))
        .withColumn(
            "passed", col("pident_ok") & (col("ratio_pct") <= round(100 * max_ratio))
        )
        .withColumn(
            "n_same_verdict", F.sum("n_asvs").over(Window.partitionBy("passed"))
        )
    )


def cap_targets(hits: DataFrame, max_targets: int = MAX_TARGETS) -> DataFrame:
    """Keep all hits for each ASV's top ``max_targets`` database records, adding their ``target_rank``."""
    score_window = Window.partitionBy("asv").orderBy(
        desc_nulls_last("best_score"), "title"
    )
    # Spark also applies the row_number limit before the shuffle, which reduces skew from hot ASV keys.
    top_targets = (
        hits.groupBy("asv", "title")
        .agg(F.max("score").alias("best_score"))
        .select("asv", "title", row_number().over(score_window).alias("target_rank"))
        .filter(col("target_rank") <= max_targets)
    )
    return lookup_join(hits, top_targets, ["asv", "title"], "inner")
