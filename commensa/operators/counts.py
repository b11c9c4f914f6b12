"""Validation and summary statistics for raw read counts per sample and ASV."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    ln,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    upper,
    when,
    xxhash64,
)

from commensa.functions.dates import utc_date
from commensa.functions.numbers import sum_where
from commensa.scaling.joins import lookup_join, null_safe_lookup_join, anti_join
from commensa.scaling.tasks import estimate_partition_count
from commensa.schemas import COUNTS_SCHEMA, require_columns
from commensa.scratch import materialize

CONTROL_SAMPLES = ("POOL_CTRL", "BLANK")
# Counts compress well, so sizing partitions by bytes would leave each task sorting or grouping many millions of rows.
ROWS_PER_TASK = 400_000

# Sketches of 2^14 hashes are exact up to that many ASVs and have a standard error of 0.8% above that.
_LOG_SKETCH_SIZE = 14


def require_counts(counts: DataFrame) -> DataFrame:
    """Validate that ``counts`` has the ``sample_id``, ``asv`` and ``count`` columns, and return it."""
    return require_columns(counts, COUNTS_SCHEMA.names, "the counts")


def has_positive_count() -> Column:
    """Return a predicate for positive counts; null, zero and negative counts are treated as no reads."""
    return col("count") > 0


def total_reads() -> Column:
    """Return an aggregate expression that sums positive counts as ``reads``, defaulting to 0."""
    return sum_where(has_positive_count(), "count").alias("reads")


def sum_reads_by(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum positive counts by ``keys`` as ``reads``, omitting groups with no reads."""
    return (
        counts.filter(has_positive_count())
        .groupBy(*keys)
        .agg(F.sum("count").alias("reads"))
    )


def validate_samples(
    counts: DataFrame, sequences: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return data quality metrics per sample, with a ``status`` indicating whether abundances can be computed."""
    require_counts(counts)
    batch_id = col("batch_id") if "batch_id" in counts.columns else lit(None)
    batch_counts = counts.groupBy("sample_id").agg(
        count_distinct(batch_id).alias("n_batches")
    )
    sequenced = sequences.filter(col("sequence") != "").select(
        col("seq_id").alias("asv")
    )
    unsequenced = anti_join(counts.select("asv").distinct(), sequenced, "asv")
    unsequenced = materialize(
        unsequenced.withColumn("unsequenced", lit(True)), "unsequenced"
    )
    # Grouping keys are nearly unique, so partial aggregation before the shuffle would hold a whole file split in memory.
    n_partitions = max(
        estimate_partition_count(counts), counts.count() // rows_per_task
    )
    flagged = null_safe_lookup_join(
        counts.select(COUNTS_SCHEMA.names), unsequenced, "asv"
    )
    repartitioned = flagged.repartition(n_partitions, "sample_id", "asv")
    per_asv = repartitioned.groupBy("sample_id", "asv", "unsequenced").agg(
        count("*").alias("n_rows"),
        count_if(col("count").isNull() | (col("count") < 0)).alias("n_bad"),
        total_reads(),
    )
    per_sample = per_asv.groupBy("sample_id").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - count("*")).alias("n_repeated"),
        F.sum("n_bad").alias("n_bad"),
        count("unsequenced").alias("n_unsequenced"),
        F.sum("reads").alias("reads"),
    )
    status = (
        when(col("n_bad") > 0, "bad_count")
        .when(col("reads") == 0, "no_reads")
        .otherwise("ok")
    )
    return per_sample.join(batch_counts, "sample_id").select(
        "sample_id",
        "n_rows",
        "n_batches",
        "n_repeated",
        "n_bad",
        "n_unsequenced",
        "reads",
        status.alias("status"),
    )


def build_fasta_records(counts: DataFrame, sequences: DataFrame) -> DataFrame:
    """Build a FASTA record for each ASV with reads; ``sequence`` is null if the ID or bases are not valid FASTA."""
    is_valid = col("seq_id").rlike(r"\A[!-~]+\z") & col("sequence").rlike(
        r"\A[A-Za-z]+\z"
    )
    valid_seqs = (
        sequences.filter(is_valid)
        .select("seq_id", upper("sequence").alias("sequence"))
        .distinct()
    )
    return lookup_join(
        sum_reads_by(counts, "asv").withColumnRenamed("asv", "seq_id"),
        valid_seqs,
        "seq_id",
    ).select(
        "seq_id",
        concat("seq_id", lit(" size="), col("reads").cast("string")).alias("header"),
        "sequence",
    )


def diversity(counts: DataFrame) -> DataFrame:
    """Compute read depth, richness, Shannon and inverse Simpson diversity, and the dominant ASV per sample.

    The indices are expressed as sums over read counts, which avoids a separate normalisation pass.
    """
    reads = when(col("reads") > 0, col("reads"))
    sample_stats = (
        counts.groupBy("sample_id", "asv")
        .agg(total_reads())
        .groupBy("sample_id")
        .agg(
            F.sum("reads").alias("reads"),
            count(reads).alias("richness"),
            F.sum(reads * ln(reads)).alias("log_sum"),
            F.sum(F.pow(reads, 2)).alias("square_sum"),
            F.min(when(col("reads") > 0, struct((-reads).alias("rank"), "asv"))).alias(
                "top"
            ),
        )
    )
    shannon = when(col("richness") == 1, 0.0).otherwise(
        ln(reads) - col("log_sum") / reads
    )
    return sample_stats.select(
        "sample_id",
        "reads",
        "richness",
        shannon.alias("shannon"),
        (F.pow(reads, 2) / col("square_sum")).alias("inverse_simpson"),
        col("top.asv").alias("top_asv"),
        (-col("top.rank") / reads).alias("top_share"),
    )


def estimate_richness(counts: DataFrame) -> DataFrame:
    """Estimate distinct ASV counts per batch, per UTC load month, and cumulatively through each month.

    A single pass builds one sketch per batch and month; all three scopes merge these sketches. A theta sketch keeps
    the lowest hashes, so duplicates and row order do not affect its estimate.
    """
    sketches = (
        counts.filter(has_positive_count())
        .groupBy("batch_id", trunc(utc_date("loaded_at"), "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64("asv"), _LOG_SKETCH_SIZE).alias("sketch"),
        )
    )
    n_rows = F.sum("n_rows")
    sketch_union = theta_union_agg("sketch", _LOG_SKETCH_SIZE)
    labels = create_map(
        lit("batch"), "batch_id", lit("month"), col("month").cast("string").substr(1, 7)
    )
    merged = (
        sketches.select(explode(labels).alias("scope", "label"), "n_rows", "sketch")
        .groupBy("scope", "label")
        .agg(n_rows.alias("n_rows"), sketch_union.alias("sketch"))
    )
    cumulative_window = Window.partitionBy("scope").orderBy("label")
    cumulative = merged.filter(col("scope") == "month").select(
        lit("to_date"),
        "label",
        n_rows.over(cumulative_window),
        sketch_union.over(cumulative_window),
    )
    return merged.union(cumulative).select(
        "scope", "label", "n_rows", theta_sketch_estimate("sketch").alias("n_asvs")
    )
