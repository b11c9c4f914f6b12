"""Reassignment of reads from ASVs with tied best hits to candidate species by expectation-maximisation (EM).

ASVs with the same candidates are equivalent, so each sample's reads are first summed per candidate set. An aggregated
sample almost always fits in one task, which runs all EM iterations for many samples at once. Samples that are too
large for one task run the same iterations as distributed joins.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from commensa.functions.numbers import sum_where
from commensa.operators.counts import sum_reads_by
from commensa.operators.hits import top_genomes
from commensa.operators.taxonomy import genome_names
from commensa.scaling.joins import (
    lookup_join,
    semi_join,
    anti_join,
    with_group_aggregates,
    with_share,
)
from commensa.scaling.tasks import hash_bucket, estimate_partition_count
from commensa.schemas import DOUBLE, LONG, STRING, make_schema
from commensa.scratch import IterationState, materialize

N_PASSES = 20
MIN_READS = 0.001
CANDIDATES_PER_TASK = 1_000_000

# Small samples are batched into groups of about this many candidate rows; a task holds one group in memory at a time.
_CANDIDATES_PER_GROUP = 50_000
_GROUPS_PER_CORE = 4
_TOTALS_SCHEMA = make_schema(
    sample_id=STRING, species=STRING, reads=DOUBLE, abundance=DOUBLE, unique_reads=LONG
)


def reassign_reads(
    counts: DataFrame,
    hits: DataFrame,
    taxonomy: DataFrame,
    n_passes: int = N_PASSES,
    rows_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return reads, relative abundance and unambiguous reads per sample and species after ``n_passes`` EM iterations."""
    species_hits = lookup_join(
        top_genomes(hits),
        genome_names(taxonomy, "species").dropna(),
        "genome_id",
        "inner",
    )
    # Identify each candidate set by an order-independent hash to avoid collecting its species into one row.
    set_aggregates = {"tie": bit_xor(xxhash64("species")), "n_species": count("*")}
    candidates = with_group_aggregates(
        species_hits.select("asv", "species").distinct(), "asv", **set_aggregates
    )
    candidates = materialize(candidates, "candidates")
    candidate_sets = candidates.select("tie", "n_species", "species")
    reads = sum_reads_by(
        lookup_join(counts, candidates.select("asv", "tie").distinct(), "asv", "inner"),
        "sample_id",
        "tie",
    )
    # One row per sample, candidate set and species, with the sample's total reads for that set.
    candidate_reads = materialize(
        lookup_join(reads, candidate_sets.distinct(), "tie"), "claims"
    )

    sample_sizes = candidate_reads.groupBy("sample_id").count()
    n_rows, max_sample_size = (
        n or 0 for n in sample_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    if max_sample_size <= rows_per_task:
        totals = _solve_in_tasks(candidate_reads, n_passes, n_rows, rows_per_task)
    else:
        large_samples = sample_sizes.where(col("count") > rows_per_task)
        totals = _solve_in_tasks(
            anti_join(candidate_reads, large_samples, "sample_id"),
            n_passes,
            n_rows,
            rows_per_task,
        )
        large_sample_reads = materialize(
            semi_join(candidate_reads, large_samples, "sample_id"), "claims"
        )
        totals = totals.unionByName(_solve_by_joins(large_sample_reads, n_passes))
    return totals.where(col("reads") >= MIN_READS)


def _solve_in_tasks(
    candidate_reads: DataFrame, n_passes: int, n_rows: int, rows_per_task: int
) -> DataFrame:
    def run_em(group: pd.DataFrame) -> pd.DataFrame:
        sample_idx = pd.factorize(group["sample_id"])[0]
        set_idx, species_idx = (
            pd.factorize(sample_idx * len(group) + pd.factorize(group[c])[0])[0]
            for c in ("tie", "species")
        )
        reads = group["reads"].to_numpy()
        n_species = group["n_species"].to_numpy()

        totals = np.bincount(species_idx, reads / n_species)
        for _ in range(n_passes):
            weights = totals[species_idx]
            totals = np.bincount(
                species_idx, reads * weights / np.bincount(set_idx, weights)[set_idx]
            )

        first_rows = np.unique(species_idx, return_index=True)[1]
        unique_reads = np.zeros(len(totals), np.int64)
        unique_reads[species_idx[n_species == 1]] = reads[n_species == 1]
        abundance = (
            totals / np.bincount(sample_idx[first_rows], totals)[sample_idx[first_rows]]
        )
        sample_species = group.iloc[first_rows][["sample_id", "species"]]
        return sample_species.assign(
            reads=totals, abundance=abundance, unique_reads=unique_reads
        )

    n_partitions = max(
        estimate_partition_count(candidate_reads), math.ceil(n_rows / rows_per_task)
    )
    n_cores = candidate_reads.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        _GROUPS_PER_CORE * n_cores,
        math.ceil(n_rows / min(rows_per_task, _CANDIDATES_PER_GROUP)),
    )
    bucketed = candidate_reads.withColumn("group", hash_bucket(n_groups, "sample_id"))
    return (
        bucketed.repartition(n_partitions, "group")
        .groupBy("group")
        .applyInPandas(run_em, _TOTALS_SCHEMA)
    )


def _solve_by_joins(candidate_reads: DataFrame, n_passes: int) -> DataFrame:
    state = IterationState("totals")

    def update_totals(allocations: DataFrame) -> DataFrame:
        totals = allocations.groupBy("sample_id", "species").agg(
            F.sum(col("reads") * col("part")).alias("total"),
            sum_where(col("n_species") == 1, "reads").alias("unique_reads"),
        )
        return state.advance(totals)

    totals = update_totals(candidate_reads.withColumn("part", 1 / col("n_species")))
    for _ in range(n_passes):
        weighted = lookup_join(candidate_reads, totals, ["sample_id", "species"])
        totals = update_totals(
            with_share(weighted, ["sample_id", "tie"], "total", "part")
        )
    return with_share(
        totals.withColumnRenamed("total", "reads"), "sample_id", "reads", "abundance"
    )
