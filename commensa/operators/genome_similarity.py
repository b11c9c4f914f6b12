"""Near-duplicate genome detection using locality-sensitive hashing (LSH).

Each genome is reduced to a 2 KB sketch map-side, so sequences are never shuffled. Genomes with identical sketches
share a hash, ``kind``. The search runs on deduplicated sketches, and genome IDs are joined back only at the end.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    xxhash64,
)

from commensa.functions.sketches import sketch_genome, sketch_similarity
from commensa.scaling.joins import fan_out_join, lookup_join
from commensa.scaling.tasks import estimate_partition_count
from commensa.scratch import materialize

GENOME_WORD_LENGTH = 21
# This threshold is nearly four standard errors of the similarity estimate below 0.6, and over five above 0.4.
MIN_SIMILARITY = 0.52

_LOOKBACK_BANDS = 4


def find_similar_pairs(
    genomes: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    kmer_length: int = GENOME_WORD_LENGTH,
) -> DataFrame:
    """Return ``(genome_a, genome_b, similarity)`` for pairs with an estimated k-mer Jaccard index >= ``min_similarity``.

    ``genomes`` is the output of ``concat_genome_contigs``.
    """
    sketches = genomes.select(
        "genome_id", sketch_genome("bases", kmer_length).alias("made")
    )
    sketches = materialize(
        sketches.select("genome_id", "made.*", xxhash64("made").alias("kind")),
        "sketches",
    )
    unique_sketches = materialize(
        sketches.filter(size("bands") > 0).drop("genome_id").distinct(), "kinds"
    )

    pairs = _find_candidate_pairs(unique_sketches).repartition(
        estimate_partition_count(genomes), "kind_b", "kind_a"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            unique_sketches.select("kind", "sketch").toDF(
                f"kind_{side}", f"sketch_{side}"
            ),
            f"kind_{side}",
        )
    pairs = pairs.select(
        "kind_a",
        "kind_b",
        sketch_similarity("sketch_a", "sketch_b").alias("similarity"),
    )
    pairs = pairs.filter(col("similarity") >= min_similarity)

    for side in ("a", "b"):
        pairs = fan_out_join(
            pairs,
            sketches.select("kind", "genome_id").toDF(f"kind_{side}", side),
            f"kind_{side}",
        )
    return pairs.filter(
        (col("kind_a") != col("kind_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("genome_a"),
        greatest("a", "b").alias("genome_b"),
        "similarity",
    )


def _find_candidate_pairs(unique_sketches: DataFrame) -> DataFrame:
    """Return the distinct ``(kind_a, kind_b)`` pairs that share an LSH band, including self-pairs.

    Near-duplicates share almost all bands, so the join emits a pair only if none of the preceding few bands match.
    """
    lags = range(1, _LOOKBACK_BANDS + 1)
    previous_bands = [
        get("bands", col("place") - lag).alias(f"back{lag}") for lag in lags
    ]
    bands = unique_sketches.select(
        "*", posexplode("bands").alias("place", "band")
    ).select("band", "kind", *previous_bands)
    bands_a, bands_b = (
        bands.toDF("band", *(f"{name}_{side}" for name in bands.columns[1:]))
        for side in ("a", "b")
    )
    mismatches = (
        coalesce(col(f"back{lag}_a") != col(f"back{lag}_b"), lit(True)) for lag in lags
    )
    is_new_match = reduce(and_, mismatches, col("kind_a") <= col("kind_b"))
    return (
        fan_out_join(bands_a, bands_b, "band")
        .filter(is_new_match)
        .select("kind_a", "kind_b")
        .distinct()
    )
