"""Bin packing of document pieces into training sequences, with little padding and no further splitting.

Pieces are hash-partitioned into fixed-size shards. Each shard is a representative sample of the lengths and packs about
as efficiently as the full dataset, so shards are packed independently. Only lengths and keys are sent to Python.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from commensa.llm import batches
from commensa.llm.documents import join_results
from commensa.llm.linear_grouping import pack_lengths
from commensa.scaling.ranking import with_row_number
from commensa.schemas import require_columns
from commensa.scratch import materialize

SEQUENCE_LENGTH = 4096
SHARD_PIECES = 32_768
COPY_SPREAD = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    large_share: float = 1 / 4,
    n_groups: int = 32,
    shard_pieces: int = SHARD_PIECES,
    copy_spread: int = COPY_SPREAD,
) -> DataFrame:
    """Assign each ``(doc_id, piece, length, ...)`` row a ``sequence_id`` and an ``offset`` within that sequence.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0, and has an arbitrary id. Lengths above
    ``large_share * capacity`` are rounded up within ``n_groups`` groups; see ``linear_grouping``. Duplicate rows are
    packed as separate pieces, and ties in length are broken by id, so the result is deterministic. A piece whose length
    is null, non-positive or above the capacity gets nulls in both columns.

    Copies of the same ``(doc_id, piece)`` are assigned to shards round-robin, so they end up in different sequences if
    there are enough shards. Even a small input gets enough shards to separate up to ``copy_spread`` copies.
    """
    require_columns(pieces, ["doc_id", "piece", "length"], "the pieces")
    if not 0 < large_share <= 1 or min(capacity, n_groups, shard_pieces) < 1:
        raise ValueError(
            "large_share must lie in (0, 1], and capacity, n_groups and shard_pieces must be positive"
        )
    # ``sequence_id`` serves as a temporary row id until the piece is assigned to a sequence.
    pieces = materialize(
        pieces.withColumn("sequence_id", monotonically_increasing_id()), "pieces"
    )
    valid_pieces = pieces.filter(col("length").between(1, capacity)).select(
        col("sequence_id").alias("row"),
        "doc_id",
        "piece",
        col("length").cast("long"),
        xxhash64(coalesce("doc_id", "sequence_id"), "piece").alias("original"),
    )
    n_pieces, max_copies = (
        valid_pieces.groupBy("original")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    n_shards = max(
        math.ceil((n_pieces or 1) / shard_pieces), min(max_copies or 1, copy_spread)
    )
    has_copies = (max_copies or 1) > 1
    valid_pieces = (
        with_row_number(valid_pieces, "original", ["length", "row"], "copy")
        if has_copies
        else valid_pieces
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending"), ("row", "ascending")]
        )
        lengths = shard["length"].to_numpy()
        sequences = pack_lengths(lengths, capacity, large_share, n_groups)
        order = np.concatenate(sequences)
        sequence_indices, positions = batches.expand_counts(
            np.array(list(map(len, sequences)))
        )
        shard_offsets = batches.counts_to_offsets(lengths[order])[:-1]
        offsets = shard_offsets - shard_offsets[np.arange(len(order)) - positions]
        sequence_ids = sequence_indices * n_shards + key[0].as_py()
        return pa.table(
            {
                "row": shard["row"].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    round_robin_index = pmod("original", lit(n_shards)) + (
        col("copy") - 1 if has_copies else 0
    )
    shards = valid_pieces.select(
        "row",
        "doc_id",
        "piece",
        "length",
        (round_robin_index % n_shards).alias("shard"),
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    join_key = {"row": col("sequence_id")}
    return join_results(
        pieces,
        assignments,
        join_key,
        lambda result: {name: result[name] for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated token ``ids``, document ids and start offsets.

    The input must have an ``ids`` column. Pieces without a sequence are dropped. Empty input gives an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
