"""Near-duplicate document clustering using b-bit MinHash, with exact verification on the full shingle sets.

The algorithm avoids generating all pairs within a cluster:

1. Documents with identical shingle sets are linked to the first one, which becomes their representative.
2. In each LSH bucket, the most central representative is the *leader*. The others, its *followers*, are compared to it.
3. A follower that does not match its leader is compared with the leader's other followers, so that no edge is missed.
   In a large family, this is limited to followers that share a rare difference from the leader; see ``families``.

Texts are joined only for candidate pairs whose estimated similarity is high enough. The last step runs in tiles of
bounded size, each of which emits one edge per pair of groups that it merges.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commensa.llm.batches import release_memory, make_text_udf
from commensa.llm.documents import document_key, alias_columns, valid_utf8_text
from commensa.llm.families import GROUP_KEYS, form_circles, sum_slots_for_role
from commensa.llm.minhash import SKETCH_SCHEMA, MinHash
from commensa.scaling.graphs import connected_components
from commensa.scaling.joins import lookup_join, anti_join, with_group_aggregates
from commensa.scaling.tasks import hash_bucket, records
from commensa.schemas import require_columns
from commensa.scratch import materialize, materialize_with_cleanup
from commensa.sources.tables import concat_tables

BLOCK_DOCUMENTS = 128

# A document takes one extra slot per this many shingles, so blocks of long texts hold fewer documents.
_SHINGLES_PER_SLOT = 2_000
_EDGES_PER_TASK = 200_000
_ROWS_PER_BATCH = 256
_TILE_KEYS = [*GROUP_KEYS, "row_block", "column_block"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``; other columns are ignored.

    Documents are linked if their similarity is at or above the threshold. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags the document with that id. Texts without words and rows with a null id are
    never linked; the latter are kept with a null component. Rows with the same id share their edges and ``kept`` flag.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_groups(docs, minhash, block),
        "near-duplicates",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first document of each of the ``near_duplicate_groups`` unchanged, and drop duplicate rows."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).where(~col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _find_duplicate_groups(docs: DataFrame, minhash: MinHash, block: int) -> DataFrame:
    texts = docs.select(
        "doc_id", *alias_columns(document_key()), valid_utf8_text().alias("text")
    )
    sketches = texts.withColumn(
        "sketch", make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text")
    )
    node = monotonically_increasing_id().alias("node")
    sketches = materialize(
        sketches.select(node, "doc_id", "doc", "variant", "sketch.*"), "sketches"
    )

    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    exact_duplicates = _link_exact_duplicates(valid_sketches)
    candidates = _find_candidates(
        anti_join(valid_sketches, exact_duplicates, "node"), sketches, texts
    )
    followers = _compare_with_leaders(
        _pair_with_leaders(candidates, minhash), candidates, minhash
    )
    edges = [
        exact_duplicates,
        followers.where("matched"),
        _link_followers(followers, candidates, minhash, block),
    ]
    edges = concat_tables(df.select("src", "dst") for df in edges)

    components = connected_components(edges, _EDGES_PER_TASK).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = coalesce("component", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return the nodes with a duplicate shingle set, each with an edge from its document to its representative's."""
    duplicate_groups = (
        sketches.groupBy("digest")
        .agg(
            F.min("node").alias("first"),
            min_by("doc", "node").alias("dst"),
            count("*").alias("n_copies"),
        )
        .where(col("n_copies") > 1)
    )
    duplicates = lookup_join(sketches, duplicate_groups, "digest", "inner").where(
        col("node") != col("first")
    )
    return materialize(
        duplicates.select("node", col("doc").alias("src"), "dst"), "copies"
    )


def _find_candidates(
    representatives: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return representatives that share LSH ``buckets``, with their text and those buckets' total size as ``crowd``."""
    node_buckets = representatives.select("node", explode("bands").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().where(col("count") > 1)
    members = (
        lookup_join(node_buckets, shared_buckets, "bucket", "inner")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("crowd"))
        .join(
            sketches.select("node", "doc", "variant", "n_shingles", "signature"), "node"
        )
    )
    # Duplicate input rows would otherwise fan out the join and multiply every comparison that involves them.
    deduplicated = texts.join(members, ["doc", "variant"]).dropDuplicates(
        ["doc", "variant"]
    )
    return materialize(deduplicated.drop("doc_id", "variant"), "candidates")


def _pair_with_leaders(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return distinct ``(leader, node)`` pairs, flagged ``plausible`` if their estimated similarity is high enough.

    A bucket's leader is the member with the largest total bucket size. In a family of edited copies, that is the one
    closest to the original, which the others are most likely to match.
    """
    members = candidates.drop("text").withColumn("bucket", explode("buckets"))
    members = with_group_aggregates(
        members, "bucket", head=F.max(struct("crowd", "node", "doc", "signature"))
    )
    estimate = minhash.estimate_pair(col("signature"), col("head.signature"))
    followers = members.where(col("node") != col("head.node")).select(
        col("head.node").alias("leader"),
        "node",
        col("doc").alias("src"),
        col("head.doc").alias("dst"),
        (1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("seats"),
        (estimate >= minhash.lowest_estimate).alias("plausible"),
    )
    return materialize(followers.distinct(), "followers")


def _compare_with_leaders(
    followers: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add ``matched``: whether the full shingle sets of the follower and its leader meet the similarity threshold."""

    @arrow_udf("boolean")
    def are_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Rows with the same leader are adjacent, so a two-entry cache is enough.
        get_shingles = lru_cache(2)(minhash.shingle_set)
        for batch in batches:
            yield pa.array(
                [
                    minhash.are_similar(*(get_shingles(text.as_py()) for text in pair))
                    for pair in zip(*batch)
                ]
            )
        release_memory()

    texts = candidates.select("node", "text")
    pairs = lookup_join(
        lookup_join(followers.where("plausible"), texts, "node"),
        texts.toDF("leader", "leader_text"),
        "leader",
    )
    compared = pairs.withColumn("matched", are_similar("leader_text", "text")).drop(
        "text", "leader_text"
    )
    pruned = followers.where(~col("plausible")).withColumn("matched", lit(False))
    return materialize(compared.unionByName(pruned), "matches")


def _link_followers(
    followers: DataFrame, candidates: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Return ``(src, dst)`` edges from unmatched followers to similar followers of the same leader."""
    members = form_circles(followers, candidates.select("node", "text"), minhash, block)
    with_signatures = lookup_join(
        _assign_tiles(members, block),
        candidates.select("node", "n_shingles", "signature"),
        "node",
        "inner",
    )
    with_signatures = with_signatures.select(
        *GROUP_KEYS,
        inline("tiles"),
        "node",
        "label",
        "above",
        "n_shingles",
        "signature",
    )
    screened = _map_tiles(
        with_signatures,
        partial(_screen_pairs, minhash),
        "node long, label long, partners array<long>",
    )
    with_texts = lookup_join(
        screened, candidates.select("node", "doc", "text"), "node", "inner"
    )
    return _map_tiles(with_texts, partial(_verify_pairs, minhash), "src long, dst long")


def _assign_tiles(members: DataFrame, block: int) -> DataFrame:
    """Assign members to ``tiles``, each pairing a query block (``asks``) and a target block (``asked``) of a group."""
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    block_counts = {
        "n_rows": ceil(sum_slots_for_role("asks") / block),
        "n_columns": ceil(sum_slots_for_role("asked") / block),
    }
    with_counts = with_group_aggregates(
        members, GROUP_KEYS, n=count("*"), **block_counts
    )

    def build_tiles(
        n_blocks: Column,
        get_coordinates: Callable[[Column], tuple[Column, Column]],
        is_query: bool,
    ) -> Column:
        tiles = transform(
            sequence(lit(0), n_blocks - 1),
            lambda index: struct(*get_coordinates(index), lit(is_query)),
        )
        return tiles.cast(
            "array<struct<row_block: long, column_block: long, asks: boolean>>"
        )

    query_tiles = build_tiles(
        n_columns, lambda index: (hash_bucket(n_rows, "node"), index), is_query=True
    )
    target_tiles = build_tiles(
        n_rows, lambda index: (index, hash_bucket(n_columns, "node")), is_query=False
    )
    member_tiles = (
        when(~col("asks"), target_tiles)
        .when(~col("asked"), query_tiles)
        .otherwise(concat(query_tiles, target_tiles))
    )
    comparable = with_counts.where((col("n") > 1) & (n_rows > 0) & (n_columns > 0))
    return comparable.select(
        *GROUP_KEYS, "node", "label", "above", member_tiles.alias("tiles")
    )


def _map_tiles(
    seats: DataFrame, func: Callable[[list[tuple]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile. Most tiles are small, so many share an Arrow batch."""
    schema = StructType.fromDDL(
        ", ".join([*(f"{name} long" for name in _TILE_KEYS), columns])
    )
    arrow_schema = to_arrow_schema(schema)
    n_keys = len(_TILE_KEYS)

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        tiles = groupby(
            (row for chunk in chunks for row in records(chunk)),
            key=lambda row: row[:n_keys],
        )
        results = (
            tile_key + result
            for tile_key, rows in tiles
            for result in func([row[n_keys:] for row in rows])
        )
        for rows in batched(results, 16 * _ROWS_PER_BATCH):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        release_memory()

    return (
        seats.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(process_tiles, schema)
    )


def _screen_pairs(minhash: MinHash, seats: list[tuple]) -> Iterator[tuple]:
    """Yield tile members that have a candidate match. Query rows list theirs by descending estimated similarity."""
    is_query, nodes, labels, label_lower_bounds, sizes, signatures = map(
        np.array, zip(*seats)
    )
    rows = np.flatnonzero(is_query)
    columns = np.flatnonzero(~is_query)
    estimates = minhash.estimate(signatures[rows], signatures[columns])
    size_ratios = np.minimum.outer(sizes[rows], sizes[columns]) / np.maximum.outer(
        sizes[rows], sizes[columns]
    )
    is_candidate = np.less.outer(
        label_lower_bounds[rows], labels[columns]
    ) & np.not_equal.outer(labels[rows], labels[columns])
    is_candidate &= (estimates >= minhash.lowest_estimate) & (
        size_ratios >= minhash.threshold
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i])
        yield nodes[rows[i]], labels[rows[i]], nodes[
            columns[candidates[np.argsort(-estimates[i, candidates])]]
        ]
    for target_index in columns[is_candidate.any(axis=0)]:
        yield nodes[target_index], labels[target_index], nodes[:0]


def _verify_pairs(minhash: MinHash, seats: list[tuple]) -> Iterator[tuple]:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected within the tile."""
    by_node = {node: (label, doc, text) for node, label, _, doc, text in seats}
    get_shingles = cache(minhash.shingle_set)
    parents = {}

    def find_root(label: int) -> int:
        while label in parents:
            label = parents[label]
        return label

    for _, label, candidates, doc, text in seats:
        for candidate in candidates.tolist():
            other_label, other_doc, other_text = by_node[candidate]
            lower, higher = sorted((find_root(label), find_root(other_label)))
            if lower != higher and minhash.are_similar(
                get_shingles(text), get_shingles(other_text)
            ):
                parents[lower] = higher
                yield doc, other_doc
