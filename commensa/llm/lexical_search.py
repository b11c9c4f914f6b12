"""Top-k document retrieval for a set of query items, using integer BM25 scores and a dual-tree search.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are compared byte for
byte, so distinct terms never collide.

Items are processed in blocks of bounded size. Each block is sent to every task, which avoids shuffling the documents.
A single pass counts the block's terms in all texts. A pilot search over a sample of documents then sets a minimum
score for each item, which lets the search over the remaining documents prune most node pairs near the roots.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    row_number,
)

from commensa.llm import batches
from commensa.llm.documents import text_or_empty
from commensa.llm.dual_tree import DOCUMENT_FANOUT, DualTreeSearch, SparseRows
from commensa.scaling.ranking import with_running_totals
from commensa.scaling.tasks import hash_bucket
from commensa.schemas import require_columns
from commensa.scratch import materialize, materialize_with_cleanup
from commensa.sources.tables import concat_tables

BLOCK_TERMS = 500_000
TREE_DOCUMENTS = DOCUMENT_FANOUT**4

_PILOT_SAMPLING_FACTOR = 16
# When sizing a block, a long term counts as one extra term per this many bytes.
_BYTES_PER_TERM = 32
# Lookup table mapping each byte to its lowercase form, or to 0 for term delimiters.
_TERM_BYTES = np.array(
    [
        ord(c.lower()) * c.isalnum() if c.isascii() else ord(c)
        for c in map(chr, range(256))
    ],
    "u1",
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters k1 (in tenths) and b (in percent). Scores are about 10**9 times the standard BM25 scores."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative and b_percent must lie between 0 and 100"
            )

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return the IDF, in thousandths, of a term that occurs in ``doc_freq`` documents."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the term frequency, in thousandths, that yields half the weight in a document of ``length`` terms."""
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * length * n_documents // n_terms
        )


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    n_documents: int
    n_terms: int


def search_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top ``k`` documents scoring above 0 per ``(item_id, text)``.

    Terms are deduplicated per item, and ties are broken by ascending ``doc_id``, nulls last. Rows sharing an
    ``item_id``, including null, are merged into one item. Every row of ``docs`` is a document, including duplicates.
    Texts that are null or have no terms match nothing and are excluded from the statistics. Other columns are ignored.

    Each item block holds about ``block_terms`` terms, fewer if they are long. This affects performance, not results.
    """
    require_columns(items, ["item_id", "text"], "the items")
    require_columns(docs, ["doc_id", "text"], "the documents")
    if min(k, block_terms) < 1:
        raise ValueError("k and block_terms must be positive")
    blocks = _assign_item_blocks(items, block_terms)
    block_starts = range(
        0, (blocks.agg(F.max("item")).first()[0] or 0) + 1, block_terms
    )

    def search_block_at(start: int) -> DataFrame:
        block = blocks.where(col("item").between(start, start + block_terms - 1))
        return materialize_with_cleanup(
            docs.sparkSession, lambda: _search_block(block, docs, k, scoring), "matches"
        )

    return concat_tables(map(search_block_at, block_starts))


def _tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, batches.Spans]:
    data, offsets = batches.byte_view(texts)
    data = _TERM_BYTES.take(data)
    spans = batches.find_runs(in_term := data > 0, offsets)
    return (
        batches.binary_array(
            batches.counts_to_offsets(spans.ends - spans.starts), data[in_term]
        ),
        spans,
    )


def _list_terms(texts: pa.Array) -> pa.ListArray:
    terms, spans = _tokenize(texts)
    return batches.list_array(spans.bounds, terms)


def _count_terms(vocabulary: pd.Index, texts: pa.Array) -> pa.StructArray:
    """Return each text's ``length`` in terms, the vocabulary ``terms`` it contains, and their ``counts``."""
    tokens, spans = _tokenize(texts)
    tokens = tokens.dictionary_encode()
    term_ids = vocabulary.get_indexer(_as_index(tokens.dictionary))[
        tokens.indices.to_numpy()
    ]
    keys, counts = np.unique(
        (spans.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    terms, counts = (
        batches.list_array(offsets, values.astype(np.int32))
        for values in (keys & 0xFFFFFFFF, counts)
    )
    return batches.struct_array(length=spans.counts, terms=terms, counts=counts)


def _as_index(terms: pa.BinaryArray) -> pd.Index:
    return pd.Index(terms.to_numpy(zero_copy_only=False), object)


def _assign_item_blocks(items: DataFrame, block_terms: int) -> DataFrame:
    """Return ``(item, item_id, terms)`` for items with terms. ``item`` is the total size of all preceding items."""
    terms = batches.make_text_udf(_list_terms, "array<binary>")(
        text_or_empty().cast("binary")
    )
    item_terms = (
        items.select("item_id", explode(terms).alias("term"))
        .distinct()
        .groupBy("item_id")
    )
    size = F.sum(1 + floor(F.length("term") / _BYTES_PER_TERM)).alias("size")
    item_terms = materialize(
        item_terms.agg(collect_list("term").alias("terms"), size), "items"
    )
    cumulative = with_running_totals(item_terms, [], ["item_id"], item="size")
    return materialize(
        cumulative.withColumn("item", col("item") - col("size")).drop("size"),
        "item-blocks",
    )


def _search_block(
    block: DataFrame, docs: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    item_terms = block.select("item", "terms").toArrow()
    if not item_terms.num_rows:
        return block.selectExpr(
            "item_id", "1 AS rank", "item AS doc_id", "item AS score"
        )
    terms = item_terms["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    vocabulary = _as_index(encoded.dictionary)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    vectors = _build_document_vectors(docs, vocabulary)
    corpus, weights = _compute_corpus_stats(vectors, len(vocabulary), scoring)

    items = SparseRows(
        batches.counts_to_offsets(terms.value_lengths().to_numpy()),
        term_ids,
        weights[term_ids],
    )
    # Cluster similar items: the most common term indicates the language, and equal weights lead to similar scores.
    order = np.lexsort(
        [
            batches.reduce_groups(ufunc, items.values, items.bounds)
            for ufunc in (np.add, np.minimum)
        ]
    )
    search = partial(_search_partition, items.take(order), k, scoring, corpus)

    def find_candidates(df: DataFrame, floors: np.ndarray) -> DataFrame:
        return df.where(F.size("terms") > 0).mapInArrow(
            partial(search, floors), "row long, doc_id long, score long"
        )

    in_pilot = hash_bucket(_PILOT_SAMPLING_FACTOR, "doc_id") == 0
    pilot = materialize(
        _rank_top_k(find_candidates(vectors.where(in_pilot), np.ones_like(order)), k),
        "pilot",
    )
    kth_matches = pilot.where(col("rank") == k).toArrow()
    floors = np.ones_like(order)
    floors[kth_matches["row"].to_numpy()] = kth_matches["score"].to_numpy()
    matches = _rank_top_k(
        find_candidates(vectors.where(~in_pilot), floors).unionByName(
            pilot.drop("rank")
        ),
        k,
    )

    row_to_item = pa.table(
        {"row": np.arange(len(order)), "item": item_terms["item"].take(order)}
    )
    item_lookup = docs.sparkSession.createDataFrame(row_to_item).join(block, "item")
    return matches.join(item_lookup, "row").select("item_id", "rank", "doc_id", "score")


def _build_document_vectors(docs: DataFrame, vocabulary: pd.Index) -> DataFrame:
    schema = "struct<length: long, terms: array<int>, counts: array<int>>"
    count_udf = batches.make_text_udf(partial(_count_terms, vocabulary), schema)
    vectors = docs.select(
        col("doc_id").cast("long"),
        count_udf(text_or_empty().cast("binary")).alias("vector"),
    )
    return materialize(vectors.select("doc_id", "vector.*"), "term-counts")


def _compute_corpus_stats(
    vectors: DataFrame, vocab_size: int, scoring: Bm25
) -> tuple[_CorpusStats, np.ndarray]:
    """Return the corpus statistics and the IDF weight of each term in the block."""
    corpus = _CorpusStats(
        *vectors.agg(count_if(col("length") > 0), F.sum("length")).first()
    )
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return corpus, np.array(
        [scoring.weight(n, corpus.n_documents) for n in doc_freqs.tolist()]
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` documents per item. The windows are small, as each task emits at most ``k`` per item."""
    rank_window = Window.partitionBy("row").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _search_partition(
    items: SparseRows,
    k: int,
    scoring: Bm25,
    corpus: _CorpusStats,
    floors: np.ndarray,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # No integer is a safe sentinel for a null ID, so those documents are searched separately.
    searches = defaultdict(lambda: DualTreeSearch(items, k, floors))
    for chunk in (
        batch[i : i + TREE_DOCUMENTS]
        for batch in rows
        for i in range(0, len(batch), TREE_DOCUMENTS)
    ):
        for has_id, mask in (
            (True, chunk["doc_id"].is_valid()),
            (False, chunk["doc_id"].is_null()),
        ):
            if mask.true_count:
                searches[has_id].add(
                    *_build_leaves(chunk.filter(mask), scoring, corpus)
                )
    for has_id, search in searches.items():
        item_rows, doc_ids, scores = search.results()
        doc_ids = doc_ids if has_id else pa.nulls(len(doc_ids), pa.int64())
        yield pa.record_batch(
            [item_rows, doc_ids, scores], names=["row", "doc_id", "score"]
        )
    batches.release_memory()


def _build_leaves(
    batch: pa.RecordBatch, scoring: Bm25, corpus: _CorpusStats
) -> tuple[SparseRows, np.ndarray]:
    """Return the vectors and IDs of a batch of documents, ordered so that similar documents are adjacent."""
    sizes = batch["terms"].value_lengths().to_numpy()
    terms, counts = (
        batch[name].flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    damping = np.array(
        [scoring.damping(length, *corpus) for length in batch["length"].to_pylist()]
    )
    vectors = SparseRows(
        batches.counts_to_offsets(sizes),
        terms,
        10**9 * counts // (1000 * counts + damping.repeat(sizes)),
    )
    # Sort by most frequent term (a proxy for language), then by size so long documents don't loosen short ones' bounds.
    most_frequent = (
        batches.reduce_groups(np.maximum, counts << 32 | terms, vectors.bounds)
        & 0xFFFFFFFF
    )
    order = np.lexsort((sizes, most_frequent))
    return vectors.take(order), batch["doc_id"].fill_null(0).to_numpy()[order]
