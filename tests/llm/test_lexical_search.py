"""Test dual-tree search against brute-force scoring of all pairs. All texts are synthetic."""

import random

import numpy as np
import pytest

from commensa.llm.batches import counts_to_offsets
from commensa.llm.dual_tree import DualTreeSearch, SparseRows, build_tree_levels
from commensa.llm.lexical_search import Bm25, search_documents
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, brute_force_bm25_ranking
from tests.support.compare import assert_same_rows, create_df

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string"


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        counts_to_offsets(np.bincount(rows)), columns, matrix[rows, columns]
    )


def make_topic_matrix(rng, n_rows, n_topics):
    """Build a matrix whose rows are sorted by topic and are nonzero only in their topic's ten columns."""
    topic_mask = (
        np.arange(n_rows)[:, None] * n_topics // n_rows
        == np.arange(10 * n_topics) // 10
    )
    return topic_mask * rng.integers(1, 3, topic_mask.shape)


def test_each_node_stores_subtree_maxima():
    matrix = make_topic_matrix(np.random.default_rng(0), 70, 5)
    for depth, level in enumerate(build_tree_levels(to_sparse_rows(matrix), 4)):
        expected = to_sparse_rows(
            np.maximum.reduceat(matrix, np.arange(0, 70, 4**depth))
        )
        assert all(map(np.array_equal, level, expected))


@pytest.mark.parametrize(
    ("n_items", "n_documents", "n_topics"), [(1, 2, 1), (21, 300, 3), (200, 6000, 40)]
)
def test_pruning_preserves_top_k_results_and_ties(n_items, n_documents, n_topics):
    rng = np.random.default_rng(1)
    items = make_topic_matrix(rng, n_items, n_topics)
    documents = make_topic_matrix(rng, n_documents, n_topics)
    ids = rng.permutation(n_documents)
    search = DualTreeSearch(to_sparse_rows(items), 5, np.ones(n_items))

    for batch in (slice(0, None, 2), slice(1, None, 2)):
        search.add(to_sparse_rows(documents[batch]), ids[batch])

    top_k = [
        sorted(zip(-scores[scores > 0], ids[scores > 0]))[:5]
        for scores in items @ documents.T
    ]
    assert list(zip(*search.results())) == [
        (item_index, doc_id, -score)
        for item_index, ranking in enumerate(top_k)
        for score, doc_id in ranking
    ]
    assert search.n_scored <= 1.3 * n_items * n_documents / n_topics


@pytest.mark.parametrize(("n_partitions", "block_terms"), [(1, 10**6), (9, 250)])
def test_rankings_match_brute_force_bm25(spark, n_partitions, block_terms):
    rng = random.Random(2)
    words = [
        *generate_text(0, 300).split(),
        *["the"] * 60,
        "The",
        "É",
        "é",
        "x_y",
        "A1-b2",
        "日本",
        "a\xa0b",
        "\x7f",
    ]
    texts = [
        " ".join(rng.choices(words, k=rng.choice([1, 8, 60, 400]))) for _ in range(500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[3]] * 250,
        " ".join(rng.choices(words, k=200_000)),
    ]
    docs = [
        *zip(rng.sample(range(-900, 900), len(texts)), texts),
        *[(None, texts[5]), (1000, texts[5])] * 2,
    ]
    items = list(
        enumerate(
            [*EDGE_CASE_TEXTS, texts[3], texts[5], "unheard", "THE the", *words[:9]]
        )
    )
    items += [
        (None, "É"),
        (50, words[0]),
        (50, words[0]),
        (50, words[1]),
        (51, " ".join(words)),
    ]
    docs_df = create_df(spark, DOCS, docs).repartition(n_partitions)

    actual = search_documents(
        create_df(spark, ITEMS, items), docs_df, 7, Bm25(12, 75), block_terms
    )

    assert_same_rows(actual, brute_force_bm25_ranking(items, docs, 7, 12, 75))


@pytest.mark.parametrize(
    ("items", "docs"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "?"), (2, None)])],
)
def test_returns_empty_result_when_either_side_has_no_terms(spark, items, docs):
    actual = search_documents(
        create_df(spark, ITEMS, items), create_df(spark, DOCS, docs)
    )
    assert actual.isEmpty() and actual.columns == ["item_id", "rank", "doc_id", "score"]


def test_distinguishes_terms_with_same_hash_or_long_common_prefix(spark):
    # The first two terms collide under ``batches.hash_spans``, and each long term fills an entire block.
    terms = ["ehf1xaib", "z\u4c301\u06e0", "x" * 5000 + "a", "x" * 5000 + "b"]
    docs_df = create_df(spark, DOCS, enumerate(terms))

    actual = search_documents(docs_df.toDF("item_id", "text"), docs_df, block_terms=100)

    assert_same_rows(actual.drop("score"), [(n, 1, n) for n in range(len(terms))])
