"""Test the built-in queries on a full corpus against brute-force references or held-out labels."""

import hashlib
import math
import os
import random
import zlib
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from commensa.llm import queries
from commensa.llm.pseudo_likelihood import train_masked_model
from commensa.llm.tokens import load_word_vocabulary
from tests.llm import support
from tests.support.compare import assert_same_rows, group_by_key, to_tuples

DATA = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_CORPUS", "sf0.01")


def column(table_name, column_name):
    return dict(
        to_tuples(
            pq.read_table(
                DATA / f"{table_name}.parquet", columns=["doc_id", column_name]
            )
        )
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_toxicity_scores(spark):
    rows = to_tuples(queries.toxicity_scores(spark, str(DATA)))
    labels = column("labels", "toxic")
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in rows
    )
    predictions_by_label = group_by_key(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert (
        fmean(predictions_by_label[1]) >= 0.6 and fmean(predictions_by_label[0]) <= 0.03
    )


def test_pseudo_likelihoods(spark):
    result_df = queries.pseudo_likelihoods(spark, str(DATA)).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(support.split_words(text)))
            for doc_id, text in column("documents", "text").items()
        ],
    )


def test_original_texts_score_higher_than_shuffled_texts(spark):
    tokenized_docs = [
        words
        for text in column("documents", "text").values()
        if len(words := support.split_words(text)) > 1
    ]
    model = train_masked_model(
        spark.read.parquet(str(DATA / "documents.parquet")).repartition(32)
    )

    def score_documents(word_lists):
        scored_df = model.score(
            support.make_documents(spark, [" ".join(words) for words in word_lists])
        )
        return np.array(to_tuples(scored_df.orderBy("doc_id").select("log_likelihood")))

    assert (
        np.mean(
            score_documents(tokenized_docs)
            > score_documents(
                [random.Random(0).sample(words, len(words)) for words in tokenized_docs]
            )
        )
        >= 0.95
    )


def test_repaired_chats(spark):
    turns = set(to_tuples(pq.read_table(DATA / "conversations.parquet")))
    rendered = dict(
        to_tuples(queries.repaired_chats(spark, str(DATA)).select("conv_id", "text"))
    )
    assert all((text or "") in rendered[conv_id] for conv_id, _, _, text in turns)


def test_predicted_languages(spark):
    rows = to_tuples(queries.predicted_languages(spark, str(DATA)))
    true_langs = column("documents", "lang")
    assert (
        fmean(
            lang == true_langs[doc_id]
            for doc_id, held_out, lang, _ in rows
            if held_out and true_langs[doc_id] and lang != "und"
        )
        >= 0.98
    )


@pytest.mark.parametrize("folder", [DATA, DATA.with_name("sf0.001")])
def test_source_mixture(spark, folder):
    sources = dict(
        to_tuples(
            pq.read_table(folder / "documents.parquet", columns=["doc_id", "source"])
        )
    )
    rows = to_tuples(queries.source_mixture(spark, str(folder)))
    source_groups = group_by_key(
        (sources[doc_id], rest) for doc_id, *rest in rows
    ).values()
    assert sum(docs[0][2] for docs in source_groups) == pytest.approx(
        1.5 * sum(row[1] for row in rows)
    )
    for doc_sizes, source_sizes, target_sizes, sampled_sizes, _ in (
        zip(*docs) for docs in source_groups
    ):
        assert sum(doc_sizes) == source_sizes[0]
        assert abs(sum(sampled_sizes) - target_sizes[0]) <= min(
            max(doc_sizes) / 2, max(0.01 * target_sizes[0], 1)
        )


def test_quality_verdicts(spark):
    rows = to_tuples(queries.quality_verdicts(spark, str(DATA)))
    expected = [
        (doc_id, *support.reference_text_counts(text))
        for doc_id, text in column("documents", "text").items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert (
        fmean(is_kept for *_, base_failed, is_kept, _, _ in rows if not base_failed)
        > 0.98
    )


def test_packed_sequences(spark):
    rows = to_tuples(queries.packed_sequences(spark, str(DATA)))
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    expected = []
    for doc_id, text in column("documents", "text").items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    assert_same_rows([row[:5] for row in rows], expected)
    n_sequences = support.assert_gapless([(*row[5:], row[3]) for row in rows], 4096)
    assert n_sequences <= 1.001 * sum(row[3] for row in rows) / 4096 + 2


def test_repeated_passages(spark):
    texts, expected = column("documents", "text"), []
    for doc_id, (spans, remaining_bytes) in support.brute_force_repeated_spans(
        texts, 100
    ).items():
        n_bytes = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, str(DATA)), expected)


def test_near_duplicates(spark):
    expected = support.brute_force_components(column("documents", "text"), 3, 85)
    assert_same_rows(queries.near_duplicates(spark, str(DATA)), expected)


def test_vector_codes(spark):
    rows = to_tuples(pq.read_table(DATA / "embeddings.parquet").sort_by("vec_id"))
    vec_ids, vectors, labels = zip(
        *(
            r
            for r in rows
            if r[1] and all(x is not None and math.isfinite(x) for x in r[1])
        )
    )
    codebooks, codes, errors = support.brute_force_lloyd(vectors, 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode())
    errors_by_label = group_by_key(zip(labels, errors))
    expected = [
        (vec_id, code.hex(), error, sum(errors_by_label[label]), digest.hexdigest())
        for vec_id, code, error, label in zip(vec_ids, codes, errors, labels)
    ]
    assert_same_rows(queries.vector_codes(spark, str(DATA)), expected)


def test_benchmark_matches(spark):
    benchmark_items = to_tuples(pq.read_table(DATA / "benchmark.parquet"))
    docs = column("documents", "text").items()
    result_df = queries.benchmark_matches(spark, str(DATA))
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df, support.brute_force_bm25_ranking(benchmark_items, docs, 10)
    )


def test_quality_scores(spark):
    rows = to_tuples(queries.quality_scores(spark, str(DATA)))
    labels = column("labels", "quality")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in rows
    )
    predictions_by_label = group_by_key(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert (
        fmean(predictions_by_label[1]) >= 0.97 and fmean(predictions_by_label[0]) <= 0.2
    )
