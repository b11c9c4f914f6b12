"""Test the fingerprint query against edits applied in pure Python, using synthetic texts."""

import hashlib
import random

import pytest

from commensa.llm.queries import edited_fingerprints
from tests.support.compare import create_df, to_tuples


def run(spark, data_dir, rows):
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS block", "'x' AS signature"
    )
    docs.repartition(3).write.parquet(str(data_dir / "documents.parquet"))
    return to_tuples(edited_fingerprints(spark, str(data_dir)))


@pytest.mark.parametrize("n_documents", [0, 1, 400])
def test_edit_replaces_suffix_with_prefix_of_next_document(
    spark, tmp_path, n_documents
):
    rng = random.Random(0)
    ids = sorted(rng.sample(range(-(10**15), 10**15), n_documents), reverse=True)
    texts = [
        " ".join(
            f"é\U0001f9a0{rng.random():.4f}" for _ in range(rng.choice([0, 1, 90, 300]))
        )
        for _ in ids
    ]

    rows = sorted(
        run(
            spark,
            tmp_path,
            [(doc_id, text or None) for doc_id, text in zip(ids, texts)],
        ),
        reverse=True,
    )

    assert [row[0] for row in rows] == ids
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1]):
        _, n_chars, digest, fingerprint, edited_fingerprint, near_edited, near_next = (
            row
        )
        edited = text[: len(text) - len(text) // 3] + next_text[: len(text) // 3]
        assert (n_chars, digest) == (
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        assert (
            (fingerprint == edited_fingerprint)
            == (near_edited == 1)
            == (edited == text)
        )
        assert near_next == (text == next_text) and (near_edited > 0 or len(text) < 100)


def test_preserves_rows_with_duplicate_and_null_ids(spark, tmp_path):
    rows = run(
        spark,
        tmp_path,
        [(1, "a b c"), (1, "a b c"), (1, "other"), (None, "x y z"), (None, None)],
    )
    assert len(rows) == 5 and all(None not in row[1:] for row in rows)
