"""Test Order MinHash against a reference implementation, and check its sensitivity to edits."""

import random
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import shiftright, xxhash64

from commensa.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    signature_similarity,
)
from tests.llm.support import make_documents, apply_random_edits, generate_text
from tests.support.compare import create_df, to_tuples


def compute_similarities(spark, pairs, hasher=OrderMinHash()):
    pairs_df = create_df(spark, "a string, b string", pairs)
    return [
        value
        for (value,) in to_tuples(
            pairs_df.select(
                signature_similarity(hasher.signature("a"), hasher.signature("b"))
            )
        )
    ]


def test_signatures_match_where_ordered_minimal_kmers_match(spark):
    rng, n_hashes = random.Random(0), 16
    texts = [rng.choices("abcd", k=rng.randint(3, 25)) for _ in range(60)]
    occurrences_df = create_df(
        spark,
        "word string, n int",
        [(word, n) for word in "abcd" for n in range(1, 26)],
    )
    position_expr = (
        shiftright(xxhash64(xxhash64("word").bitwiseAND(-(2**32)), "n"), 32) + 2**31
    )
    ring_positions = {
        (word, n): position
        for word, n, position in to_tuples(occurrences_df.select("*", position_expr))
    }

    def iter_minimal_kmers(words):
        counts = Counter()
        kmers = [(word, counts.update(word) or counts[word]) for word in words]
        for start in range(0, 2**32, 2**32 // n_hashes):
            yield sorted(
                sorted(
                    kmers, key=lambda kmer: (ring_positions[kmer] - start) % 2**32
                )[:3],
                key=kmers.index,
            )

    pairs = list(zip(texts, texts[1:]))
    actual = compute_similarities(
        spark, [map(" ".join, pair) for pair in pairs], OrderMinHash(1, 3, n_hashes)
    )
    assert actual == [
        fmean(x == y for x, y in zip(iter_minimal_kmers(a), iter_minimal_kmers(b)))
        for a, b in pairs
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    first_half = generate_text(0, 500)
    second_half = generate_text(1, 500)
    text = f"{first_half} {second_half}"
    variants = [
        text,
        apply_random_edits(0, text, 10),
        apply_random_edits(0, text, 150),
        generate_text(2, 1000),
        f"{second_half} {first_half}",
        f"{text} {text}",
    ]

    identical, lightly_edited, heavily_edited, unrelated, reordered, doubled = (
        compute_similarities(spark, [(text, variant) for variant in variants])
    )

    assert 1 == identical > lightly_edited > 0.75 > heavily_edited > 0.1 > unrelated
    assert 0.3 < reordered < 0.7 and 0.1 < doubled < 0.45


def test_blank_texts_match_and_unspaced_texts_are_compared_in_chunks(spark):
    unspaced = generate_text(0, 3000).replace(" ", "")
    blank, short, truncated = compute_similarities(
        spark, [(None, " \n"), ("a", "b"), (unspaced, unspaced[:-900])]
    )
    assert (blank, short) == (1, 0) and 0.75 < truncated < 1


def test_similarity_is_robust_to_character_insertion_in_unspaced_text(spark):
    rng = random.Random(1)
    ideographs = [*map(chr, range(0x4E00, 0x5000)), "\U00020000"]
    text, unrelated = ("".join(rng.choices(ideographs, k=5000)) for _ in range(2))
    variants = [
        unrelated,
        *(f"{text[:pos]}字{text[pos:]}" for pos in (0, 1, 23, 2500, 5000)),
    ]

    unrelated_similarity, *edited_similarities = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )

    assert unrelated_similarity == 0 and min(edited_similarities) > 0.9


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, tmp_path):
    make_documents(spark, [generate_text(0, 100_000)]).write.parquet(
        str(tmp_path / "docs")
    )
    result = add_fingerprints(spark.read.parquet(str(tmp_path / "docs")))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert len(bytes.fromhex(result.first().fingerprint)) == 4 * 64
