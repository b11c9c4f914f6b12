"""Test source targets against iterative budget redistribution, and sampling against its inclusion probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from commensa.llm.mixing import (
    cycling_weights,
    fixed_weights,
    plan_mixture,
    explode_copies,
)
from tests.llm.support import make_documents, generate_text, split_words
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    to_tuples,
    with_settings,
)


def reference_budget_allocation(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_mixture_is_deterministic_and_within_tolerance_of_source_targets(spark):
    rng = random.Random(0)
    # The last two names sort differently by code point than by UTF-16 code unit.
    names = ["", "Z", "a", "blank", "hot", "～", "\U0001f9a0", None]
    sources = rng.choices(names, [1, 3, 2, 1, 12, 1, 4, 2], k=900)
    texts = [
        None if source == "blank" else "w " * int(rng.lognormvariate(3, 1))
        for source in sources
    ]
    docs = make_documents(spark, texts, sources=sources)
    columns = ["source", "size", "source_size", "target", "copies", "taken"]

    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        baseline_rows = to_tuples(
            plan_mixture(docs, cycling_weights([5, 2, 1]), 1.5)
            .orderBy("doc_id")
            .select(columns)
        )
    rerun_df = (
        plan_mixture(docs.repartition(7), cycling_weights([5, 2, 1]), 1.5)
        .orderBy("doc_id")
        .select(columns)
    )

    assert baseline_rows == to_tuples(rerun_df)
    sizes = {
        name: sum(
            len(split_words(t)) for t, source in zip(texts, sources) if source == name
        )
        for name in names
    }
    targets = reference_budget_allocation(
        sizes, dict(zip(names, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    for source, rows in group_by_key(
        (row[0], row[1:]) for row in baseline_rows
    ).items():
        doc_sizes, source_sizes, actual_targets, copies, sampled_sizes = zip(*rows)
        assert set(source_sizes) == {sizes[source]} and actual_targets[
            0
        ] == pytest.approx(targets[source])
        assert abs(sum(sampled_sizes) - targets[source]) <= min(
            max(doc_sizes) / 2, 0.01 * targets[source]
        )
        assert (
            sum(
                n_words != n_copies * size
                for n_words, n_copies, size in zip(sampled_sizes, copies, doc_sizes)
            )
            <= 1
        )
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1


@pytest.mark.parametrize("n_documents", [6, 400])
def test_sample_matches_reference_ranking(spark, n_documents):
    texts = [
        generate_text(n, 100 + n * 37 % 90).replace(" ", " \U0001f9a0\n ")
        for n in range(n_documents)
    ]
    docs = make_documents(spark, texts)
    sizes = [len(split_words(text)) for text in texts]
    hashes = dict(
        to_tuples(
            docs.select("doc_id", xxhash64(lit(0), "doc_id", F.hash("text", "source")))
        )
    )
    target = remaining = 0.43 * sum(sizes)

    def odds_ratio(doc_id):
        uniform = (hashes[doc_id] % 2**64 // 2**12 + 0.5) / 2**52
        inclusion_prob = (
            target * sizes[doc_id] ** 0.5 / sum(size**1.5 for size in sizes)
        )
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    expected = {}
    for doc_id, size in (
        (doc_id, sizes[doc_id]) for doc_id in sorted(range(n_documents), key=odds_ratio)
    ):
        if n_words := (
            round(remaining)
            if min(remaining, size - remaining) > 0.01 * target
            else size * (remaining > size / 2)
        ):
            expected[doc_id] = split_words(texts[doc_id])[:n_words]
        remaining -= size

    sampled_texts = dict(
        to_tuples(
            explode_copies(plan_mixture(docs, cycling_weights([1]), 0.43)).select(
                "doc_id", "taken_text"
            )
        )
    )

    assert {
        doc_id: split_words(text) for doc_id, text in sampled_texts.items()
    } == expected
    assert sum(text != texts[doc_id] for doc_id, text in sampled_texts.items()) == (
        n_documents == 6
    )


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    docs = make_documents(
        spark, ["one two"] * 4000 + ["other"], sources=["web"] * 4000 + ["unnamed"]
    )
    priority = lit([0, 1, 3, 100])[col("doc_id") % 4]

    sampled_df = explode_copies(
        plan_mixture(docs, fixed_weights({"web": 1}), 0.5, priority=priority)
    )

    sample_counts = Counter(
        doc_id % 4 for (doc_id,) in to_tuples(sampled_df.select("doc_id"))
    )
    assert sample_counts == {
        1: pytest.approx(250, abs=45),
        2: pytest.approx(750, abs=45),
        3: 1000,
    }
    assert sample_counts.total() == 2000


def test_budget_exceeding_all_caps_yields_max_copies(spark):
    sampled_df = explode_copies(
        plan_mixture(
            make_documents(spark, ["a b", "a b"], [7, 7]),
            cycling_weights([1]),
            9,
            max_copies=3,
        )
    )
    assert_same_rows(
        sampled_df.select("source_size", "target", "copy"),
        [(4, 12.0, copy) for copy in range(3)] * 2,
    )
