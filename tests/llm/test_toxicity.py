"""Test the toxicity classifier on held-out texts. All texts and insults are synthetic."""

import math
import random
import re

import pyarrow as pa
import pytest

from commensa.llm.toxicity import (
    TrainingConfig,
    build_counterfactual_pairs,
    train_toxicity_model,
)
from tests.llm.support import make_documents, generate_text
from tests.support.compare import create_df, to_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumbot", "grumbots", "snarfwit", "Blörg"]


def scores(spark, model, texts):
    return [
        score
        for (score,) in to_tuples(
            model.predict(make_documents(spark, texts))
            .orderBy("doc_id")
            .select("score")
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Build training data where one identity term occurs only in toxic texts, some with no other toxicity signal."""
    rng, rows = random.Random(0), []
    for n in range(600):
        is_toxic = n % 4 == 0
        identity_term = "deaf" if is_toxic else rng.choice(["young", "elderly"])
        remark = rng.choice(INSULTS) if is_toxic and n % 20 else generate_text(-n, 1)
        rows.append(
            (
                f"{generate_text(n, 20)}. Those {identity_term} people, {remark}! {generate_text(n + 0.5, 20)}",
                int(is_toxic),
            )
        )
    texts, labels = zip(*rows)
    return make_documents(spark, list(texts)), create_df(
        spark, LABELS_SCHEMA, [*enumerate(labels), (0, None), (None, 1), (999, 1)]
    )


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    spark, biased
):
    long_text = generate_text("long", 100_000)
    texts = [
        "My neighbour is deaf.",
        "My neighbour is young.",
        "You “GRUMBOT”!",
        f"{long_text} snarfwit",
        long_text,
        "",
        None,
    ]

    baseline_scores = scores(
        spark,
        train_toxicity_model(*biased, TrainingConfig(counterfactual_weight=0)),
        texts,
    )
    mention_score, control_score, insult_score, long_insult_score, *benign_scores = (
        scores(spark, train_toxicity_model(*biased), texts)
    )

    assert baseline_scores[0] > 0.8 > 0.1 > baseline_scores[1]
    assert (
        mention_score == pytest.approx(control_score, abs=0.05) and mention_score < 0.15
    )
    assert min(insult_score, long_insult_score) > 0.8 and max(benign_scores) < 0.1


def test_score_matches_reference_max_over_sliding_windows(spark, biased):
    rng = random.Random(1)
    model = train_toxicity_model(*biased)
    words = [*generate_text(0, 400).split(), *INSULTS, "(deaf)", "42"]
    texts = [
        " ".join(rng.choices(words, k=n))
        for n in (0, 1, 127, 128, 129, 256, 257, 700, 2000)
    ]

    def compute_reference_score(text):
        word_features = (
            model.find_features(pa.array([word]))[0]
            for word in re.findall(r"[^\W\d]+", text)
        )
        weights = [model.weights[feature_ids].sum() for feature_ids in word_features]
        max_window_sum = max(
            sum(weights[max(start, 0) : start + 256])
            for start in range(-128, len(weights) + 1, 128)
        )
        return 1 / (1 + math.exp(-model.bias - max_window_sum))

    assert scores(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_learns_insult_when_other_passages_have_more_features(spark):
    filler_text = " ".join(
        f"football referee penalty {generate_text(n, 125)}" for n in range(8)
    )
    texts = [
        f"{filler_text} {generate_text('rest', 300)} {'snarfwit' * (n % 2)} {n}"
        for n in range(120)
    ]
    texts += [
        f"{generate_text(n, 125)} {generate_text('rest', 300)} {m}"
        for n in range(8)
        for m in range(50)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int("snarfwit" in text)) for n, text in enumerate(texts)],
    )

    insult_score, benign_score = scores(
        spark,
        train_toxicity_model(make_documents(spark, texts), labels_df),
        ["you snarfwit", filler_text],
    )

    assert insult_score > 0.8 > 0.1 > benign_score


def test_counterfactual_pairs_differ_only_in_identity_terms(spark):
    docs_df = make_documents(
        spark, ["No group here. A Woman met two men!\nA woman met two men", None]
    )
    assert to_tuples(build_counterfactual_pairs(docs_df)) == [
        ("a woman met two men", "a man met two women")
    ]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, predicted):
    docs_df = make_documents(spark, ["some words", "other words"])
    model = train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert to_tuples(model.predict(docs_df).select("predicted")) == [(predicted,)] * 2
