"""Test language identification on synthetic languages, evaluated on held-out texts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from commensa.llm.language import train_language_filters
from tests.llm.support import make_documents, generate_text
from tests.support.compare import to_tuples

LETTERS = "abcdefghijklmnopäöüñç日本語αβγ"
LANGUAGES = {
    f"l{n:02}": [
        "".join(random.Random(f"{n} {i}").choices(LETTERS, k=2)) for i in range(12)
    ]
    for n in range(11)
}


@pytest.fixture(scope="module")
def corpus(spark):
    notice = generate_text("notice", 8, LANGUAGES["l00"])
    rows = [
        (f"{generate_text(n, 150, syllables)} {notice}", lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(12)
    ]
    texts, langs = map(
        list, zip(*rows, ("unlabelled", None), ("123", "digits"), (None, "l01"))
    )
    return make_documents(spark, texts, langs=langs)


def test_classifies_short_held_out_texts_across_more_than_eight_languages(
    spark, corpus
):
    held_out = [
        (generate_text(-n, 6, syllables).upper() + "!", lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(20, 40)
    ]
    held_out += [(text, "und") for text in (None, "", "12 + 3 = ½ \U0001f9a0")]
    texts, langs = map(list, zip(*held_out))

    filters = train_language_filters(corpus)
    predictions = to_tuples(
        filters.predict(make_documents(spark, texts, langs=langs)).select(
            "lang", "lang_pred", "score"
        )
    )

    assert filters.languages == list(LANGUAGES)
    assert all(
        lang == predicted and (0 < score <= 1) == (lang != "und")
        for lang, predicted, score in predictions
    )


def test_corrected_hits_approximate_exact_set_counts(corpus):
    def extract_ngrams(text):
        padded = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
        )
        return [
            padded[end - n : end] for n in (2, 4) for end in range(4, len(padded) + 1)
        ]

    rows = to_tuples(corpus.select("text", "lang"))
    lang_counts = [
        Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in LANGUAGES
    ]
    lang_freqs = [
        {ngram: n / total for ngram, n in counts.items()}
        for counts, total in zip(lang_counts, map(Counter.total, lang_counts))
    ]
    exact_sets = [
        {
            g
            for g in freqs
            if freqs[g] >= 0.25 * max(other.get(g, 0) for other in lang_freqs)
        }
        for freqs in lang_freqs
    ]
    texts = [generate_text("unseen", 80, syllables) for syllables in LANGUAGES.values()]

    hits, totals = train_language_filters(corpus).corrected_hits(pa.array(texts))

    for actual, total, ngrams in zip(hits, totals, map(extract_ngrams, texts)):
        assert total == len(ngrams)
        assert actual == pytest.approx(
            [sum(ngram in exact_set for ngram in ngrams) for exact_set in exact_sets],
            abs=0.03 * total,
        )


def test_hits_are_corrected_for_false_positives(corpus):
    undersized_filters = train_language_filters(corpus, max_bits=1 << 15)
    unknown_script_text = "".join(
        map(chr, random.Random(0).choices(range(ord("가"), ord("힣")), k=50_000))
    )

    hits, totals = undersized_filters.corrected_hits(pa.array([unknown_script_text]))

    assert undersized_filters.false_positive_rates.min() > 0.2
    assert abs(hits / totals).max() < 0.03


def test_predicts_undetermined_without_labels_but_not_for_unknown_script(spark, corpus):
    docs = make_documents(spark, ["ю"], langs=[None])
    assert to_tuples(
        train_language_filters(docs).predict(docs).select("lang_pred", "score")
    ) == [("und", 0.0)]
    assert train_language_filters(corpus).predict(docs).first().lang_pred in LANGUAGES


def test_breaks_language_ties_by_code_point_order(spark):
    duplicate_docs = make_documents(spark, ["the same words"] * 2, langs=["b", "Z"])
    assert (
        to_tuples(
            train_language_filters(duplicate_docs)
            .predict(duplicate_docs)
            .select("lang_pred", "score")
        )
        == [("Z", 0.5)] * 2
    )
