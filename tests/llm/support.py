"""Small test corpora and brute-force reference implementations of the corpus operators. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np

from tests.support.compare import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "so", "tü", "ve", "zi", "bo", "da"]
# No-break space, next-line and file separator characters are not treated as whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "İ\xa0ß ǅ\x85a\x1cb",
    "\U0001f9a0 \U0001f9a0",
    "\0 \0\0",
    "12 #$%",
]


def make_documents(spark, texts, ids=None, sources="web", langs="xx"):
    def expand_to_list(values):
        return values if isinstance(values, list) else [values] * len(texts)

    lengths = [None if text is None else len(text) for text in texts]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        zip(
            ids or range(len(texts)),
            texts,
            expand_to_list(langs),
            expand_to_list(sources),
            lengths,
        ),
    )


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(seed, text, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_shingles(text, size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(texts, shingle_size, threshold_percent):
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            labels[a] != labels[b]
            and left
            and 100 * min(len(left), len(right))
            >= threshold_percent * max(len(left), len(right))
        ):
            if 100 * len(left & right) >= threshold_percent * len(left | right):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def brute_force_repeated_spans(texts, min_length):
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(content[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\x01+", removed_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
    return results


def brute_force_lloyd(vectors, n_subspaces, n_centroids, n_iterations):
    """Return the codebooks and each vector's code and quantization error. ``vectors`` must be sorted by ID."""
    subvectors = (
        np.floor(256 * np.array(vectors, float))
        .astype(int)
        .reshape(len(vectors), n_subspaces, -1)
        .swapaxes(0, 1)
    )
    codebooks = subvectors[:, :n_centroids].copy()
    for iteration in range(n_iterations + 1):
        distances = np.square(subvectors[:, :, None] - codebooks[:, None]).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            if iteration < n_iterations and len(
                members := subvectors[subspace, codes[subspace] == centroid]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return (
        codebooks,
        [bytes(code) for code in codes.T.tolist()],
        distances.min(axis=2).sum(axis=0).tolist(),
    )


def brute_force_bm25_ranking(items, docs, k, k1_tenths=8, b_percent=90):
    """Return the top ``k`` ``(item_id, rank, doc_id, score)`` rows per item, given lists of ``(id, text)``."""

    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_term_counts = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(terms.total() for _, terms in doc_term_counts)
    doc_freqs = Counter(term for _, terms in doc_term_counts for term in terms)
    rows = []
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id in {item_id for item_id, _ in items}:
        query_terms, scores = {
            term
            for query_id, text in items
            if query_id == item_id
            for term in count_terms(text)
        }, []
        for doc_id, tf in doc_term_counts:
            length_norm = (
                100 - b_percent + b_percent * tf.total() * n_docs // total_terms
            )
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1_tenths * length_norm))
                for t in query_terms
                if t in tf
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def assert_gapless(placements, capacity):
    """Assert that ``(sequence_id, offset, length)`` rows are contiguous and within capacity; return the sequence count."""
    sequences = [
        list(pieces)
        for _, pieces in groupby(sorted(placements), key=lambda placement: placement[0])
    ]
    for pieces in sequences:
        ends = [offset + length for _, offset, length in pieces]
        assert [offset for _, offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)
