"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The features are words and word prefixes. A passage's logit is the sum of its feature weights, and a text's score is
the maximum over its passages, so surrounding harmless text cannot dilute abusive content.

Abuse often mentions an identity group, so a naive classifier learns to flag the identity term itself. To counter this,
labelled sentences that mention a group are paired with copies that mention another, and the logit gap is penalised.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    try_element_at,
    xxhash64,
)

from commensa.llm import batches
from commensa.llm.documents import let, valid_utf8_text
from commensa.schemas import require_columns
from commensa.scratch import materialize

# Neutral identity terms. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "heterosexual",
        "homosexual",
        "transgender",
        "nonbinary",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "americans",
        "arabs",
        "indians",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_PREFIX_BYTES = (4, 5, 6, 7)
# A passage is two consecutive blocks, so neighbouring passages overlap by half.
_BLOCK_WORDS = 128
# Feature selection thresholds: the minimum ratio of toxic to non-toxic document frequency, and a z-score high
# enough to rule out chance even across a million features.
_MIN_FEATURE_LIFT = 2.0
_MIN_Z_SCORE = 5.0
_N_STEPS = 600
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and regularisation weights.

    Up to ``max_documents`` documents are sampled by a hash of their id. Each contributes every passage that contains
    a feature, and the whole sample yields at most ``max_pairs`` counterfactual pairs.
    """

    max_documents: int = 40_000
    max_pairs: int = 20_000
    counterfactual_weight: float = 1.0
    sparsity_weight: float = 0.25
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``features``, their non-negative ``weights``, and ``bias``, the logit of a text with no features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the toxicity probability, and ``predicted``, 1 if ``score >= threshold`` and 0 otherwise.

        Only ``text`` is read. Null or empty texts get the lowest possible score.
        """
        score = batches.evaluate_once(batches.make_text_udf(self._score, "double"))(
            valid_utf8_text()
        )
        scored = require_columns(docs, ["text"], "the documents").withColumn(
            "score", score
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def find_features(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature index and block of each known feature in ``texts``, and the block offsets of the texts.

        Each text ends with an empty block so that passages never span two texts.
        """
        hashes, word_ids, words = _extract_features(texts)
        feature_ids = pd.Index(self.features).get_indexer(hashes)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        offsets = batches.counts_to_offsets(words.counts // _BLOCK_WORDS + 2)
        text_ids = words.owners[word_ids]
        return (
            feature_ids,
            offsets[text_ids] + (word_ids - words.bounds[text_ids]) // _BLOCK_WORDS,
            offsets,
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        feature_ids, blocks, offsets = self.find_features(texts)
        sums = np.bincount(blocks, self.weights[feature_ids], offsets[-1])
        return pa.array(
            _sigmoid(
                self.bias
                + batches.reduce_groups(np.maximum, sums + np.roll(sums, 1), offsets)
            )
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of the ``docs`` that ``labels`` mark as ``toxic`` (1) or not (0).

    Rows with a null id or label are ignored. Texts are deduplicated and count as toxic if any of their labels is. If
    no feature separates the classes (e.g. a single class or no rows), every text scores roughly the toxic base rate.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    labels = (
        require_columns(labels, ["doc_id", "toxic"], "the labels")
        .select("doc_id", "toxic")
        .dropna()
    )
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_documents)
    )
    sample = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = materialize(
        sample.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled"
    )

    n_texts, n_toxic = sample.agg(count("*"), count_if("toxic")).first()
    features = (
        _select_toxic_features(sample, n_texts, n_toxic)
        if 0 < n_toxic < n_texts
        else np.zeros(0, np.int64)
    )
    model = ToxicityModel(
        features,
        np.zeros(len(features)),
        math.log((n_toxic + 0.1) / (n_texts - n_toxic + 0.9)),
    )
    if not len(features):
        return model
    passages_udf = _make_passage_features_udf(model)
    examples = sample.select(
        xxhash64("text").alias("order"), "toxic", passages_udf("text").alias("passages")
    )
    deltas = _compute_feature_deltas(
        build_counterfactual_pairs(sample, config.identity_terms),
        model,
        config.max_pairs,
    )
    return _fit(model, examples.toArrow().sort_by("order"), *deltas, config)


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct ``sentence`` containing an identity term with a ``swapped`` copy, both as lower-case words."""
    substitutes = {
        term: " ".join(sorted({*terms} - {term}))
        for terms in identity_terms
        if len(terms) > 1
        for term in terms
    }
    terms = lit(list(substitutes)).cast("array<string>")
    substitute_map = map_from_arrays(
        terms, lit(list(substitutes.values())).cast("array<string>")
    )

    def swap_term(word: Column, seed: Column) -> Column:
        choices = split(try_element_at(substitute_map, word), " ")
        return coalesce(get(choices, pmod(seed, size(choices))), word)

    swapped = let(
        F.hash("words"),
        lambda seed: transform("words", lambda word: swap_term(word, seed)),
    )
    return (
        docs.select(
            explode(split(lower(valid_utf8_text()), r"[.!?\n]+")).alias("sentence")
        )
        .select(regexp_extract_all("sentence", lit(r"\p{L}+"), 0).alias("words"))
        .where(arrays_overlap("words", terms))
        .distinct()
        .select(
            array_join("words", " ").alias("sentence"),
            array_join(swapped, " ").alias("swapped"),
        )
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, batches.Spans]:
    """Return the hashes of lower-case words (letter runs) and prefixes, each hash's word index, and the word spans."""
    data, offsets = batches.byte_view(pc.utf8_lower(texts))
    byte_to_char = np.cumsum(batches.starts_character(data), dtype=np.int32) - 1
    words = batches.find_runs(
        batches.is_unicode_letter(batches.code_points(data))[byte_to_char], offsets
    )
    lengths = words.ends - words.starts
    prefixes = batches.make_block_reader(data)(words.starts, lengths)
    hashes = [batches.hash_spans(data, words.starts, words.ends)]
    word_ids = [np.arange(len(lengths))]
    for n_bytes in _PREFIX_BYTES:
        word_ids.append(np.flatnonzero(lengths >= n_bytes))
        hashes.append(
            batches.mix64(prefixes[word_ids[-1]] & np.uint64((1 << 8 * n_bytes) - 1))
        )
    return np.concatenate(hashes).view(np.int64), np.concatenate(word_ids), words


def _select_toxic_features(sample: DataFrame, n_texts: int, n_toxic: int) -> np.ndarray:
    """Return the features that are significantly more frequent in toxic texts than in non-toxic ones."""

    def count_doc_frequencies(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for rows in batches.chunks(batch["text"], 2 * batches.CHUNK_BYTES):
                hashes, word_ids, words = _extract_features(batch["text"][rows])
                text_ids = words.owners[word_ids]
                dedup_mask = ~batches.flag_duplicates(hashes + text_ids)[1]
                features, feature_ids, counts = np.unique(
                    hashes[dedup_mask], return_inverse=True, return_counts=True
                )
                toxic_counts = np.bincount(
                    feature_ids[np.asarray(batch["toxic"][rows])[text_ids[dedup_mask]]],
                    minlength=len(features),
                )
                yield pa.record_batch(
                    [features, counts, toxic_counts],
                    names=["feature", "texts", "toxic"],
                )

    counts = sample.mapInArrow(
        count_doc_frequencies, "feature long, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    n_clean = n_texts - n_toxic
    pooled_rate = col("texts") / n_texts
    toxic_rate = col("toxic") / n_toxic
    clean_rate = (col("texts") - col("toxic")) / n_clean
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_toxic + 1 / n_clean))
    is_significant = (
        (col("toxic") > 1)
        & (toxic_rate >= _MIN_FEATURE_LIFT * clean_rate)
        & (toxic_rate - clean_rate >= _MIN_Z_SCORE * std_error)
    )
    return np.sort(
        counts.where(is_significant).select("feature").toArrow()["feature"].to_numpy()
    )


def _make_passage_features_udf(
    model: ToxicityModel,
) -> Callable[[Column | str], Column]:
    """Build a UDF that lists feature indices per passage, omitting featureless passages except a text's first."""

    def list_passages(texts: pa.Array) -> pa.ListArray:
        feature_ids, blocks, offsets = model.find_features(texts)
        feature_ids = np.tile(feature_ids, 2)
        passages = np.concatenate([blocks, blocks + 1])
        output_passages = np.union1d(passages, offsets[:-1])
        order = np.argsort(passages, kind="stable")
        features = batches.list_array(
            np.searchsorted(passages[order], np.append(output_passages, offsets[-1])),
            feature_ids[order],
        )
        return batches.list_array(np.searchsorted(output_passages, offsets), features)

    return batches.make_text_udf(list_passages, "array<array<long>>")


def _compute_feature_deltas(
    pairs: DataFrame, model: ToxicityModel, max_pairs: int
) -> tuple[pa.Table, int]:
    """Return ``(pair, feature, change)`` for features whose count differs within a pair, and the number of pairs."""

    def list_features(texts: pa.Array) -> pa.ListArray:
        feature_ids, blocks, offsets = model.find_features(texts)
        order = np.argsort(blocks)
        return batches.list_array(
            np.searchsorted(blocks[order], offsets), feature_ids[order]
        )

    pairs = materialize(
        pairs.withColumn("pair", xxhash64("sentence")).orderBy("pair").limit(max_pairs),
        "pairs",
    )
    unpivoted = pairs.selectExpr(
        "pair", "stack(2, 1, sentence, -1, swapped) AS (sign, text)"
    )
    features = explode(
        batches.make_text_udf(list_features, "array<long>")("text")
    ).alias("feature")
    deltas = (
        unpivoted.select("pair", "sign", features)
        .groupBy("pair", "feature")
        .agg(F.sum("sign").alias("change"))
    )
    sort_keys = [("pair", "ascending"), ("feature", "ascending")]
    return deltas.where(col("change") != 0).toArrow().sort_by(sort_keys), pairs.count()


def _fit(
    initial_model: ToxicityModel,
    examples: pa.Table,
    deltas: pa.Table,
    n_pairs: int,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise log loss plus the mean squared counterfactual logit gap and an L1 penalty, using projected Adam."""
    labels = examples["toxic"].to_numpy()
    texts = examples["passages"].combine_chunks()
    offsets = batches.counts_to_offsets(texts.value_lengths().to_numpy())
    passages = texts.flatten()
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    feature_ids = passages.flatten().to_numpy()
    passage_ids = pc.list_parent_indices(passages).to_numpy()
    delta_features = deltas["feature"].to_numpy()
    delta_counts = deltas["change"].to_numpy()
    _, pair_ids = np.unique(deltas["pair"].to_numpy(), return_inverse=True)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        scores = np.bincount(passage_ids, weights[feature_ids], len(passages))
        max_scores = batches.reduce_groups(np.maximum, scores, offsets)
        errors = _sigmoid(bias + max_scores) - labels
        is_max = scores == max_scores[text_ids]
        passage_grad = (
            is_max * (errors / batches.reduce_groups(np.add, is_max, offsets))[text_ids]
        )
        loss_grad = (
            np.bincount(feature_ids, passage_grad[passage_ids], len(weights))
            + config.sparsity_weight
        ) / len(labels)
        logit_gaps = np.bincount(pair_ids, delta_counts * weights[delta_features])
        gap_grad = np.bincount(
            delta_features, 2 * delta_counts * logit_gaps[pair_ids], len(weights)
        ) / max(n_pairs, 1)
        return np.append(
            loss_grad + config.counterfactual_weight * gap_grad, errors.mean()
        )

    params = np.append(initial_model.weights, initial_model.bias)
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    for step in range(_N_STEPS):
        grad = compute_gradient(params[:-1], params[-1])
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _N_STEPS)
            * avg_grad
            / (np.sqrt(avg_sq_grad) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    nonzero = np.flatnonzero(params[:-1])
    return ToxicityModel(
        initial_model.features[nonzero], params[nonzero], float(params[-1])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
