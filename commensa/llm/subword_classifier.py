"""A quality classifier based on supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and within-word character n-grams are hashed into a single embedding table. A text is represented by
the mean of its feature embeddings, and a softmax layer gives the probability of each label. Words are split on ASCII
whitespace. Case and punctuation are preserved because they are quality signals.

Averaged embeddings cannot learn to penalize repetition, since each text repeats different words. Two extra features
capture it: one shared by all bigrams of identical words, and one by all trigrams that occur earlier in the same text.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    xxhash64,
)

from commensa.llm import batches
from commensa.llm.averaging import train_and_average
from commensa.llm.documents import valid_utf8_text
from commensa.llm.model_files import load_arrays, save_arrays
from commensa.scaling.tasks import hash_bucket
from commensa.schemas import require_columns
from commensa.scratch import materialize, scratch_scope

_N_LABELS = 2
_DOUBLED_WORD, _REPEATED_TRIPLE = batches.mix64(np.arange(2, dtype=np.uint64))


@dataclass(frozen=True)
class SubwordFeatures:
    """Feature hasher for word n-grams and character n-grams (``shortest`` to ``longest``) of space-padded words."""

    bucket_bits: int = 18
    shortest: int = 3
    longest: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.bucket_bits <= 30 or self.shortest < 3:
            raise ValueError(
                "bucket_bits must lie between 1 and 30, and n-grams have at least 3 characters"
            )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature type, yield the hash bucket of every occurrence and the per-text offsets into that array."""
        data, offsets = batches.byte_view(texts)
        yield from self._word_ngrams(data, offsets)
        yield from self._character_ngrams(data, offsets)

    def _word_ngrams(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = batches.find_words(data, offsets)
        hashes = batches.hash_spans(data, words.starts, words.ends)
        text_idx = words.owners
        yield self._bucket(hashes), words.bounds
        bigrams = hashes[:-1] * batches.GOLDEN_GAMMA + hashes[1:]
        bigram_idx = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        yield self._bucket(bigrams[bigram_idx]), np.searchsorted(
            bigram_idx, words.bounds
        )

        trigram_idx = np.flatnonzero(text_idx[:-2] == text_idx[2:])
        trigrams = (
            batches.mix64(
                bigrams[trigram_idx] + text_idx[trigram_idx].astype(np.uint64)
            )
            + hashes[trigram_idx + 2]
        )
        doubled_idx = bigram_idx[hashes[bigram_idx] == hashes[bigram_idx + 1]]
        repeated_idx = trigram_idx[batches.flag_duplicates(trigrams)[1]]
        for feature_hash, starts in (
            (_DOUBLED_WORD, doubled_idx),
            (_REPEATED_TRIPLE, repeated_idx),
        ):
            yield self._bucket(np.full(len(starts), feature_hash)), np.searchsorted(
                starts, words.bounds
            )

    def _character_ngrams(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Pad each text with spaces so that n-grams never cross text boundaries.
        padded = np.insert(
            np.where(batches.is_white_space(data), np.uint8(ord(" ")), data),
            offsets,
            ord(" "),
        )
        code_points = batches.code_points(padded)
        text_starts = offsets + np.arange(len(offsets))
        text_starts -= np.searchsorted(
            np.flatnonzero(~batches.starts_character(padded)), text_starts
        )
        hashes = (
            code_points[:-1] * batches.GOLDEN_GAMMA + code_points[1:]
        ) * batches.GOLDEN_GAMMA
        in_word = np.ones(len(code_points) - 1, bool)
        for length in range(3, self.longest + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * batches.GOLDEN_GAMMA
            in_word = in_word[:-1] & (code_points[length - 2 : -1] != ord(" "))
            if length >= self.shortest:
                starts = np.flatnonzero(in_word)
                yield self._bucket(hashes[starts]), np.searchsorted(starts, text_starts)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bucket_bits)).view(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the model size, the labelled sample limit and the SGD schedule.

    The sample contains at most ``max_documents`` full texts, selected by id hash. Training runs for ``min_epochs``
    epochs, or up to ``max_epochs`` if the sample is too small to reach ``n_steps``. Larger samples are sharded across
    model replicas, each of which runs about ``n_steps`` steps. Replicas are averaged ``n_merges`` times during training.
    """

    subwords: SubwordFeatures = SubwordFeatures()
    n_dimensions: int = 8
    max_documents: int = 32_768
    min_epochs: int = 2
    max_epochs: int = 20
    n_steps: int = 12_000
    n_merges: int = 3
    step_size: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one ``embeddings`` row per hash bucket and one ``output`` row and ``bias`` per label."""

    subwords: SubwordFeatures
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the model from ``path``."""
        arrays = load_arrays(spark, path, "quality model")
        return cls(SubwordFeatures(*arrays.pop("subwords").tolist()), **arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new ``path`` so that later batches of a corpus can be scored consistently."""
        weights = {
            "embeddings": self.embeddings,
            "output": self.output,
            "bias": self.bias,
        }
        save_arrays(
            spark, path, "quality model", subwords=astuple(self.subwords), **weights
        )

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of high quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Only ``text`` is read. Null texts and texts without words get the positive class prior of the training sample.
        """
        scorer = _Scorer(
            self.subwords,
            self.embeddings @ (self.output[1] - self.output[0]),
            np.diff(self.bias)[0],
        )
        score = batches.evaluate_once(
            batches.make_text_udf(scorer.chances, "double", batches.CHUNK_BYTES // 8)
        )(valid_utf8_text())
        scored_docs = require_columns(docs, ["text"], "the documents").withColumn(
            "score", score
        )
        return scored_docs.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


@dataclass(frozen=True)
class _Scorer:
    """The inference model sent to executors. The output layer is linear, so it is pre-applied to the embeddings."""

    subwords: SubwordFeatures
    log_odds: np.ndarray
    bias: float

    @cached_property
    def _exact_odds(self) -> np.ndarray:
        return self.log_odds.astype(np.float64)

    def chances(self, texts: pa.Array) -> pa.Array:
        sums, counts = np.zeros((2, len(texts)))
        for buckets, offsets in self.subwords.buckets(texts):
            sums += batches.reduce_groups(
                np.add, self._exact_odds.take(buckets), offsets
            )
            counts += np.diff(offsets)
        return pa.array(
            np.exp(-np.logaddexp(0, -self.bias - sums / np.maximum(counts, 1)))
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the classifier on a bounded sample of ``docs``, using ``quality`` (1 high, 0 low) in ``labels`` as the target.

    Rows with a null id or label are ignored, and examples are deduplicated on text and label. With fewer than two
    classes, every text scores approximately the positive class prior. The model is independent of input partitioning.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_columns(labels, ["doc_id", "quality"], "the labels")
    state = np.zeros(
        (2**config.subwords.bucket_bits + _N_LABELS, config.n_dimensions), np.float32
    )
    state[-_N_LABELS:] = np.random.default_rng(0).normal(
        0, config.n_dimensions**-0.5, state[-_N_LABELS:].shape
    )

    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _sample_labelled_docs(docs, labels, config.max_documents), "labelled"
        )
        n_texts, n_positive = sample.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        bias = np.log([n_texts - n_positive + 0.5, n_positive + 0.5])
        n_epochs = max(
            config.min_epochs, min(config.max_epochs, config.n_steps // max(n_texts, 1))
        )
        n_shards = math.ceil(n_texts * n_epochs / config.n_steps)
        train_rows = sample.withColumn(
            "order", explode(sequence(lit(1), lit(n_epochs)))
        )
        train_rows = train_rows.withColumn("order", xxhash64("order", "text", "label"))
        train_rows = train_rows.withColumn(
            "shard", hash_bucket(n_shards, lit("shard"), "order").cast("int")
        )
        for round_idx in range(config.n_merges if 0 < n_positive < n_texts else 0):
            step_sizes = [
                config.step_size * (1 - n_completed / config.n_merges)
                for n_completed in (round_idx, round_idx + 1)
            ]
            examples = train_rows.filter(
                hash_bucket(config.n_merges, "order") == round_idx
            )
            state = train_and_average(
                examples,
                n_shards,
                state,
                partial(_descend, config.subwords, bias, *step_sizes),
            )
    return QualityModel(config.subwords, state[:-_N_LABELS], state[-_N_LABELS:], bias)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    labels = (
        labels.select(
            "doc_id", col("quality").cast("boolean").cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(max_documents)
    )
    return (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .select("text", "label")
        .distinct()
    )


def _iter_feature_bags(
    subwords: SubwordFeatures, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in batches.chunks(texts, batches.CHUNK_BYTES // 8):
        buckets_by_type = [
            np.split(buckets.astype(np.int32), offsets[1:-1])
            for buckets, offsets in subwords.buckets(texts[chunk])
        ]
        for features in map(np.concatenate, zip(*buckets_by_type)):
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def _descend(
    subwords: SubwordFeatures,
    bias: np.ndarray,
    first_size: float,
    last_size: float,
    state: np.ndarray,
    examples: pa.Table,
) -> None:
    """Update ``state`` in place with one SGD step on the log loss per text, using a linearly decaying step size."""
    embeddings = state[:-_N_LABELS]
    output = state[-_N_LABELS:]
    step_sizes = np.linspace(first_size, last_size, examples.num_rows, endpoint=False)
    feature_bags = _iter_feature_bags(subwords, examples["text"].combine_chunks())
    for (buckets, frequencies), label, step_size in zip(
        feature_bags, examples["label"].to_pylist(), step_sizes
    ):
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = output @ hidden + bias
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[label] -= 1
        errors = (step_size * errors).astype(np.float32)
        # Normalize the update so that the change in the mean embedding is independent of the number of features.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), errors @ output
        )
        output -= np.outer(errors, hidden)
