"""Scoring documents by masked pseudo-likelihood (Salazar et al., 2020).

Every token is masked in turn and predicted from both sides, and a document's score is the sum of the log-probabilities.
A window network gives each of them, normalised over all tokens of the corpus, whose exact counts are its output biases.

Tokens are runs of characters other than white space. To the network a token is the sum of two vectors. One stands for
the token itself. The other stands for its *shape*, the kind of its first character and its last byte, which tell of
case and punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    percentile_approx,
    sequence,
    try_divide,
    xxhash64,
)

from commensa.llm import batches
from commensa.llm.averaging import train_and_average
from commensa.llm.documents import text_or_empty
from commensa.llm.window_network import PADDING, NetworkWeights, WindowNetwork
from commensa.scaling.joins import lookup_join
from commensa.scaling.tasks import hash_bucket
from commensa.schemas import require_columns
from commensa.scratch import materialize

MAX_COMMON_TOKENS = 500_000
MAX_DEDICATED_EMBEDDINGS = 32_768
SHARD_BYTES = 16 << 20

# Warm up on a single shard before scaling out, so that hidden units are aligned across all later model replicas.
_WARMUP_SHARD_BOUNDS = (0, 1, 8, 512)
_MAX_PASSES = 8
# The low bits of a token's hash encode its shape, and the next bits are a hash of its three-byte suffix.
_N_SHAPES = 8 * 256
_N_SUFFIXES = 8192
# Additive smoothing, so that out-of-vocabulary tokens have a non-zero probability.
_SMOOTHING = 0.5
_SCORES_SCHEMA = "struct<n_tokens: long, log_likelihood: double, rare: array<long>>"


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary sent to every task: common ``tokens`` by descending ``counts``, and the smoothed corpus ``total``."""

    tokens: np.ndarray
    counts: np.ndarray
    total: float
    n_own: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not in the lexicon."""
        return self._index.get_indexer(tokens)

    def symbols_of(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each token's shape and token embedding ids. Tokens outside the top ``n_own`` use their suffix's id."""
        high_bits, shape_ids = np.divmod(tokens, _N_SHAPES)
        token_ids = np.where(
            (ranks >= 0) & (ranks < self.n_own),
            _N_SUFFIXES + ranks,
            high_bits % _N_SUFFIXES,
        )
        return 1 + np.stack([shape_ids, _N_SHAPES + token_ids], axis=1)

    def shortened(self) -> "Lexicon":
        """Return the lexicon truncated to the top ``n_own`` tokens, which is all that ``symbols_of`` needs."""
        return Lexicon(
            self.tokens[: self.n_own], self.counts[: self.n_own], self.total, self.n_own
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model: the network, its weights, and the corpus statistics needed for scoring."""

    network: WindowNetwork
    layers: NetworkWeights
    mean_key: np.ndarray
    lexicon: Lexicon
    counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, log_likelihood, pseudo_perplexity)`` for every row; other columns are ignored.

        Fluent text has a low perplexity. A text without tokens has log-likelihood 0 and a null perplexity.
        """
        require_columns(docs, ["doc_id", "text"], "the documents")
        score_udf = batches.make_text_udf(
            partial(_score, self.network, self.layers, self.mean_key, self.lexicon),
            _SCORES_SCHEMA,
        )
        scores = docs.select(
            "doc_id", score_udf(text_or_empty().cast("binary")).alias("scores")
        ).select("doc_id", "scores.*")
        scores = materialize(
            scores.withColumn("row", monotonically_increasing_id()), "scores"
        )

        # The UDF gives rare tokens the bias of an unseen token. Join their actual counts to correct the scores.
        corrections = (
            lookup_join(
                scores.select("row", explode("rare").alias("token")),
                self.counts,
                "token",
                "inner",
            )
            .groupBy("row")
            .agg(F.sum(log1p(col("n") / _SMOOTHING)).alias("gain"))
        )
        log_likelihood = col("log_likelihood") + coalesce("gain", lit(0.0))
        perplexity = exp(-try_divide(log_likelihood, "n_tokens"))
        scored = scores.join(corrections, "row", "left")
        return scored.select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("pseudo_perplexity"),
        )


def train_masked_model(
    docs: DataFrame,
    radius: int = 2,
    n_own: int = MAX_DEDICATED_EMBEDDINGS,
    shard_bytes: int = SHARD_BYTES,
    n_common: int = MAX_COMMON_TOKENS,
) -> MaskedModel:
    """Count the tokens in ``docs`` and train the network on all of them.

    Documents are hash-partitioned into shards of about ``shard_bytes``, so the model does not depend on the input
    partitioning. A corpus smaller than one shard is trained on for several epochs. Duplicate rows contribute to the
    token counts but are deduplicated for training.

    The ``n_own`` most frequent tokens get dedicated embeddings. Rarer tokens have too few examples per shard to learn
    one, so they share an embedding with other tokens that have the same suffix.

    Counts for the ``n_common`` most frequent tokens are sent to every task, and the rest are looked up with a join.
    ``n_common`` affects the cost of scoring but not the scores. Ties in count are broken by token hash.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    # Counts are already pre-aggregated in each task, so defer Spark's partial aggregation until after the shuffle.
    counts = (
        texts.select("text")
        .mapInArrow(_count_tokens, "token long, n long")
        .repartition("token")
    )
    counts = materialize(
        counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    lexicon = _build_lexicon(counts, max(n_common, n_own), n_own)

    network = WindowNetwork(1 + _N_SHAPES + _N_SUFFIXES + lexicon.n_own, radius)
    layers = network.layers(_train(texts, network, lexicon.shortened(), shard_bytes))
    return MaskedModel(
        network,
        layers,
        _compute_mean_key(counts, network, layers, lexicon.shortened()),
        lexicon,
        counts,
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, batches.Spans]:
    """Tokenize ``texts`` and return the tokens' 64-bit hashes and byte spans."""
    data, offsets = batches.byte_view(texts)
    words = batches.find_words(data, offsets)
    hashes = batches.hash_spans(data, words.starts, words.ends)
    suffix_starts = np.maximum(words.starts, words.ends - 3)
    suffixes = batches.mix64(
        batches.make_block_reader(data)(suffix_starts, words.ends - suffix_starts)
    ) & (_N_SUFFIXES - 1)
    # The top three bits of the first byte distinguish digits and punctuation, uppercase, lowercase and other scripts.
    shapes = (data[words.starts] >> 5).astype(np.uint16) << 8 | data[words.ends - 1]
    return ((hashes * _N_SUFFIXES + suffixes) * _N_SHAPES + shapes).view(
        np.int64
    ), words


def _count_tokens(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        for rows in batches.chunks(batch["text"], 16 * batches.CHUNK_BYTES):
            text_slice = batch["text"][rows]
            tokens = np.concatenate(
                [
                    hash_tokens(text_slice[chunk])[0]
                    for chunk in batches.chunks(text_slice)
                ]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), names=["token", "n"]
            )


def _build_lexicon(counts: DataFrame, n_common: int, n_own: int) -> Lexicon:
    vocab_size, n_occurrences = counts.agg(count("*"), F.sum("n")).first()
    # Pre-filter on a quantile of the counts, so that each task does not have to emit its own top ``n_common`` rows.
    top_fraction = min(1.0, 2 * n_common / max(1, vocab_size) + 1e-4)
    min_count = (
        counts.agg(percentile_approx("n", 1 - top_fraction, 20_000)).first()[0]
        if top_fraction < 1
        else 0
    )
    top_tokens = (
        counts.where(col("n") >= min_count)
        .orderBy(desc("n"), "token")
        .limit(n_common)
        .toArrow()
    )
    total = (n_occurrences or 0) + _SMOOTHING * (vocab_size + 1)
    return Lexicon(
        top_tokens["token"].to_numpy(),
        top_tokens["n"].to_numpy(),
        total,
        min(n_own, vocab_size),
    )


def _build_padded_stream(
    embedding_ids: np.ndarray, words: batches.Spans, radius: int
) -> np.ndarray:
    """Return the tokens' embedding ids with ``radius`` rows of padding around each text."""
    stream = np.full(
        (len(embedding_ids) + radius * len(words.bounds), embedding_ids.shape[1]),
        PADDING,
    )
    stream[np.arange(len(embedding_ids)) + radius * (words.owners + 1)] = embedding_ids
    return stream


def _train(
    texts: DataFrame, network: WindowNetwork, lexicon: Lexicon, shard_bytes: int
) -> np.ndarray:
    def train_replica(state: np.ndarray, shard: pa.Table) -> None:
        shard_texts = shard["text"].combine_chunks()
        for chunk in batches.chunks(shard_texts, 2 * batches.CHUNK_BYTES):
            tokens, words = hash_tokens(shard_texts[chunk])
            network.train(
                state,
                _build_padded_stream(
                    lexicon.symbols_of(tokens, lexicon.ranks(tokens)),
                    words,
                    network.radius,
                ),
            )

    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_shards = math.ceil(n_bytes / shard_bytes)
    n_epochs = min(max(shard_bytes // max(n_bytes, 1), 1), _MAX_PASSES)
    examples = texts.where(length("text") > 0).withColumn(
        "pass", explode(sequence(lit(1), lit(n_epochs)))
    )
    examples = examples.select(
        "text", xxhash64("pass", "doc_id", "text").alias("order")
    )
    state, shard_id = network.initial_state(), hash_bucket(n_shards, "order").cast(
        "int"
    )
    for start, stop in pairwise(
        [*(bound for bound in _WARMUP_SHARD_BOUNDS if bound < n_shards), n_shards]
    ):
        round_examples = examples.where(shard_id.between(start, stop - 1)).withColumn(
            "shard", shard_id - start
        )
        state = train_and_average(round_examples, stop - start, state, train_replica)
    return state


def _compute_mean_key(
    counts: DataFrame, network: WindowNetwork, layers: NetworkWeights, lexicon: Lexicon
) -> np.ndarray:
    """Return the frequency-weighted mean key vector of the corpus, including one unseen token with an all-ones key."""

    def sum_keys(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(network.n_key)
        for tokens, n in (
            (batch["token"].to_numpy(), batch["n"].to_numpy())
            for batch in record_batches
        ):
            sums += (n + _SMOOTHING) @ network.keys(
                layers, lexicon.symbols_of(tokens, lexicon.ranks(tokens))
            )
        yield pa.record_batch([np.arange(len(sums)), sums], names=["place", "total"])

    key_sums = (
        counts.mapInArrow(sum_keys, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    return (
        (key_sums.toArrow().sort_by("place")[1].to_numpy() + _SMOOTHING) / lexicon.total
    ).astype(np.float32)


def _score(
    network: WindowNetwork,
    layers: NetworkWeights,
    mean_key: np.ndarray,
    lexicon: Lexicon,
    texts: pa.Array,
) -> pa.StructArray:
    tokens, words = hash_tokens(texts)
    ranks = lexicon.ranks(tokens)
    counts = np.full(len(tokens), _SMOOTHING)
    rare_indices = np.flatnonzero(ranks < 0)
    counts[ranks >= 0] += lexicon.counts[ranks[ranks >= 0]]
    log_lifts = network.log_lifts(
        layers,
        _build_padded_stream(lexicon.symbols_of(tokens, ranks), words, network.radius),
        mean_key,
    )
    return batches.struct_array(
        n_tokens=words.counts,
        log_likelihood=batches.reduce_groups(
            np.add, np.log(counts / lexicon.total) + log_lifts, words.bounds
        ),
        rare=batches.list_array(
            np.searchsorted(rare_indices, words.bounds), tokens[rare_indices]
        ),
    )
