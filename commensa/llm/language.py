"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams, and all filters use the same hash functions. They are interleaved so
that each slot holds one bit per language: the AND of an n-gram's slots is a bitmask of the languages that contain it.
A text's hits are counted per language and corrected for each filter's expected false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    shiftright,
)

from commensa.llm import batches
from commensa.llm.documents import valid_utf8_text
from commensa.scaling.joins import with_group_aggregates
from commensa.scaling.tasks import collect_bounded
from commensa.schemas import require_columns
from commensa.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_N_PROBES = 3
_SLOTS_PER_NGRAM = 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``b`` of ``masks[p, slot]`` belongs to the filter for ``languages[8 * p + b]``."""

    languages: list[str]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's share of all corrected hits. Reads only ``text``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties, including texts that match no filter, resolve to the first language in code point order.
        """
        identify_udf = batches.make_text_udf(
            self._identify, "struct<lang: string, score: double>", 1 << 18
        )
        docs = require_columns(docs, ["text"], "the documents")
        predictions = docs.withColumn(
            "lang_pred", batches.evaluate_once(identify_udf)(valid_utf8_text())
        )
        return predictions.withColumns(
            {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
        )

    def corrected_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased estimates of n-gram matches per text and language, and the total n-gram count per text."""
        hashes, text_indices = _hash_ngrams(texts, self.orders)
        probes = _probe_slots(hashes, hashes >> 32, self.masks.shape[1], np.bitwise_and)
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        for plane, slots in enumerate(self.masks):
            language_masks = np.bitwise_and.reduce([slots[probe] for probe in probes])
            mask_counts = np.bincount(
                256 * text_indices + language_masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, 8 * plane : 8 * plane + 8] = mask_counts @ _BITS_OF_BYTE
        totals = np.bincount(text_indices, minlength=len(texts))
        fp_rates = self.false_positive_rates
        return (hits[:, : len(fp_rates)] - np.outer(totals, fp_rates)) / np.maximum(
            1 - fp_rates, 1e-9
        ), totals

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return batches.struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        hits, totals = self.corrected_hits(texts)
        hits = np.maximum(hits, 0)
        lang_indices = np.where(totals > 0, hits.argmax(axis=1), len(self.languages))
        scores = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        return batches.struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=scores,
        )


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_ratio: float = 0.25,
    max_bits: int = 1 << 28,
) -> LanguageFilters:
    """Train the filters on the full ``text`` of all rows with a non-null ``lang``. Rows are not deduplicated.

    Quotations and boilerplate eventually introduce every n-gram into every language, so a filter includes an n-gram
    only if its relative frequency in that language is at least ``min_ratio`` times the maximum across languages.

    The filters are sized for the language with the most distinct n-grams, capped at ``max_bits`` in total. At the cap
    they still hold every n-gram, but with a higher false positive rate. Languages whose texts have no letters are skipped.
    """
    labelled = require_columns(docs, ["text", "lang"], "the documents").filter(
        col("lang").isNotNull()
    )
    counts = labelled.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    ).mapInArrow(
        partial(_count_ngrams, orders=orders), "lang string, ngram long, n long"
    )
    counts = materialize(
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), count("*").alias("n_ngrams")
    )
    totals = collect_bounded(totals, MAX_LANGUAGES, "languages").sort_by("lang")
    languages = totals["lang"].to_pylist()
    if not languages:
        return LanguageFilters(
            [], tuple(orders), np.zeros((0, 64), np.uint8), np.zeros(0)
        )

    n_planes = -(-len(languages) // 8)
    target_slots = min(
        2 * _SLOTS_PER_NGRAM * pc.max(totals["n_ngrams"]).as_py(),
        max_bits // (8 * n_planes),
    )
    n_slots = 1 << (max(64, target_slots).bit_length() - 1)
    languages_df = docs.sparkSession.createDataFrame(
        totals.append_column("number", pa.array(range(len(languages))))
    )
    frequencies = counts.join(broadcast(languages_df), "lang").withColumn(
        "share", col("n") / col("total")
    )
    ngrams_df = with_group_aggregates(frequencies, "ngram", top=F.max("share")).filter(
        col("share") >= min_ratio * col("top")
    )
    filters = _build_bloom_filters(ngrams_df, len(languages), n_slots)

    masks = np.zeros((n_planes, n_slots), np.uint8)
    for lang_index, words in enumerate(filters):
        masks[lang_index // 8] |= np.unpackbits(
            words.view(np.uint8), bitorder="little"
        ) << (lang_index % 8)
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / n_slots
    return LanguageFilters(languages, tuple(orders), masks, fill_ratios**_N_PROBES)


def _build_bloom_filters(
    ngrams_df: DataFrame, n_languages: int, n_slots: int
) -> np.ndarray:
    """Build each language's Bloom filter in Spark from ``(number, ngram)`` rows and collect it as 64-bit words."""
    probes = _probe_slots(
        col("ngram"),
        shiftright("ngram", 32),
        n_slots,
        lambda value, mask: value.bitwiseAND(mask),
    )
    words = (
        ngrams_df.select("number", explode(array(*probes)).alias("slot"))
        .groupBy(
            (col("number") * (n_slots // 64) + shiftright("slot", 6)).alias("word")
        )
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    filters = np.zeros(n_languages * n_slots // 64, "<i8")
    filters[words["word"].to_numpy()] = words["bits"].to_numpy()
    return filters.reshape(n_languages, -1)


def _probe_slots(hashes, high_bits, n_slots: int, bitwise_and) -> list:
    """Compute the slots for each hash using double hashing. Supports both Spark columns and NumPy arrays."""
    first_slot = bitwise_and(hashes, n_slots - 1)
    stride = bitwise_and(high_bits, n_slots - 1)
    return [
        first_slot,
        *(
            bitwise_and(first_slot + probe * stride, n_slots - 1)
            for probe in range(1, _N_PROBES)
        ),
    ]


def _count_ngrams(
    labelled: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in labelled:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in batches.chunks(texts):
                ngrams, counts = np.unique(
                    _hash_ngrams(texts[chunk], orders)[0], return_counts=True
                )
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngrams)), ngrams, counts],
                    names=["lang", "ngram", "n"],
                )


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every character n-gram.

    Texts are first normalized to lowercase words, separated and surrounded by a single blank.
    """
    lowercased = pc.utf8_lower(texts)
    code_points = batches.code_points(batches.byte_view(lowercased)[0])
    ends = np.cumsum(pc.utf8_length(lowercased).to_numpy())
    letters = np.insert(code_points * batches.is_unicode_letter(code_points), ends, 0)
    keep_mask = (letters > 0) | (np.roll(letters, 1) > 0)
    sizes = batches.reduce_groups(
        np.add, keep_mask, batches.counts_to_offsets(np.diff(ends, prepend=0) + 1)
    )

    # Left-pad each text with blanks so that it yields one n-gram of each order per character.
    padding = max(orders) - 1
    text_indices = np.repeat(np.arange(len(texts)), sizes)
    end_positions = np.arange(len(text_indices)) + padding * (text_indices + 1)
    padded = np.zeros(len(text_indices) + padding * len(texts), np.uint64)
    padded[end_positions] = letters[keep_mask]
    hashes, rolling_hashes = [], np.zeros_like(padded)
    for order in range(1, max(orders) + 1):
        rolling_hashes = (
            np.roll(rolling_hashes, 1) + padded + np.uint64(1)
        ) * batches.GOLDEN_GAMMA
        if order in orders:
            hashes.append(batches.mix64(rolling_hashes[end_positions]))
    return np.concatenate(hashes).view(np.int64), np.tile(text_indices, len(hashes))
