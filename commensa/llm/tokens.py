"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer
from tokenizers import Tokenizer

from commensa.llm import batches
from commensa.llm.documents import valid_utf8_text
from commensa.schemas import require_columns

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_WORD_CACHE_SIZE = 1 << 21
_ID_CACHE_SIZE = 1 << 23
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file, read only on the driver, and the end-of-document token id.

    Set ``word_by_word`` if the tokenizer emits no whitespace tokens, and no token spans whitespace or joins a letter to
    a following comma or full stop. Encoded words are then cached, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the lowercase BPE vocabulary with end-of-word markers in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=1, word_by_word=True)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each document into ``(doc_id, piece, start, length, ids)`` rows, one per piece, dropping other columns.

    Texts are encoded without special tokens and the end id is appended, so an empty text yields one token. Documents
    longer than ``max_length`` are split, and only the last piece may be shorter. ``piece`` is a zero-based index,
    ``start`` is the token offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text("utf-8")}
    )

    def tokenize_batch(texts: pa.Array) -> pa.ListArray:
        # Workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            worker_state["encoder"] = (
                _WordEncoder if vocabulary.word_by_word else _TextEncoder
            )(tokenizer)
        return _split_token_ids(
            *worker_state["encoder"].encode(texts), vocabulary.end_id, max_length
        )

    pieces = batches.make_text_udf(tokenize_batch, _PIECES_SCHEMA)(valid_utf8_text())
    return docs.select("doc_id", inline_outer(pieces))


def _split_token_ids(
    ids: np.ndarray, id_offsets: np.ndarray, end_id: int, max_length: int
) -> pa.ListArray:
    ids = np.insert(ids.astype(ID_TYPE, copy=False), id_offsets[1:], end_id)
    doc_lengths = np.diff(id_offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_idx, piece_idx = batches.expand_counts(n_pieces)
    starts = piece_idx * max_length
    lengths = np.minimum(doc_lengths[doc_idx] - starts, max_length)
    packed_ids = batches.binary_array(
        ID_TYPE.itemsize * batches.counts_to_offsets(lengths), ids
    )
    pieces = batches.struct_array(
        piece=piece_idx.astype(np.int32), start=starts, length=lengths, ids=packed_ids
    )
    return batches.list_array(batches.counts_to_offsets(n_pieces), pieces)


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        ids = [
            np.array(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts
        ]
        return np.concatenate(ids), batches.counts_to_offsets(
            np.array(list(map(len, ids)))
        )


class _WordEncoder:
    """Encodes word by word with a fixed-size, direct-mapped cache in which each slot holds its most recent word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Each slot stores a word's hash, its first eight bytes, and the start and stop offsets of its token ids.
        self._slots = np.zeros(
            _WORD_CACHE_SIZE,
            [("hash", "u8"), ("head", "u8"), ("start", "i4"), ("stop", "i4")],
        )
        self._ids, self._n_ids = np.empty(0, ID_TYPE), 0
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        if self._n_ids > _ID_CACHE_SIZE:
            self._slots[:], self._n_ids = 0, 0
        data, offsets = batches.byte_view(texts)
        punctuation_idx = 1 + np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        punctuation_idx = punctuation_idx[
            (data[punctuation_idx - 1] >= ord("a"))
            & (data[punctuation_idx - 1] <= ord("z"))
        ]
        starts, ends, _ = batches.find_words(
            data, np.concatenate([offsets, punctuation_idx])
        )

        hashes = batches.hash_spans(data, starts, ends)
        prefixes = batches.make_block_reader(data)(starts, ends - starts)
        slot_idx = (hashes & np.uint64(_WORD_CACHE_SIZE - 1)).astype(np.intp)
        entries = self._slots.take(slot_idx)
        cache_misses = np.flatnonzero(
            (entries["hash"] != hashes) | (entries["head"] != prefixes)
        )
        _, first_idx, inverse_idx = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_idx]
        content = data.tobytes()
        words = [
            content[start:end].decode()
            for start, end in zip(
                starts[unique_misses].tolist(), ends[unique_misses].tolist()
            )
        ]
        new_entries = np.rec.fromarrays(
            [hashes[unique_misses], prefixes[unique_misses], *self._learn(words)],
            self._slots.dtype,
        )
        self._slots[slot_idx[unique_misses]], entries[cache_misses] = (
            new_entries,
            new_entries[inverse_idx],
        )

        lengths = entries["stop"] - entries["start"]
        id_offsets = batches.counts_to_offsets(lengths)
        ids = self._ids[
            np.repeat(entries["start"] - id_offsets[:-1], lengths)
            + np.arange(id_offsets[-1])
        ]
        return ids, id_offsets[np.searchsorted(starts, offsets)]

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode the words and cache their token ids. Return each word's start and stop offsets in the id buffer."""
        spans = np.zeros((2, len(words)), np.int64)
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        for mask, encode in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._encode_any),
        ):
            for word_idx in map(
                list, batched(np.flatnonzero(mask).tolist(), _WORDS_PER_CALL)
            ):
                ids, id_offsets = encode([words[i] for i in word_idx])
                start, self._n_ids = self._n_ids, self._n_ids + len(ids)
                if self._n_ids > len(self._ids):
                    self._ids = np.concatenate(
                        [self._ids, np.empty(self._n_ids, ID_TYPE)]
                    )
                self._ids[start : self._n_ids] = ids
                spans[:, word_idx] = start + id_offsets[:-1], start + id_offsets[1:]
        return spans

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string for speed, falling back if end-of-word tokens do not delimit them."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        stops = 1 + np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.insert(stops, 0, 0))
            if len(stops) == len(words)
            else self._encode_any(words)
        )

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
