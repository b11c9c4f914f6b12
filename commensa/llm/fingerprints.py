"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), from built-in functions alone.

Plain MinHash sees a text as a set. Here the repeats of a k-mer are numbered, and each hash function keeps a few minimal
k-mers in the order of the text. So repeating or moving passages lowers the likeness, as it raises the edit distance.

The hash functions are rotations of one random ring, on which the minimal k-mers are those that follow the rotation's
starting point. One sort then serves them all, a text of n words costs n log n, and nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from commensa.llm.documents import WORD_CHARACTER, let, text_or_empty
from commensa.schemas import require_columns

# A token is a word. A run too long for one, as in scripts without spaces, gives a few characters at each of its
# positions instead, so that an insertion changes only the tokens around it.
_WORD_PATTERN = f"(?<!{WORD_CHARACTER}){WORD_CHARACTER}{{1,24}}+(?!{WORD_CHARACTER})"
_TOKEN_PATTERN = (
    f"(?=({_WORD_PATTERN}|{WORD_CHARACTER}{{1,8}}))(?:{_WORD_PATTERN}|{WORD_CHARACTER})"
)
# A k-mer is one number with its hash in the upper half and its position in the lower, which sorts faster than a struct.
_HALF_BITS = 32
_LOWER_HALF_MASK = (1 << _HALF_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of ``n_hashes`` values, each the hash of ``tuple_length`` minimal k-mers of ``k`` words."""

    k: int = 2
    tuple_length: int = 2
    n_hashes: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_length, self.n_hashes) < 1:
            raise ValueError("k, tuple_length and n_hashes must be positive")

    def signature(self, text: Column | str) -> Column:
        """An array of integers that depends on the words of ``text`` alone.

        A text of fewer than ``k`` words is one k-mer. Null, empty and blank texts share one signature.
        """
        tokens = regexp_extract_all(text_or_empty(text), lit(_TOKEN_PATTERN), 1)
        return let(
            let(let(tokens, self._sorted_kmers), _rehash_by_occurrence),
            self._hash_tuples,
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        def kmer(position: Column) -> Column:
            return _pack_hash_and_position(
                xxhash64(*(get(tokens, position + step) for step in range(self.k))),
                position,
            )

        return sort_array(
            transform(sequence(lit(0), greatest(size(tokens) - self.k, lit(0))), kmer)
        )

    def _hash_tuples(self, ring: Column) -> Column:
        def hash_tuple(first: Column) -> Column:
            minimal = [
                ring[(first + step) % size(ring)] for step in range(self.tuple_length)
            ]
            in_text_order = sort_array(array(*map(_swap_halves, minimal)))
            return F.hash(
                transform(in_text_order, lambda kmer: kmer.bitwiseAND(_LOWER_HALF_MASK))
            )

        starts = array(
            *(
                lit(-(2**63) + n * 2**64 // self.n_hashes).cast("long")
                for n in range(self.n_hashes)
            )
        )
        strides = F.filter(
            lit([2**power for power in range(29, -1, -1)]),
            lambda stride: stride <= size(ring),
        )
        firsts = let(
            strides,
            lambda steps: transform(
                starts, lambda start: _count_below(ring, start, steps)
            ),
        )
        return transform(firsts, hash_tuple)


def add_fingerprints(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add to each row the ``signature`` of its text, and the same as the string ``fingerprint``."""
    signed = require_columns(docs, ["text"], "the documents").withColumn(
        "signature", method.signature("text")
    )
    return signed.withColumn("fingerprint", format_fingerprint("signature"))


def format_fingerprint(signature: Column | str) -> Column:
    """A signature as text, with eight hexadecimal digits for each value."""
    digits = transform(
        signature,
        lambda value: lpad(
            F.hex(value.cast("long").bitwiseAND(_LOWER_HALF_MASK)), 8, "0"
        ),
    )
    return lower(array_join(digits, ""))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of equal values in two signatures: 1 for equal texts and about 0 for unrelated ones."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Hash each of the sorted k-mers anew with the number of its occurrence, and sort them again."""

    def opens_run(place: Column) -> Column:
        return ~_extract_hash(get(kmers, place)).eqNullSafe(
            _extract_hash(get(kmers, place - 1))
        )

    def count_through(edges: Column) -> Column:
        ends = F.slice(edges, 2, size(edges) - 1)
        return flatten(
            transform(ends, lambda end, run: sequence(lit(1), end - edges[run]))
        )

    occurrences = let(F.filter(sequence(lit(0), size(kmers)), opens_run), count_through)
    numbered = zip_with(
        kmers,
        occurrences,
        lambda kmer, n: _pack_hash_and_position(
            xxhash64(_extract_hash(kmer), n), kmer.bitwiseAND(_LOWER_HALF_MASK)
        ),
    )
    return sort_array(numbered)


def _count_below(ordered: Column, limit: Column, strides: Column) -> Column:
    """Binary search in a sorted array, by ``strides`` that are descending powers of two."""

    def advance(count: Column, stride: Column) -> Column:
        return when(get(ordered, count + stride - 1) < limit, count + stride).otherwise(
            count
        )

    return aggregate(strides, lit(0), advance)


def _extract_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_LOWER_HALF_MASK)


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    return _extract_hash(hashed).bitwiseOR(position)


def _swap_halves(kmer: Column) -> Column:
    return shiftleft(kmer, _HALF_BITS).bitwiseOR(shiftrightunsigned(kmer, _HALF_BITS))
