"""Column expressions for DNA sequences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    md5,
    regexp_replace,
    reverse,
    translate,
    unhex,
    upper,
    when,
)

# IUPAC nucleotide codes and their complements; S, W and N are self-complementary.
_IUPAC_CODES = "ACGTRYKMBVDH"
_COMPLEMENTS = "TGCAYRMKVBHD"


def reverse_complement(sequence: Column | str) -> Column:
    """Return the reverse complement of an uppercase sequence."""
    return reverse(translate(sequence, _IUPAC_CODES, _COMPLEMENTS))


def orient_to_strand(sequence: Column, strand_column: str = "strand") -> Column:
    """Reverse-complement ``sequence`` where ``strand_column`` is ``-``; otherwise leave it unchanged."""
    return when(col(strand_column) == "-", reverse_complement(sequence)).otherwise(
        sequence
    )


def plain_bases(sequence: Column | str) -> Column:
    """Uppercase ``sequence`` and replace every non-ACGT character with N, preserving its length."""
    sequence = col(sequence) if isinstance(sequence, str) else sequence
    # Most sequences are already normalized, and checking for that is much faster than a no-op replacement.
    normalized = upper(regexp_replace(sequence, "[^ACGTacgt]", "N"))
    return when(sequence.rlike(r"\A[ACGTN]*+\z"), sequence).otherwise(normalized)


def sequence_key(sequence: Column | str) -> Column:
    """Hash ``sequence`` to a 16-byte key to avoid shuffling full sequences."""
    return unhex(md5(sequence))
