"""Read and validate downloaded genomes, one gzipped FASTA file each. Files may be empty, truncated or error pages."""

import gzip
import logging
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    replace,
    substring,
    when,
)
from pyspark.sql.types import StructType

from commensa.scaling.tasks import flat_map_records
from commensa.schemas import BINARY, BOOLEAN, INT, LONG, STRING, make_schema
from commensa.scratch import materialize
from commensa.sources.files import read_folder
from commensa.sources.reports import log_rows

log = logging.getLogger(__name__)

GENOME_SUFFIX = ".fna.gz"

# The first two bytes of every gzip file.
_GZIP_MAGIC = b"\x1f\x8b"
_WHITESPACE = b" \t\r\n\v\f"
_UNPACKED_SCHEMA = make_schema(
    genome_id=STRING,
    n_bytes=LONG,
    status=STRING,
    intact=BOOLEAN,
    record_no=INT,
    seq_id=STRING,
    repeated_id=BOOLEAN,
    header=STRING,
    sequence=STRING,
)
_CONTIGS_PER_BATCH = 64
_GENOMES_PER_BATCH = 16


def download_status(content_col: str = "content") -> Column:
    """Classify a download as ``empty``, ``not_gzip`` or ``ok`` based only on its first two bytes."""
    return (
        when(length(content_col) == 0, "empty")
        .when(substring(content_col, 1, 2) != lit(_GZIP_MAGIC), "not_gzip")
        .otherwise("ok")
    )


def unpack_genomes(files: DataFrame, with_contigs: bool = True) -> DataFrame:
    """Decompress each file once, emitting a row for ``audit_genomes`` and a row per FASTA record for ``extract_contigs``.

    Extra columns in ``files`` are passed through to every output row for that file.
    """

    def unpack(
        genome_id: str, status: str, content: bytes, *extra_values
    ) -> Iterator[tuple]:
        fasta = _gunzip(content)
        yield genome_id, len(
            content
        ), status, fasta is not None, None, None, None, None, None, *extra_values
        if fasta and with_contigs:
            seen_ids = set()
            for record_no, (header, bases) in enumerate(_parse_fasta_records(fasta), 1):
                seq_id = re.split("[ \t]", header, maxsplit=1)[0]
                sequence = bases.decode(errors="replace")
                yield genome_id, None, None, None, record_no, seq_id, seq_id in seen_ids, header, sequence, *extra_values
                seen_ids.add(seq_id)

    extra_schema = files.drop("path", "stem", "content").schema
    files = files.select(
        "stem", download_status().alias("status"), "content", *extra_schema.names
    )
    return flat_map_records(
        files,
        unpack,
        StructType([*_UNPACKED_SCHEMA, *extra_schema]),
        _CONTIGS_PER_BATCH,
    )


def audit_genomes(unpacked: DataFrame) -> DataFrame:
    """Return each file's size, download status and whether it decompresses completely."""
    return unpacked.filter(col("status").isNotNull()).select(
        "genome_id", "n_bytes", "status", "intact"
    )


def extract_contigs(unpacked: DataFrame) -> DataFrame:
    """Return one row per FASTA record in the intact files, numbered in file order, with uppercase bases."""
    records = unpacked.filter(col("record_no").isNotNull())
    return records.select("genome_id", "record_no", "seq_id", "header", "sequence")


def deduplicate_contigs(unpacked: DataFrame) -> DataFrame:
    """Deduplicate contigs by ``(genome_id, seq_id)``, keeping the first record in file order."""
    return extract_contigs(unpacked.filter(~col("repeated_id")))


def with_base_counts(contigs: DataFrame) -> DataFrame:
    """Add ``n_bases`` and ``n_gc``."""
    n_bases = length("sequence").cast("long")
    non_gc_bases = replace(replace("sequence", lit("G")), lit("C"))
    return contigs.withColumns(
        {"n_bases": n_bases, "n_gc": n_bases - length(non_gc_bases)}
    )


def concat_genome_contigs(files: DataFrame) -> DataFrame:
    """Return ``(genome_id, bases)`` for each intact file, joining contigs with an N so that no k-mer spans two."""

    def unpack(genome_id: str, content: bytes) -> Iterator[tuple]:
        if (fasta := _gunzip(content)) is not None:
            yield genome_id, b"N".join(
                bases for _, bases in _parse_fasta_records(fasta)
            )

    schema = make_schema(genome_id=STRING, bases=BINARY)
    return flat_map_records(
        files.select("stem", "content"), unpack, schema, _GENOMES_PER_BATCH
    )


def scan_genomes(
    spark: SparkSession, folder: str, suffix: str = GENOME_SUFFIX
) -> DataFrame:
    """Return the ``audit_genomes`` result for a download directory and log its ``summarize_genome_audit`` counts."""
    audit = materialize(
        audit_genomes(
            unpack_genomes(read_folder(spark, folder, suffix), with_contigs=False)
        ),
        "audit",
    )
    log.info(
        "%d genome files found, %d non-empty, %d valid, %d intact",
        *summarize_genome_audit(audit).first(),
    )
    return audit


def read_contigs(
    spark: SparkSession, folder: str, suffix: str = GENOME_SUFFIX
) -> DataFrame:
    """Read and materialize the contigs in a download directory and add base counts. Unreadable files are logged."""
    unpacked = materialize(
        unpack_genomes(read_folder(spark, folder, suffix)), "contigs"
    )
    log_rows(log, find_invalid_genomes(audit_genomes(unpacked)), "genome files skipped")
    return with_base_counts(extract_contigs(unpacked))


def filter_valid_genomes(audit: DataFrame) -> DataFrame:
    """Return the audit rows for intact files."""
    return audit.filter("intact")


def find_invalid_genomes(audit: DataFrame) -> DataFrame:
    """Return ``(genome_id, reason)`` for files that must be downloaded again."""
    reason = when(col("status") == "ok", "damaged").otherwise(col("status"))
    return audit.filter(~col("intact")).select("genome_id", reason.alias("reason"))


def summarize_genome_audit(audit: DataFrame) -> DataFrame:
    """Return one row counting the files that were found, are non-empty, have gzip magic bytes and fully decompress."""
    return audit.agg(
        count("*").alias("n_found"),
        count_if(col("status") != "empty").alias("n_non_empty"),
        count_if(col("status") == "ok").alias("n_valid"),
        count_if("intact").alias("n_intact"),
    )


def _gunzip(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def _parse_fasta_records(fasta: bytes) -> Iterator[tuple[str, bytes]]:
    for record in (b"\n" + fasta).split(b"\n>")[1:]:
        header, _, lines = record.partition(b"\n")
        yield header.rstrip(b" \t\r").decode(errors="replace"), lines.translate(
            None, _WHITESPACE
        ).upper()
