"""Read many small CSV files, standalone or inside zip archives, each with its own header.

Python tasks only unpack the files and split them into blocks of lines. Columns are resolved by name and cast in
Spark expressions. A block table has one row per block, plus one row per file that holds only its ``status``.
"""

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from commensa.functions.text import parse_field
from commensa.scaling.joins import with_match_flag, null_safe_lookup_join
from commensa.scaling.tasks import TooManyRowsError, collect_bounded, flat_map_records
from commensa.schemas import INT, STRING, STRING_ARRAY, make_schema
from commensa.scratch import materialize
from commensa.sources.files import StorageError, open_ranged_file

BLOCKS_SCHEMA = make_schema(
    path=STRING,
    stem=STRING,
    status=STRING,
    member=STRING,
    block_no=INT,
    header=STRING_ARRAY,
    lines=ArrayType(STRING_ARRAY),
)
# Wider tables are impractical for Spark to plan or query.
MAX_COLUMNS = 10_000
# A corrupt archive can raise any of these, depending on which bytes are affected.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
    ArithmeticError,
    LookupError,
)

_FIELDS_PER_BLOCK = 20_000
_BLOCKS_PER_BATCH = 256
_DECOMPRESS_CHUNK_BYTES = 1 << 20


class BlocksWithColumns(NamedTuple):
    """Blocks and the union of their column names, keyed by archive member (``None`` for standalone files)."""

    blocks: DataFrame
    names: dict[str | None, list[str]]


def unpack_csv_files(files: DataFrame) -> DataFrame:
    """Split standalone CSV files into blocks. ``status`` is ``empty`` for zero-byte files and ``ok`` otherwise."""

    def unpack(path: str, stem: str, content: bytes) -> Iterator[tuple]:
        yield path, stem, "ok" if content else "empty", None, None, None, None
        for block in _iter_blocks(io.BytesIO(content)):
            yield path, stem, None, None, *block

    return flat_map_records(
        files.select("path", "stem", "content"),
        unpack,
        BLOCKS_SCHEMA,
        _BLOCKS_PER_BATCH,
    )


def unpack_zip_files(
    files: DataFrame,
    select_required: Callable[[list[str]], Sequence[str]],
    members_to_parse: Sequence[str] | None = None,
) -> DataFrame:
    """Split zipped CSV members into blocks. An archive yields blocks only if all required members are intact.

    ``select_required`` selects the required members from an archive's name list. ``members_to_parse`` limits parsing
    to a subset of them. ``status`` is the first match among ``empty``, ``not_zip``, ``missing_member``,
    ``corrupt_member`` and ``ok``. If ``files`` has no ``content`` column, only the central directory and the
    required members are fetched.
    """

    def unpack(path: str, stem: str, content: bytes | None = None) -> Iterator[tuple]:
        with open_ranged_file(path) if content is None else io.BytesIO(content) as file:
            status, archive, members = _open_archive(file, select_required)
            yield path, stem, status, None, None, None, None
            for member in members:
                if members_to_parse is None or member in members_to_parse:
                    for block in _iter_blocks(archive.open(member)):
                        yield path, stem, None, member, *block

    content_cols = (
        [coalesce("content", lit(b"")).alias("content")]
        if "content" in files.columns
        else []
    )
    return flat_map_records(
        files.select("path", "stem", *content_cols),
        unpack,
        BLOCKS_SCHEMA,
        _BLOCKS_PER_BATCH,
    )


def file_status(blocks: DataFrame) -> DataFrame:
    """Return one ``(path, stem, status)`` row per file."""
    return blocks.filter(col("status").isNotNull()).select("path", "stem", "status")


def rejected_files(blocks: DataFrame) -> DataFrame:
    """Return ``(path, reason)`` for each file whose status is not ``ok``."""
    return blocks.filter(col("status") != "ok").select(
        "path", col("status").alias("reason")
    )


def resolve_columns(
    blocks: DataFrame, max_columns: int = MAX_COLUMNS
) -> BlocksWithColumns:
    """Collect the column names of materialized ``blocks``.

    A malformed header, e.g. from a transposed or corrupt table, must not fail a merge. If there are more than
    ``max_columns`` distinct names, those from the files with the fewest columns are kept, and files that contain any
    other name get the status ``too_many_columns``.
    """
    columns = blocks.select(
        "path", "member", size("header").alias("width"), explode("header").alias("name")
    )
    columns = columns.filter(col("name") != "")
    try:
        distinct_columns = collect_bounded(
            columns.select("member", "name").distinct(),
            max_columns,
            "different columns",
        )
    except TooManyRowsError:
        column_stats = columns.groupBy("member", "name").agg(
            F.min("width").alias("width"), count("*").alias("n")
        )
        allowed_columns = column_stats.orderBy(
            "width", desc("n"), "member", "name"
        ).limit(max_columns)
        rejected_paths = materialize(
            null_safe_lookup_join(
                columns, allowed_columns, ["member", "name"], "left_anti"
            ).select("path"),
            "wild",
        )
        flagged = with_match_flag(blocks, rejected_paths, "path", "wild").filter(
            ~col("wild") | col("status").isNotNull()
        )
        status = when(col("wild"), "too_many_columns").otherwise(col("status"))
        return resolve_columns(
            flagged.withColumn("status", status).drop("wild"), max_columns
        )
    names_by_member: dict[str | None, list[str]] = {}
    for row in distinct_columns.sort_by("name").to_pylist():
        names_by_member.setdefault(row["member"], []).append(row["name"])
    return BlocksWithColumns(blocks, names_by_member)


def parse_blocks(
    blocks: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    extra: Iterable[str] = (),
    place: str | None = None,
) -> DataFrame:
    """Parse blocks into one typed row per data line, starting with the block columns listed in ``keep``.

    Columns are resolved by name; absent columns and missing or unparsable values become null. Names in ``extra`` that
    are not in ``schema`` are appended as strings. ``place`` names an optional sort key for line order within a file.
    """
    passthrough_cols = [*keep, place] if place else list(keep)
    column_specs = [(field.name, field.name, field.dataType) for field in schema]
    column_specs += [
        (name, alias, STRING)
        for name, alias in get_extra_column_aliases(
            schema, extra, passthrough_cols
        ).items()
    ]
    header_indices = array(
        *(array_position("header", name).cast("int") - 1 for name, _, _ in column_specs)
    )
    lines = blocks.withColumn("_places", header_indices).select(
        "*", posexplode("lines").alias("_line_no", "_line")
    )
    if place:
        lines = lines.withColumn(place, struct("block_no", "_line_no"))
    fields = lines.select(
        *passthrough_cols,
        *(
            get("_line", col("_places")[i]).alias(f"_{i}")
            for i in range(len(column_specs))
        ),
    )
    return fields.select(
        *passthrough_cols,
        *(
            parse_field(col(f"_{i}"), data_type).alias(alias)
            for i, (_, alias, data_type) in enumerate(column_specs)
        ),
    )


def get_extra_column_aliases(
    schema: StructType, names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map the ``names`` not in ``schema`` to unique aliases, appending ``_`` on collision.

    Names are compared case-insensitively, as Spark does.
    """
    used_names = {name.lower() for name in (*schema.names, *reserved)}
    aliases = {}
    for name in names:
        if name and name not in schema.names and name not in aliases:
            alias = name
            while alias.lower() in used_names:
                alias += "_"
            used_names.add(alias.lower())
            aliases[name] = alias
    return aliases


def _iter_blocks(stream: BinaryIO) -> Iterator[tuple[int, list[str], tuple]]:
    """Yield ``(block_no, header, lines)``, skipping blank lines.

    A header-only file yields one empty block so that its columns are still discovered.
    """
    csv.field_size_limit(sys.maxsize)
    lines = filter(
        None, csv.reader(io.TextIOWrapper(stream, "utf-8-sig", "replace", newline=""))
    )
    header = next(lines, None)
    if header is not None:
        blocks = batched(lines, max(1, _FIELDS_PER_BLOCK // len(header)))
        yield 0, header, next(blocks, ())
        for block_no, block in enumerate(blocks, 1):
            yield block_no, header, block


def _open_archive(
    file: BinaryIO, select_required: Callable[[list[str]], Sequence[str]]
) -> tuple[str, zipfile.ZipFile | None, Sequence[str]]:
    # A corrupt archive can raise almost any exception type, depending on which bytes are affected.
    if not file.seek(0, io.SEEK_END):
        return "empty", None, ()
    error_status = "not_zip"
    try:
        archive = zipfile.ZipFile(file)
        all_members = archive.namelist()
        required_members = select_required(all_members)
        if not required_members or not set(required_members) <= set(all_members):
            return "missing_member", None, ()
        error_status = "corrupt_member"
        for member in required_members:
            with archive.open(member) as stream:
                while stream.read(_DECOMPRESS_CHUNK_BYTES):
                    pass
    except (MemoryError, StorageError):
        raise
    except Exception:
        return error_status, None, ()
    return "ok", archive, required_members
