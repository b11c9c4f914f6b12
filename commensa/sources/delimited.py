"""Read and write CSV and TSV files and directories of any size, resolving columns by header name."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    explode,
    lit,
    size,
)
from pyspark.sql.types import StructType

from commensa.scaling.tasks import collect_bounded
from commensa.schemas import STRING_ARRAY, MissingColumnError
from commensa.scratch import materialize
from commensa.sources.csv_blocks import MAX_COLUMNS, parse_blocks
from commensa.sources.csv_ranges import read_blocks, read_headers
from commensa.sources.files import Folder
from commensa.sources.line_order import number_lines
from commensa.sources.reports import log_rows

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class LoadedTable(NamedTuple):
    """Rows from the accepted files, and ``(path, reason)`` for the rejected files."""

    rows: DataFrame
    rejected: DataFrame


def read_tables(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
    line_number: str | None = None,
) -> LoadedTable:
    """Read a file, or a directory of files that may differ in separator and column order, as one table.

    Columns in ``schema`` are cast to its types, other named columns are appended as strings, and an unnamed index
    column is dropped. Empty values, ``NA`` and ``NaN`` become null. Mixed line endings and multiline quoted fields are
    supported. ``line_number`` names an optional row number column, ordered by file name and then by line.

    Files missing a ``required`` column (by default, any column in ``schema``) are rejected. Those whose names start
    with ``_`` or ``.`` are skipped instead, so that marker and checksum files are not reported.
    """
    folder = Folder(spark, path)
    headers = materialize(read_headers(folder.spread(folder.links())), "headers")
    missing_cols = array_except(
        lit(list(schema.names if required is None else required)).cast(STRING_ARRAY),
        "header",
    )
    reason = concat(lit("missing column "), array_join(missing_cols, ", ")).alias(
        "reason"
    )
    rejected = headers.where(
        (size(missing_cols) > 0) & ~col("path").rlike(r"/[._][^/]*\z")
    ).select("path", reason)
    log_rows(log, rejected, "files rejected")

    accepted = headers.where(size(missing_cols) == 0)
    column_names = collect_bounded(
        accepted.select(explode("header")).distinct(), MAX_COLUMNS, "different columns"
    )
    blocks = read_blocks(accepted)
    extra_cols = sorted(column_names[0].to_pylist())
    if not line_number:
        return LoadedTable(parse_blocks(blocks, schema, extra=extra_cols), rejected)
    source_aliases = {"path": "_file", "start": "_split"}
    rows = parse_blocks(
        blocks.withColumnsRenamed(source_aliases),
        schema,
        list(source_aliases.values()),
        extra_cols,
        place="_serial",
    )
    rows = rows.withColumn("_serial", col("_serial.block_no") + col("_serial._line_no"))
    return LoadedTable(
        number_lines(rows, line_number, file_order=col("_file")), rejected
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Like ``read_tables``, but raise ``MissingColumnError`` with the file and column if any file is rejected."""
    rows, rejected = read_tables(spark, path, schema, **options)
    if first_rejected := rejected.orderBy("path").first():
        raise MissingColumnError(
            f"{first_rejected['reason']} in {first_rejected['path']}"
        )
    return rows


def write_table(
    df: DataFrame, path: str, sep: str = ",", null_value: str = "NA"
) -> None:
    """Write a directory of delimited files with headers that R and pandas can read back losslessly."""
    df.write.options(**_CSV_OPTIONS, sep=sep, nullValue=null_value).csv(path)
