"""Growth result I/O: the simulator's per-sample zip archives and the three merged result tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from commensa import schemas
from commensa.scaling.tasks import run_concurrently
from commensa.scratch import materialize
from commensa.sources.csv_blocks import (
    parse_blocks,
    file_status,
    resolve_columns,
    rejected_files,
    unpack_zip_files,
)
from commensa.sources.files import read_folder
from commensa.sources.paths import exists, join_path, escape_glob
from commensa.sources.tables import concat_tables, save_table

ARCHIVE_SUFFIX = ".zip"
TABLE_SCHEMAS = {
    "growth_rates": schemas.GROWTH_RATES_SCHEMA,
    "exchanges": schemas.EXCHANGES_SCHEMA,
    "annotations": schemas.ANNOTATIONS_SCHEMA,
}


class Results(NamedTuple):
    """Growth simulation output: a rate per taxon, a flux per taxon and reaction, and the reactions' metabolites."""

    growth_rates: DataFrame
    exchanges: DataFrame
    annotations: DataFrame


def unpack_archives(
    files: DataFrame, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> DataFrame:
    """Extract result archives into CSV blocks, validating all three members but parsing only ``tables``."""
    members = [_member_filename(table_name) for table_name in TABLE_SCHEMAS]
    return unpack_zip_files(
        files,
        lambda _: members,
        [_member_filename(table_name) for table_name in tables],
    )


def parse_archive_table(
    blocks: DataFrame,
    table_name: str,
    keep: Sequence[str] = (),
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Parse one result table from all readable archives, keeping duplicates."""
    return parse_blocks(
        blocks.filter(col("member") == _member_filename(table_name)),
        TABLE_SCHEMAS[table_name],
        keep,
        extra_columns,
    )


def get_readable_archives(blocks: DataFrame) -> DataFrame:
    """Return the ``sample_id`` (file stem) of each archive whose three members are valid."""
    return (
        file_status(blocks)
        .filter(col("status") == "ok")
        .select(col("stem").alias("sample_id"))
    )


def audit_archives(blocks: DataFrame) -> DataFrame:
    """Return each archive's status and, for valid archives, the row count of each member."""
    count_columns = {
        "n_rates": "growth_rates",
        "n_exchanges": "exchanges",
        "n_annotations": "annotations",
    }
    return blocks.groupBy("path", "stem").agg(
        F.max("status").alias("status"),
        *(
            F.sum(when(col("member") == _member_filename(t), size("lines"))).alias(name)
            for name, t in count_columns.items()
        ),
    )


def merge_archive_results(
    blocks: DataFrame, member_columns: Mapping[str, list[str]], keep: Sequence[str] = ()
) -> Results:
    """Merge ``resolve_columns`` output, prepending ``keep`` to rates and exchanges and deduplicating annotations."""
    tables = (
        parse_archive_table(
            blocks,
            t,
            keep if t != "annotations" else (),
            member_columns.get(_member_filename(t), ()),
        )
        for t in TABLE_SCHEMAS
    )
    rates, exchanges, annotations = tables
    return Results(rates, exchanges, annotations.distinct())


def merge_readable_archives(
    spark: SparkSession, folder: str
) -> tuple[Results, DataFrame]:
    """Merge the readable archives in ``folder`` and report the rejected ones as ``(path, reason)``."""
    blocks, member_columns = resolve_columns(
        materialize(
            unpack_archives(read_folder(spark, folder, ARCHIVE_SUFFIX)), "archives"
        )
    )
    return merge_archive_results(blocks, member_columns), rejected_files(blocks)


def merge_results(results: Iterable[Results]) -> Results:
    """Union the results of a small number of runs, deduplicating only the annotations."""
    rates, exchanges, annotations = map(concat_tables, zip(*results))
    return Results(rates, exchanges, annotations.distinct())


def write_results(results: Results, path: str) -> Results:
    """Write the three tables as Parquet under ``path`` and return DataFrames backed by the written files."""
    write_tasks = (
        partial(save_table, table, join_path(path, name))
        for name, table in results._asdict().items()
    )
    return Results(*run_concurrently(results.growth_rates.sparkSession, *write_tasks))


def read_results(spark: SparkSession, path: str) -> Results:
    """Read the Parquet result tables at ``path``, falling back to the readable archives there."""
    if exists(spark, join_path(path, "growth_rates")):
        return Results(
            *(
                spark.read.parquet(escape_glob(join_path(path, name)))
                for name in TABLE_SCHEMAS
            )
        )
    return merge_readable_archives(spark, path)[0]


def _member_filename(table_name: str) -> str:
    return f"{table_name}.csv"
