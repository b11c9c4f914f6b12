"""Unpivot wide ASV-by-sample count matrices to ``(asv, sample_id, count)`` rows, keeping zeros and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, posexplode, substring_index
from pyspark.sql.types import MapType

from commensa.functions.numbers import parse_whole
from commensa.functions.text import exact_column, remove_suffix
from commensa.sources.csv_ranges import read_blocks

MATRIX_SUFFIX = ".csv"


def melt_counts(matrix: DataFrame, id_column: str) -> DataFrame:
    """Unpivot a matrix that has either one column per sample or a single sample-to-count map column."""
    asv = exact_column(id_column).cast("string").alias("asv")
    value_fields = [field for field in matrix.schema if field.name != id_column]
    if len(value_fields) == 1 and isinstance(value_fields[0].dataType, MapType):
        cells = matrix.select(
            asv, explode(exact_column(value_fields[0].name)).alias("sample_id", "count")
        )
    else:
        string_columns = [
            exact_column(field.name).cast("string").alias(field.name)
            for field in value_fields
        ]
        cells = matrix.unpivot([asv], string_columns, "sample_id", "count")
    return cells.withColumn("count", parse_whole(col("count").cast("string")))


def melt_matrix_files(links: DataFrame) -> DataFrame:
    """Unpivot the ``<batch_id>.csv`` files referenced by ``links``.

    Large files are split across tasks. Each block of lines includes the header, so no wide DataFrame is built.
    """
    stem = remove_suffix(substring_index("path", "/", -1), MATRIX_SUFFIX)
    lines = (
        read_blocks(links, ",")
        .withColumn("stem", stem)
        .select("stem", "header", explode("lines").alias("line"))
    )
    cells = lines.select(
        "stem", "line", posexplode("header").alias("place", "sample_id")
    ).filter(col("place") > 0)
    return cells.select(
        col("stem").alias("batch_id"),
        get("line", 0).alias("asv"),
        "sample_id",
        parse_whole(get("line", "place")).alias("count"),
    )
