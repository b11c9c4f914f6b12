"""Read and write the Parquet tables that pass data between pipeline stages."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from commensa.scaling.tasks import run_concurrently
from commensa.sources.paths import join_path, escape_glob


def read_cohort_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named cohort tables concurrently from ``<data_dir>/<name>.parquet``."""
    return run_concurrently(
        spark, *(partial(cohort_table, spark, data_dir, name) for name in names)
    )


def cohort_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single cohort table from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def concat_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def save_table(
    table: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``table`` to a new ``path`` and read it back. ``compression`` defaults to the session's codec."""
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(escape_glob(path))
