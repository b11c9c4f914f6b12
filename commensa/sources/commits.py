"""Append-only output directories with atomic commits.

Each run writes its tables to a new subdirectory and then creates an empty commit marker. Readers only see
committed subdirectories, so partial output from an interrupted run is ignored and nothing is ever overwritten.
Only one writer per directory is supported at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, lit
from pyspark.sql.types import StructField, StructType

from commensa.scaling.joins import Keys, normalize_keys, null_safe_lookup_join
from commensa.scaling.tasks import TooManyRowsError, collect_bounded
from commensa.schemas import BOOLEAN
from commensa.scratch import materialize
from commensa.sources.paths import join_path, list_names, escape_glob, write_text
from commensa.sources.tables import concat_tables

_COMMIT_MARKERS_DIR = "_commits"
_MERGE_EVERY = 8
_KEYS_WORTH_NAMING = 2_000
_MAX_EXPLICIT_FILES = 5_000


class CommitFolder:
    """A directory of numbered commits, each a subdirectory of tables that are published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._names = []

    def commits(self) -> list[str]:
        """Return the paths of the completed commits, oldest first."""
        self._names = list_names(
            self.spark, join_path(self.path, _COMMIT_MARKERS_DIR), self._names
        )
        return [join_path(self.path, name) for name in self._names]

    def latest(self, table: str) -> str | None:
        """Return the path of ``table`` in the latest commit, or ``None`` if there are no commits."""
        commits = self.commits()
        return join_path(commits[-1], table) if commits else None

    @contextmanager
    def commit(self) -> Iterator[str]:
        """Yield a new directory to write tables to, and write its commit marker if the block succeeds."""
        name = f"{len(self.commits()) + 1:08d}-{uuid.uuid4().hex[:8]}"
        yield join_path(self.path, name)
        write_text(self.spark, join_path(self.path, _COMMIT_MARKERS_DIR, name))
        self._names.append(name)

    def read(
        self, table: str, schema: StructType, commits: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the Parquet ``table`` from the given ``commits``, or from all commits by default."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(join_path(c, table)) for c in commits)
        )


class KeyedTable:
    """A persistent table with upsert semantics: a write replaces all rows for its keys and leaves other keys unchanged.

    Each write adds a commit, and reads resolve each key to its latest commit (merge-on-read). Every 8th write also
    compacts the previous 7, every 64th the previous 63, and so on, which keeps read and write amplification low.
    Files are sorted by key and compacted commits are range-partitioned, so key lookups benefit from data skipping.
    Keys are compared with null-safe equality.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Keys):
        self._folder = CommitFolder(spark, path)
        self._schema = schema
        self._key = normalize_keys(key)

    def n_writes(self) -> int:
        """Return the number of committed writes."""
        return len(self._folder.commits())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given ``keys``."""
        commit_dfs = self._parts()
        if not commit_dfs:
            return self._folder.read("rows", self._schema, [])
        if keys is None:
            return self._newest_rows(commit_dfs).filter("_live").drop("_live")
        keys = materialize(keys.select(self._key).distinct(), "keys")
        rows = (
            self._newest_rows(self._narrowed(commit_dfs, keys))
            .filter("_live")
            .drop("_live")
        )
        return null_safe_lookup_join(rows, keys, self._key, "left_semi")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        ``df`` is evaluated twice, so it should be materialized or cheap to compute.
        """
        if not self.n_writes():
            return df
        return null_safe_lookup_join(
            df, self.read(df).select(self._key), self._key, "left_anti"
        )

    def replace(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``df`` by key. Existing rows for keys in ``cleared`` are deleted even if ``df`` has no replacement."""
        commit_df = df.select(
            *(col(f.name).cast(f.dataType) for f in self._schema),
            lit(True).alias("_live"),
        )
        if cleared is not None:
            tombstones = (
                cleared.select(self._key).distinct().withColumn("_live", lit(False))
            )
            commit_df = commit_df.unionByName(tombstones, allowMissingColumns=True)
        commit_no = self.n_writes() + 1
        if to_compact := self._parts(
            after=commit_no - _count_covered_writes(commit_no)
        ):
            commit_df = self._newest_rows(
                [*to_compact, materialize(commit_df, "last-part")]
            ).repartitionByRange(*self._key)
        with self._folder.commit() as commit_dir:
            commit_df.sortWithinPartitions(self._key).write.parquet(
                join_path(commit_dir, "rows")
            )

    def _parts(self, after: int = 0) -> list[DataFrame]:
        """Read the minimal set of commits covering all writes after commit number ``after``, oldest first."""
        schema = StructType([*self._schema, StructField("_live", BOOLEAN)])
        commits = self._folder.commits()
        commit_no, commit_dfs = len(commits), []
        while commit_no > after:
            commit_dfs.insert(
                0, self._folder.read("rows", schema, [commits[commit_no - 1]])
            )
            commit_no -= _count_covered_writes(commit_no)
        return commit_dfs

    def _narrowed(
        self, commit_dfs: list[DataFrame], keys: DataFrame
    ) -> list[DataFrame]:
        """Add pushdown filters that let scans skip files and pages without dropping any rows that match ``keys``.

        Small key sets use an IN filter on the first key column. Larger sets use its min/max range, within which a
        key-only scan identifies the files that must be read in full.
        """
        key_name = self._key[0]
        key_col = col(key_name)
        key_type = self._schema[key_name].dataType.simpleString()

        def to_sql_literal(value: Column) -> Column:
            return format_string(
                f"CAST(CAST(X'%s' AS STRING) AS {key_type})",
                F.hex(value.cast("string")),
            )

        non_null_keys = keys.filter(key_col.isNotNull())
        with suppress(TooManyRowsError):
            literals = collect_bounded(
                non_null_keys.select(to_sql_literal(key_col)).distinct(),
                _KEYS_WORTH_NAMING,
                "keys",
            )[0]
            in_filter = expr(
                f"`{key_name}` IN ({', '.join(literals.to_pylist()) or 'NULL'})"
            )
            return [df.filter(in_filter | key_col.isNull()) for df in commit_dfs]

        bounds = map(
            expr,
            non_null_keys.agg(
                to_sql_literal(F.min(key_name)), to_sql_literal(F.max(key_name))
            ).first(),
        )
        predicate, file_name = key_col.between(*bounds) | key_col.isNull(), col(
            "_metadata.file_name"
        )
        scanned_keys = concat_tables(
            df.filter(predicate).select(*self._key, file_name) for df in commit_dfs
        )
        matching_files = (
            null_safe_lookup_join(scanned_keys, keys, self._key, "left_semi")
            .select("file_name")
            .distinct()
        )
        with suppress(TooManyRowsError):
            predicate &= file_name.isin(
                collect_bounded(matching_files, _MAX_EXPLICIT_FILES, "files")[
                    0
                ].to_pylist()
            )
        return [df.filter(predicate) for df in commit_dfs]

    def _newest_rows(self, commit_dfs: list[DataFrame]) -> DataFrame:
        if len(commit_dfs) == 1:
            return commit_dfs[0]
        versioned_dfs = [
            df.withColumn("_part", lit(i)) for i, df in enumerate(commit_dfs)
        ]
        latest_versions = (
            concat_tables(versioned_dfs[1:])
            .groupBy(self._key)
            .agg(F.max("_part").alias("_newest"))
        )
        return (
            null_safe_lookup_join(
                concat_tables(versioned_dfs), latest_versions, self._key
            )
            .filter(col("_part") == coalesce("_newest", lit(0)))
            .drop("_part", "_newest")
        )


def _count_covered_writes(number: int) -> int:
    n_covered = 1
    while number % (n_covered * _MERGE_EVERY) == 0:
        n_covered *= _MERGE_EVERY
    return n_covered
