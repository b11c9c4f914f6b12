"""Intermediate tables stored in the cluster's shared scratch directory, where they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from commensa.sources.paths import resolve_hadoop_path
from commensa.sources.tables import save_table

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

# Unlike the default codec, zstd benefits from the small alphabet of DNA sequences.
_COMPRESSION = "zstd"

_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory; ``name`` is only a human-readable prefix."""
    return f"{_get_scratch_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once and return it as a Parquet scan.

    This truncates lineage like a checkpoint. It also enables column pruning and gives the planner the
    table's actual size, so broadcast decisions do not rely on estimates.
    """
    return save_table(df, _new_table_path(df.sparkSession, name), _COMPRESSION)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``build()``, then delete the intermediate tables it created."""
    path = _new_table_path(spark, name)
    with scratch_scope(spark):
        return save_table(build(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block. They must not be read afterwards."""
    token = _scoped_table_paths.set(scoped_paths := [])
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in scoped_paths:
            _remove_scratch_table(spark, path)


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest version is retained."""

    def __init__(self, name: str):
        self._name, self._path = name, None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous version, then delete the previous version."""
        previous_path, self._path = self._path, _new_table_path(
            df.sparkSession, self._name
        )
        materialized = save_table(df, self._path)
        if previous_path:
            _remove_scratch_table(df.sparkSession, previous_path)
        return materialized


def _new_table_path(spark: SparkSession, name: str) -> str:
    path = scratch_path(spark, name)
    if (scoped_paths := _scoped_table_paths.get()) is not None:
        scoped_paths.append(path)
    return path


def _remove_scratch_table(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only on paths generated by ``_new_table_path`` in this process."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_scratch_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="commensa-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
