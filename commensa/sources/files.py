"""Read whole files as ``(path, stem, content)`` rows, where ``stem`` is the file name without its suffix.

Genomes, archives and matrices arrive as many small, non-splittable files. They are read from a directory, or
from a table into which such a directory was packed; the parsers accept either.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``, which here are
failed downloads and valid sample IDs. Tasks therefore list and fetch files with Arrow file systems. The listing is
a DataFrame, so a join on file names can prune files before they are fetched. Potentially large files are instead passed
as *links*, i.e. ``(path, stem, size)`` references, from which tasks read only the byte ranges they need.
"""

import io
import math
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, xxhash64
from pyspark.sql.types import StructType

from commensa.functions.text import remove_suffix
from commensa.scaling.joins import lookup_join
from commensa.scaling.tasks import (
    content_digest,
    flat_map_records,
    memoize,
    ensure_min_partitions,
)
from commensa.schemas import BINARY, STRING, make_schema
from commensa.sources.listing import list_files, look_up_files
from commensa.sources.paths import to_absolute_uri, join_path

FILES_SCHEMA = make_schema(path=STRING, stem=STRING, content=BINARY)

_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 8 << 20
_OPEN_COST_BYTES = 16 << 10
_BYTES_PER_REQUEST = 128 << 10


class StorageError(Exception):
    """Raised when the storage backend fails to read a file. This does not imply that the file is corrupt."""


class Folder:
    """The files directly inside ``path`` whose names end in ``suffix``, or the single file at ``path``.

    If ``among``, a materialized DataFrame of stems, is given, only those files are looked up, in parallel, and the
    directory is not listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        suffix: str = "",
        among: DataFrame | None = None,
    ):
        uri = to_absolute_uri(spark, path)
        file_system, fs_path = resolve_arrow_uri(uri)
        file_type = file_system.get_file_info(fs_path).type
        if file_type == fs.FileType.NotFound:
            raise FileNotFoundError(f"{path} does not exist")
        self.file_system = file_system
        self.base = fs_path
        self.path = unquote(uri)
        self._suffix = suffix
        if file_type == fs.FileType.File:
            self.base, self.path = (
                self.base.rpartition("/")[0],
                self.path.rpartition("/")[0],
            )

        if among is None:
            listing = list_files(spark, file_system, fs_path, suffix)
        else:
            names = among.select(concat("stem", lit(suffix)).alias("name"))
            if file_type == fs.FileType.File:
                names = names.filter(col("name") == fs_path.rpartition("/")[2])
            listing = look_up_files(names, file_system, self.base)
        files, self.n_files, _, n_bytes, self.largest = listing
        self._listing = files.withColumn("stem", remove_suffix("name", suffix))
        self.n_tasks = estimate_task_count(spark, self.n_files, n_bytes)

    def stems(self) -> DataFrame:
        """Return the ``stem`` of each file without reading its content."""
        return self._listing.select("stem")

    def links(self) -> DataFrame:
        """Return ``(path, stem, size)`` for each file without reading its content."""
        return self._listing.select(
            concat(lit(join_path(self.path, "")), "name").alias("path"), "stem", "size"
        )

    def version(self) -> str:
        """Return a digest that changes when a file is added, removed or rewritten."""
        return content_digest(self._listing)

    def file_versions(self) -> DataFrame:
        """Return ``(stem, version)`` for each file, where ``version`` is a hash of its size and modification time."""
        return self._listing.select(
            "stem", xxhash64("size", "modified").alias("version")
        )

    def spread(self, stems: DataFrame | None = None) -> DataFrame:
        """Hash-partition ``stems()``, or a subset, by stem into the estimated number of read tasks."""
        return (self.stems() if stems is None else stems).repartition(
            self.n_tasks, "stem"
        )

    def read(self, stems: DataFrame | None = None) -> DataFrame:
        """Read all files, or a subset of ``stems()``, on the executors. Extra columns in ``stems`` are passed through."""
        file_system = self.file_system
        base = self.base
        path = self.path
        suffix = self._suffix

        def read_file(stem: str, *extra_values) -> Iterator[tuple]:
            with file_system.open_input_file(join_path(base, stem + suffix)) as file:
                yield join_path(path, stem + suffix), stem, file.read(), *extra_values

        partitioned_stems = self.spread(stems)
        extra_schema = partitioned_stems.drop("stem").schema
        schema = StructType([*FILES_SCHEMA, *extra_schema])
        batch_size = _BYTES_PER_BATCH // max(_OPEN_COST_BYTES, self.largest)
        return flat_map_records(
            partitioned_stems.select("stem", *extra_schema.names),
            read_file,
            schema,
            max(1, batch_size),
        )


class PackedFolder:
    """A ``Folder``-like interface over the output of ``select_packed_files``."""

    def __init__(self, files: DataFrame):
        self._files = files

    def stems(self) -> DataFrame:
        """Return the ``stem`` of each file without reading its content."""
        return self._files.select("stem")

    def read(self, stems: DataFrame | None = None) -> DataFrame:
        """Read all files, or a subset of ``stems()``. Extra columns in ``stems`` are passed through."""
        return (
            ensure_min_partitions(self._files)
            if stems is None
            else lookup_join(ensure_min_partitions(self._files), stems, "stem", "inner")
        )


def read_folder(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read all files in a directory whose names end in ``suffix``, including empty files."""
    return Folder(spark, path, suffix).read()


def estimate_task_count(spark: SparkSession, n_files: int, n_bytes: int | None) -> int:
    """Estimate the number of tasks needed to open and unpack the files, with a minimum of one per core."""
    cost = (n_bytes or 0) + _OPEN_COST_BYTES * n_files
    return max(spark.sparkContext.defaultParallelism, math.ceil(cost / _BYTES_PER_TASK))


def select_packed_files(
    df: DataFrame, path_column: str, suffix: str, folder: str = ""
) -> DataFrame:
    """Select the files directly inside ``folder`` from a batch or streaming DataFrame of paths and ``content``."""
    path = col(path_column)
    prefix = f"{folder}/" if folder else ""
    name = substr(path, lit(len(prefix) + 1))
    return df.filter(
        path.startswith(prefix) & name.endswith(suffix) & ~name.contains("/")
    ).select(path.alias("path"), remove_suffix(name, suffix).alias("stem"), "content")


def resolve_arrow_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``to_absolute_uri`` to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def resolve_link_path(path: str) -> tuple[fs.FileSystem, str]:
    """Like ``resolve_arrow_uri``, but for the ``path`` of a link."""
    folder, _, name = path.rpartition("/")
    file_system, base = _resolve_folder(folder, os.getpid())
    return file_system, join_path(base, name)


def open_ranged_file(path: str) -> BinaryIO:
    """Open a linked file for buffered reading, fetching byte ranges on demand."""
    return io.BufferedReader(_RangedFile(path), _BYTES_PER_REQUEST)


@memoize(64)
def _resolve_folder(folder: str, process: int) -> tuple[fs.FileSystem, str]:
    """Resolve ``folder``, cached per ``process`` ID so that forked processes do not share their parent's connections."""
    return resolve_arrow_uri(quote(f"{folder}/", safe="/:@"))


class _RangedFile(io.RawIOBase):
    """A seekable stream backed by range reads.

    Storage failures raise ``StorageError``, because archive readers treat any ``OSError`` as corruption.
    """

    def __init__(self, path: str):
        self._path = path
        self._position = 0
        self._file = None
        with self._blaming_the_store():
            file_system, fs_path = resolve_link_path(path)
            self._file = file_system.open_input_file(fs_path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError(f"a position before the start of {self._path}")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if (n_bytes := min(len(buffer), self._size - self._position)) <= 0:
            return 0
        with self._blaming_the_store():
            data = self._file.read_at(n_bytes, self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    @contextmanager
    def _blaming_the_store(self) -> Iterator[None]:
        try:
            yield
        except OSError as error:
            raise StorageError(f"cannot read {self._path}: {error}") from error
