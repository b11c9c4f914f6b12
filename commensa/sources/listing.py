"""List a directory's files as a DataFrame, including empty files and names that start with ``_`` or ``.``.

On a mounted file system, listing names is cheap but each file size needs a separate request. Names are therefore
streamed into a table and range-partitioned so that sizes are fetched in parallel. Object store listings include sizes.

When the candidate names are known, from a sample sheet or a storage inventory, the directory listing is skipped.
"""

import errno
import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from commensa.scaling.tasks import flat_map_records
from commensa.schemas import LONG, STRING, make_schema
from commensa.scratch import materialize
from commensa.sources.paths import join_path

LISTING_SCHEMA = make_schema(name=STRING, size=LONG, modified=LONG)
FILES_PER_TASK = 5_000

# No storage backend supports longer names, and some raise an error when one is requested.
_MAX_NAME_BYTES = 1024


class Listing(NamedTuple):
    """A materialized ``LISTING_SCHEMA`` DataFrame and its summary statistics. ``modified`` is in nanoseconds."""

    files: DataFrame
    n_files: int
    n_measured: int
    n_bytes: int
    largest: int


def list_files(
    spark: SparkSession,
    file_system: fs.FileSystem,
    path: str,
    suffix: str,
    files_per_task: int = FILES_PER_TASK,
) -> Listing:
    """List the files ending in ``suffix`` directly under ``path``, which may also be a single file."""

    def list_entries(_) -> Iterator[tuple]:
        info = file_system.get_file_info(path)
        if info.is_file or not isinstance(file_system, fs.LocalFileSystem):
            entries = (
                [info]
                if info.is_file
                else file_system.get_file_info(fs.FileSelector(path))
            )
            yield from (
                (e.base_name, e.size, e.mtime_ns)
                for e in entries
                if e.is_file and e.path.endswith(suffix)
            )
            return
        with os.scandir(path) as entries:
            names = (
                entry.name
                for entry in entries
                if entry.name.endswith(suffix) and entry.is_file()
            )
            yield from (
                row
                for name in islice(names, files_per_task)
                for row in _stat_file(file_system, path, name)
            )
            yield from ((name, None, None) for name in names)

    listing = _materialize_listing(
        flat_map_records(spark.range(0, 1, 1, 1), list_entries, LISTING_SCHEMA)
    )
    if listing.n_measured == listing.n_files:
        return listing
    return look_up_files(listing.files, file_system, path, files_per_task)


def look_up_files(
    names: DataFrame,
    file_system: fs.FileSystem,
    folder: str,
    files_per_task: int = FILES_PER_TASK,
) -> Listing:
    """List the files directly under ``folder`` that appear in the materialized ``names``, one name range per task."""
    name = col("name")
    names = names.select(name).filter(
        ~name.rlike(r"[/\x00]") & (octet_length(name) <= _MAX_NAME_BYTES)
    )
    name_ranges = names.repartitionByRange(
        max(1, math.ceil(names.count() / files_per_task)), name
    ).distinct()
    return _materialize_listing(
        flat_map_records(
            name_ranges, partial(_stat_file, file_system, folder), LISTING_SCHEMA
        )
    )


def _stat_file(file_system: fs.FileSystem, folder: str, name: str) -> Iterator[tuple]:
    try:
        info = file_system.get_file_info(join_path(folder, name))
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return
        raise
    if info.is_file:
        yield name, info.size, info.mtime_ns


def _materialize_listing(files: DataFrame) -> Listing:
    """Materialize a ``LISTING_SCHEMA`` DataFrame and collect its summary statistics in the same pass."""
    metrics = dict(
        zip(
            Listing._fields[1:],
            (count("*"), count("size"), F.sum("size"), F.max("size")),
        )
    )
    observed = files.observe(
        observation := Observation(),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return Listing(
        materialize(observed, "listing"),
        *(observation.get[name] or 0 for name in metrics),
    )
