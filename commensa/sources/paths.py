"""Path and small-file utilities backed by the same Hadoop file systems that Spark uses for I/O."""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI and may have a trailing slash."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI on the file system that Spark would use for it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the result of ``to_absolute_uri`` without percent-encoding, as Spark expects for paths."""
    return unquote(to_absolute_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def list_names(
    spark: SparkSession, folder: str, cached: Sequence[str] = ()
) -> list[str]:
    """Return the sorted names in an append-only directory, reusing ``cached`` if the entry count is unchanged."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return (
        list(cached)
        if len(entries) == len(cached)
        else sorted(entry.getPath().getName() for entry in entries)
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
