"""Persist fitted models as Parquet tables, so later jobs can load them from any file system that Spark supports."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from commensa.sources.paths import escape_glob

_CHUNK_BYTES = 1 << 19


def save_arrays(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    """Write a model's ``arrays``, tagged with its ``kind``, to ``path``, which must not already exist."""
    np.savez(buffer := io.BytesIO(), kind=kind, **arrays)
    content = buffer.getvalue()
    offsets = range(0, len(content), _CHUNK_BYTES)
    chunks = pa.table(
        {
            "start": offsets,
            "content": [content[start : start + _CHUNK_BYTES] for start in offsets],
        }
    )
    spark.createDataFrame(chunks).write.parquet(str(path))


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, bit for bit. Raise ``ValueError`` if the stored ``kind`` differs."""
    chunks = (
        spark.read.parquet(escape_glob(str(path)))
        .select("start", "content")
        .toArrow()
        .sort_by("start")
    )
    arrays = dict(np.load(io.BytesIO(b"".join(chunks["content"].to_pylist()))))
    if (stored_kind := arrays.pop("kind").item()) != kind:
        raise ValueError(f"{path} holds a {stored_kind}, not a {kind}")
    return arrays
