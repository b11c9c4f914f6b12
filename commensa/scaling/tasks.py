"""Helpers for sizing partitions, running Python on executors and collecting bounded results to the driver."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_UNKNOWN_SIZE = 2**62


class TooManyRowsError(ValueError):
    """Raised when a table exceeds its row limit."""


def estimate_partition_count(df: DataFrame, bytes_per_task: int | None = None) -> int:
    """Estimate the partition count for a compute-heavy stage over ``df`` that adaptive execution would over-coalesce.

    Allows enough partitions for all cores, plus one for every ``bytes_per_task`` of input files. ``bytes_per_task``
    defaults to a quarter of Spark's advisory partition size.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if bytes_per_task is None:
        bytes_per_task = max(
            1,
            get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
            // 4,
        )
    min_partitions = max(
        cores, min(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return min_partitions + _estimate_input_bytes(df) // bytes_per_task


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a session config value such as ``128m`` in bytes."""
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics, skipping unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer splits than cores. A large scan is not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket in ``[0, n_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, or raise without collecting the rest if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"more than {max_rows:,} {description}")
    return table


def content_digest(df: DataFrame) -> str:
    """Return a short, order-independent checksum of the rows of ``df``."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return "-".join(map(str, df.agg(count("*"), F.sum(row_hash)).first()))


def memoize(max_size: int) -> Callable[[Callable], Callable]:
    """Cache a function's recent results. Unlike ``lru_cache``, it can be shipped to workers that lack this package."""

    def decorator(function: Callable) -> Callable:
        cache = {}

        @wraps(function)
        def wrapper(*args):
            if args not in cache:
                if len(cache) >= max_size:
                    cache.clear()
                cache[args] = function(*args)
            return cache[args]

        return wrapper

    return decorator


def records(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of ``batch`` as tuples, with array values as NumPy arrays."""
    return zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))


def flat_map_records(
    df: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: StructType,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Flat-map ``function(*row)`` over Arrow batches of coarse-grained rows, such as files or blocks of sequences."""
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                result for record in records(batch) for result in function(*record)
            )
            for rows in batched(results, rows_per_batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), arrow_schema)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
