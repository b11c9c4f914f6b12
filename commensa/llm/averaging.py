"""Deterministic distributed training of a NumPy model by parameter averaging.

The caller hash-partitions the examples into *shards* of bounded size. A task trains one model replica per shard, with
examples ordered by a second hash, and Spark averages the replicas (Zinkevich, Weimer, Smola and Li, 2010). Their deltas
are summed as fixed-point integers, so the result is bit-identical regardless of task count or summation order.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from commensa.llm import batches

_FIXED_POINT_SCALE = 2**14
_DELTA_COLUMNS = [f"change_{i}" for i in range(32)]


def train_and_average(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    train_fn: Callable[[np.ndarray, pa.Table], None],
) -> np.ndarray:
    """Train a replica of ``state`` in place with ``train_fn(replica, shard)`` per non-empty shard and return the mean.

    ``examples`` has a ``shard`` less than ``n_shards`` and an ``order``. Rows are deduplicated on these two columns.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_replica(shard: pa.Table) -> pa.Table:
        replica = broadcast_state.value.copy()
        train_fn(replica, shard.sort_by("order"))
        deltas = np.rint(
            (replica - broadcast_state.value).ravel() * _FIXED_POINT_SCALE
        ).astype(np.int64)
        columns = np.pad(deltas, (0, -len(deltas) % len(_DELTA_COLUMNS))).reshape(
            len(_DELTA_COLUMNS), -1
        )
        batches.release_memory()
        return pa.table(
            [np.arange(columns.shape[1]), *columns], names=["row", *_DELTA_COLUMNS]
        )

    mean_deltas = (
        examples.repartitionById(n_shards, "shard")
        .dropDuplicates(["shard", "order"])
        .groupBy("shard")
        .applyInArrow(
            train_replica,
            ", ".join(f"{name} long" for name in ("row", *_DELTA_COLUMNS)),
        )
        .groupBy("row")
        .agg(
            *(
                (F.sum(name) / count("*") / _FIXED_POINT_SCALE)
                .cast("float")
                .alias(name)
                for name in _DELTA_COLUMNS
            )
        )
        .toArrow()
        .sort_by("row")
    )
    broadcast_state.destroy()
    if not mean_deltas.num_rows:
        return state
    return state + np.concatenate(
        [mean_deltas[name].to_numpy() for name in _DELTA_COLUMNS]
    )[: state.size].reshape(state.shape)
