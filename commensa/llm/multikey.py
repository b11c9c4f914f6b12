"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) that splits all unsorted partitions in each pass."""

import numpy as np

from commensa.llm.batches import make_block_reader

_KEY_BYTES = 8
_LESS, _EQUAL, _GREATER = range(3)


def multikey_ranks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, groups: np.ndarray
) -> np.ndarray:
    """Rank each string in ``data`` by the number of strings that sort before it, by ``groups`` and then bytewise.

    Equal strings within a group share a rank. All strings in a group must have the same length.

    Each partition is split three ways around an eight-byte pivot key. Strings that match the pivot advance to their
    next key while the others stay on the current one, so common prefixes are never compared again.
    """
    read_block = make_block_reader(data)
    ends = starts + lengths
    _, partition_ids, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(sizes) - sizes)[partition_ids]

    # Randomize the order so that the last string of each partition serves as a random pivot.
    unsorted = np.random.default_rng(0).permutation(
        np.flatnonzero(sizes[partition_ids] > 1)
    )
    partition_ids = partition_ids[unsorted]
    cursors = starts[unsorted]
    n_partitions = len(sizes)
    while len(unsorted):
        remaining = ends[unsorted] - cursors
        keys = read_block(cursors, remaining).byteswap()
        pivots = np.empty(n_partitions, np.uint64)
        pivots[partition_ids] = keys
        pivots = pivots[partition_ids]
        comparisons = np.where(
            keys < pivots, _LESS, np.where(keys > pivots, _GREATER, _EQUAL)
        )

        bucket_ids = 3 * partition_ids + comparisons
        sizes = np.bincount(bucket_ids, minlength=3 * n_partitions)
        ranks[unsorted] += (sizes.reshape(-1, 3).cumsum(axis=1).ravel() - sizes)[
            bucket_ids
        ]

        advance = _KEY_BYTES * (comparisons == _EQUAL)
        is_unresolved = (sizes[bucket_ids] > 1) & (remaining > advance)
        unsorted = unsorted[is_unresolved]
        cursors = (cursors + advance)[is_unresolved]
        bucket_ids = bucket_ids[is_unresolved]
        is_active_bucket = np.zeros(3 * n_partitions, bool)
        is_active_bucket[bucket_ids] = True
        partition_ids = (np.cumsum(is_active_bucket) - 1)[bucket_ids]
        n_partitions = int(is_active_bucket.sum())
    return ranks
