"""Tests that the skew-handling utilities return exact results and distribute hot keys across partitions."""

import os
import random
from collections import Counter
from itertools import accumulate, product
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    sin,
    spark_partition_id,
    when,
    xxhash64,
)

from commensa.scaling import graphs, joins, ranking
from commensa.scaling.products import layered_pair_totals
from commensa.scaling.tasks import (
    TooManyRowsError,
    collect_bounded,
    run_concurrently,
    estimate_partition_count,
)
from commensa.scratch import (
    IterationState,
    materialize,
    materialize_with_cleanup,
    scratch_path,
)
from tests.support.compare import (
    assert_same_rows,
    create_df,
    group_by_key,
    to_tuples,
    with_settings,
)

CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Yield 60,000 rows, a third of them with key 0, with Spark configured to treat them as a large table."""
    with with_settings(spark, CLUSTER_LIKE_CONFIG):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 3000)
        yield spark.range(0, 60_000, 1, 12).select("id", key.alias("key"))


def max_partition_fraction(df):
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in to_tuples(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_group_aggregates_distribute_hot_key_across_partitions(skewed):
    result_df = joins.with_group_aggregates(skewed, "key", size=count("*"))
    assert max_partition_fraction(result_df) < 0.12
    assert {size for (size,) in to_tuples(result_df.select("size"))} == {20, 20_000}


def test_fan_out_join_distributes_hot_key_across_partitions(spark, skewed):
    probe_df = create_df(spark, "key long", zip([None, *range(3000)]))
    joined_df = joins.fan_out_join(probe_df, skewed, "key")
    assert max_partition_fraction(joined_df) < 0.15
    assert sorted(to_tuples(joined_df.select("id", "key"))) == to_tuples(skewed)


def test_null_keys_are_grouped_but_do_not_match_in_semi_or_anti_joins(spark):
    facts_df = create_df(spark, "key string, n long", [("a", 1), (None, 2), (None, 6)])
    assert to_tuples(joins.semi_join(facts_df, facts_df, "key")) == [("a", 1)]
    assert_same_rows(joins.anti_join(facts_df, facts_df, "key"), [(None, 2), (None, 6)])
    assert_same_rows(
        joins.with_share(facts_df, "key", "n", "share"),
        [("a", 1, 1.0), (None, 2, 0.25), (None, 6, 0.75)],
    )


def test_broadcasts_only_tables_within_row_limit(spark):
    def get_physical_plan(max_rows):
        joined_df = spark.range(9).join(
            joins.broadcast_if_small(spark.range(100), max_rows), "id"
        )
        return joined_df._jdf.queryExecution().sparkPlan().toString()

    assert "BroadcastHashJoin" in get_physical_plan(100)
    assert "SortMergeJoin" in get_physical_plan(99)


def test_row_number_distributes_identical_rows_across_partitions(spark, skewed):
    numbered_df = ranking.with_row_number(
        skewed.select("key", (col("id") % 3).alias("value")), "key", ["value"], "place"
    )

    row_numbers_by_key = group_by_key(to_tuples(numbered_df.select("key", "place")))
    assert all(
        sorted(numbers) == list(range(1, len(numbers) + 1))
        for numbers in row_numbers_by_key.values()
    )
    rows_per_file_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(n for _, n in to_tuples(rows_per_file_df)) < 0.15 * 60_000


def test_quantiles_are_exact_across_partitions(skewed):
    values_df = skewed.select(
        nullif(col("key") % 2, lit(0)).alias("key"),
        F.round(sin("id"), 3).alias("value"),
    )
    agg_exprs = [
        *(ranking.quantile("value", p) for p in (0.0, 0.3, 1.0)),
        ranking.lower_median("value"),
    ]

    quantiles_df = (
        ranking.rank_values(values_df, "key", "value").groupBy("key").agg(*agg_exprs)
    )

    expected = [
        (
            key,
            *np.quantile(values, [0.0, 0.3, 1.0]),
            np.quantile(values, 0.5, method="lower"),
        )
        for key, values in group_by_key(to_tuples(values_df)).items()
    ]
    assert_same_rows(quantiles_df, expected)


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, edges_per_task
):
    chain = random.Random(4).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]

    components_df = graphs.connected_components(
        create_df(spark, "src long, dst long", edges), edges_per_task
    )

    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([500, *range(200, 400)], 200)
        | {900: 900}
    )
    assert_same_rows(components_df, expected.items())


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_are_labelled_by_min_node_id(edges):
    labels = list(range(30))
    for a, b in edges * 30:
        labels[a] = labels[b] = min(labels[a], labels[b])
    assert (
        graphs.local_components(*np.array(edges, int).reshape(-1, 2).T, 30).tolist()
        == labels
    )


def test_join_based_page_rank_matches_single_task_page_rank(spark):
    weighted_edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("d", "a", 2)]
    edges_df = create_df(spark, "src string, dst string, weight long", weighted_edges)
    single_task_ranks, join_ranks = (
        dict(to_tuples(graphs.page_rank(edges_df, 0.5, 1e-3, limit)))
        for limit in (10, 0)
    )
    assert join_ranks == pytest.approx(single_task_ranks)
    assert sum(join_ranks.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "cells_per_task", [10, 20, 30], ids=["all layers split", "some split", "none split"]
)
def test_tiled_pair_totals_match_brute_force(spark, cells_per_task):
    rng = random.Random(5)
    coordinates = rng.sample(list(product(range(6), range(5), "abcdefghi")), 120)
    cells = [
        (*coord, rng.choice([None, 0.0, 2.0]), rng.choice([None, 3.0, 5.0]))
        for coord in coordinates
    ]
    cells_df = create_df(
        spark,
        "sample int, reaction int, taxon string, left double, right double",
        cells,
    )

    totals_df = layered_pair_totals(
        cells_df,
        "taxon",
        "reaction",
        "sample",
        tile_items=3,
        cells_per_task=cells_per_task,
    )

    matched_pairs = (
        (a, b)
        for a, b in product(cells, cells)
        if a[:2] == b[:2] and None not in (a[3], b[4])
    )
    terms_by_pair = group_by_key(
        ((a[2], b[2]), (a[0], a[3] * b[4])) for a, b in matched_pairs if a != b
    )
    assert_same_rows(
        totals_df,
        [
            (*pair, sum(term for _, term in terms), len(dict(terms)))
            for pair, terms in terms_by_pair.items()
        ],
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(TooManyRowsError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "table")


def test_running_totals_accumulate_across_partitions(spark):
    rows = [(None if n % 3 else "rare", n, n % 7) for n in range(3000)]
    with with_settings(spark, CLUSTER_LIKE_CONFIG):
        actual = to_tuples(
            ranking.with_running_totals(
                create_df(spark, "k string, n long, v long", rows),
                "k",
                ["n"],
                total="v",
            )
        )
    groups = group_by_key((row[0], row) for row in rows).values()
    assert_same_rows(
        actual,
        [
            (*row, t)
            for group in groups
            for row, t in zip(group, accumulate(v for *_, v in group))
        ],
    )


def test_partition_count_scales_with_input_size(spark):
    small_df, large_df = (
        materialize(spark.range(n).select(xxhash64("id").alias("k")))
        for n in (10, 200_000)
    )
    with with_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        assert (
            estimate_partition_count(small_df.distinct()) == 4
            and estimate_partition_count(large_df.distinct()) > 90
        )


def test_cleans_up_obsolete_intermediate_tables(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    state = IterationState("state")
    initial_entries = set(os.listdir(checkpoint_dir))

    def build():
        (df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: None
        )[:1]
        for _ in range(3):
            df = state.advance(df.withColumn("id", col("id") * 2))
        assert len(set(os.listdir(checkpoint_dir)) - initial_entries) == 2
        return df

    assert_same_rows(
        materialize_with_cleanup(spark, build, "result"), [(0,), (8,), (16,)]
    )
    assert [
        name.partition("-")[0]
        for name in set(os.listdir(checkpoint_dir)) - initial_entries
    ] == ["result"]
