"""Connected components and PageRank over edge tables.

Both use distributed joins while the graph is large. Once the edge count fits in a single task, that task finishes
the computation in memory, which avoids running dozens of stages over a few kilobytes.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from commensa.functions.numbers import sum_where
from commensa.scaling.joins import (
    with_match_flag,
    lookup_join,
    with_group_aggregates,
    with_share,
)
from commensa.schemas import DOUBLE, make_schema
from commensa.scratch import IterationState, materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node of the ``(src, dst)`` edges, using the minimum node as component ID.

    Each iteration merges every node into the neighbour (or itself) with the lowest hash. This removes a constant
    fraction of the nodes regardless of topology, so even a long chain needs only a logarithmic number of iterations.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    parent_mappings = []
    for seed in itertools.count():
        parents = materialize(_choose_parents(edges, seed), "parents")
        parent_mappings.append(parents)
        edges = materialize(_contract_edges(edges, parents), "edges")
        if edges.count() <= edges_per_task:
            break

    roots = _components_in_task(edges)
    for parents in reversed(parent_mappings):
        joined = lookup_join(
            parents, roots.withColumnRenamed("node", "parent"), "parent"
        )
        roots = joined.select("node", coalesce("root", "parent").alias("root"))
    return with_group_aggregates(
        materialize(roots, "roots"), "root", component=F.min("node")
    ).drop("root")


def local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node ID in each node's connected component. Node IDs are zero-based."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def candidate(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("src", "dst")).alias("node"),
        least(candidate("src"), candidate("dst")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), endpoint
        )
    return (
        edges.where(col("src_parent") != col("dst_parent"))
        .select(
            least("src_parent", "dst_parent").alias("src"),
            greatest("src_parent", "dst_parent").alias("dst"),
        )
        .distinct()
    )


def _factorize_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, pd.Index]:
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
    return codes[: len(edges)], codes[len(edges) :], nodes


def _components_in_task(edges: DataFrame) -> DataFrame:
    def label_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        src, dst, nodes = _factorize_nodes(edges_pdf)
        return pd.DataFrame(
            {"node": nodes, "root": nodes[local_components(src, dst, len(nodes))]}
        )

    node_type = edges.schema["src"].dataType
    return edges.groupBy().applyInPandas(
        label_components, make_schema(node=node_type, root=node_type)
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 1e-5,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(node, score)`` for ``(src, dst, weight)`` edges, each within ``relative_error`` of the fixed point.

    A node distributes its score over its outgoing edges by weight. Dangling nodes distribute theirs over all nodes.
    """
    edges = materialize(
        with_share(edges, "src", "weight", "share").select("src", "dst", "share"),
        "edges",
    )
    if edges.count() <= edges_per_task:
        return _page_rank_in_task(edges, damping, relative_error)
    return _page_rank_by_joins(edges, damping, relative_error)


def _convergence_criteria(
    n_nodes: int, damping: float, relative_error: float
) -> tuple[float, int]:
    """Return the L1 tolerance that satisfies ``relative_error`` and the iteration count guaranteed to reach it."""
    min_score = (1 - damping) / n_nodes
    tolerance = relative_error * min_score * (1 - damping)
    return tolerance, math.ceil(math.log(tolerance / 2, damping))


def _page_rank_in_task(
    edges: DataFrame, damping: float, relative_error: float
) -> DataFrame:
    def compute_scores(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        src, dst, nodes = _factorize_nodes(edges_pdf)
        tolerance, max_iterations = _convergence_criteria(
            len(nodes), damping, relative_error
        )
        share = edges_pdf["share"].to_numpy()
        score = np.full(len(nodes), 1 / len(nodes))
        for _ in range(max_iterations):
            contributions = damping * np.bincount(dst, score[src] * share, len(nodes))
            previous_score = score
            score = contributions + (1 - contributions.sum()) / len(nodes)
            if np.abs(score - previous_score).sum() <= tolerance:
                break
        return pd.DataFrame({"node": nodes, "score": score})

    return edges.groupBy().applyInPandas(
        compute_scores, make_schema(node=edges.schema["src"].dataType, score=DOUBLE)
    )


def _page_rank_by_joins(
    edges: DataFrame, damping: float, relative_error: float
) -> DataFrame:
    endpoints = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    nodes = materialize(
        with_match_flag(
            endpoints, edges.select(col("src").alias("node")), "node", "passes"
        ),
        "nodes",
    )
    n_nodes, n_non_dangling = nodes.agg(count("*"), count_if("passes")).first()
    tolerance, max_iterations = _convergence_criteria(n_nodes, damping, relative_error)

    scores = nodes.withColumn("score", lit(1 / n_nodes))
    non_dangling_mass = n_non_dangling / n_nodes
    state = IterationState("scores")
    for _ in range(max_iterations):
        contributions = (
            lookup_join(edges, scores.select(col("node").alias("src"), "score"), "src")
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(col("score") * col("share")).alias("received"))
        )
        score = (
            damping * coalesce("received", lit(0.0))
            + (1 - damping * non_dangling_mass) / n_nodes
        )
        updated_scores = lookup_join(scores, contributions, "node").select(
            "node",
            "passes",
            score.alias("score"),
            F.abs(score - col("score")).alias("change"),
        )
        scores = state.advance(updated_scores)
        total_change, non_dangling_mass = scores.agg(
            F.sum("change"), sum_where("passes", "score")
        ).first()
        if total_change <= tolerance:
            break
    return scores.select("node", "score")
