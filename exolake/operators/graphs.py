"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory, so losing an executor recomputes at
most one iteration.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.operators.joins import skew_join
from exolake.storage.scratch import materialize

# A task contracts at most this many Arrow batches of edges at a time, which bounds its memory.
_BATCHES_PER_CHUNK = 50


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to its terminal `target`, with a `hops` count and an `endless` flag.

    `edges` must have one non-null `target` per `source`. Pointer jumping doubles the distance
    covered in each iteration. A chain that reaches a cycle is flagged `endless`, and its target and
    hops are null.
    """
    non_terminal_nodes = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("goes_on")
    )
    paths = edges.join(non_terminal_nodes, "target", "left").select(
        "source",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.isnull("goes_on").alias("ended"),
    )
    paths = materialize(paths, "walks")
    # Each iteration resolves at least the shortest unresolved acyclic path, so an unchanged count
    # means that all remaining paths lead into cycles.
    prev_unresolved_count = None
    while (unresolved_count := paths.where(~F.col("ended")).count()) not in (
        0,
        prev_unresolved_count,
    ):
        paths = materialize(_pointer_jump(paths), "walks")
        prev_unresolved_count = unresolved_count
    is_resolved = F.col("ended")
    return paths.select(
        "source",
        F.when(is_resolved, F.col("target")).alias("target"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
        (~is_resolved).alias("endless"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges between names `a` and `b`.

    A component is identified by one of its nodes, not necessarily the smallest. This uses
    randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges every node
    into its lowest-ranked neighbour under a new random order, which shrinks any graph by a constant
    factor. Tasks first contract their local edges, and the edges of a high-degree node are never
    shuffled into a single partition.
    """
    contractions = []
    for seed in count():
        ranked_edges = edges.distinct().withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in ("a", "b")
            }
        )
        local_roots = ranked_edges.mapInPandas(
            _contract_local_components, "node string, root string, root_rank long"
        )
        local_roots = materialize(local_roots, "components")
        if contractions and local_roots.isEmpty():
            break
        min_rank_root = F.min(F.struct("root_rank", "root"))["root"]
        contraction = local_roots.groupBy("node").agg(min_rank_root.alias("component"))
        contractions.append(contraction)
        partly_relabeled = skew_join(local_roots, contraction.toDF("node", "a"), "node")
        relabeled_edges = skew_join(
            partly_relabeled, contraction.toDF("root", "b"), "root"
        )
        edges = relabeled_edges.where(F.col("a") != F.col("b")).select("a", "b")

    components = contractions.pop()
    for prev_contraction in reversed(contractions):
        components = skew_join(
            prev_contraction, components.toDF("component", "later"), "component"
        )
        components = components.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _pointer_jump(paths: DataFrame) -> DataFrame:
    successor_paths = paths.toDF(
        "target", "onward_target", "onward_hops", "onward_ended"
    )
    extended_paths = (
        paths.where(~F.col("ended"))
        .join(successor_paths, "target")
        .select(
            "source",
            "onward_target",
            F.col("hops") + F.col("onward_hops"),
            "onward_ended",
        )
    )
    return paths.where("ended").union(extended_paths)


def _contract_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable within its chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
        rank_order = np.argsort(ranks)
        node_ids = np.empty(len(endpoints), dtype=np.int64)
        node_ids[rank_order], nodes = pd.factorize(endpoints[rank_order])
        node_ranks = np.empty(len(nodes), dtype=np.int64)
        node_ranks[node_ids] = ranks
        roots = _find_component_roots(len(nodes), *np.split(node_ids, 2))
        yield pd.DataFrame(
            {"node": nodes, "root": nodes[roots], "root_rank": node_ranks[roots]}
        )


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
