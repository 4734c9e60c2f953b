"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.skew import salted_lookup
from gradehouse.sources.scratch import materialize_with_metrics, scratch_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges a task processes at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 100

# Target size when coalescing small partitions: larger partitions contract more per iteration.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Each iteration merges every node into the lowest-hashed node reachable through a task's local
    edges. This shrinks any graph, even a long chain, by a constant fraction, so the number of
    iterations is logarithmic in the graph size. A high-degree node's edges are never gathered in
    one task: its representative is chosen by aggregation, and they are relabelled by salted joins.
    """
    mappings = []
    while True:
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        unique_edges = (
            edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )
        edges, metrics = materialize_with_metrics(unique_edges, n_edges=F.count("*"))
        if metrics["n_edges"] == 0:
            break
        coalesced = edges.coalesce(math.ceil(metrics["n_edges"] / EDGES_PER_TASK))
        mappings.append(
            scratch_table(_select_representatives(coalesced, seed=len(mappings)))
        )
        for endpoint in ("a", "b"):
            joined = salted_lookup(
                edges, mappings[-1].toDF(endpoint, "leader"), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = salted_lookup(mapping, labels.toDF("leader", "component"), "leader")
        labels = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place; each set's ``root`` is its minimum."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root[:] = root[root]


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"rank_{col}": F.xxhash64(F.lit(seed), col) for col in ("a", "b")}
    )
    candidates = ranked.mapInPandas(
        _find_local_representatives, edges.toDF("node", "leader").schema
    )
    representative = F.min_by(
        "leader", F.struct(F.xxhash64(F.lit(seed), "leader"), "leader")
    )
    return candidates.groupBy("node").agg(representative.alias("leader"))


def _find_local_representatives(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node connected to it within each chunk of edges."""
    for chunk in itertools.batched(batches, BATCHES_PER_CHUNK):
        edges = pd.concat(chunk)
        rank_order = np.argsort(np.concatenate([edges.rank_a, edges.rank_b]))
        nodes = pd.Index(pd.unique(np.concatenate([edges.a, edges.b])[rank_order]))
        a = nodes.get_indexer(edges.a)
        b = nodes.get_indexer(edges.b)
        root = np.arange(len(nodes))
        union_sets(root, a, b)
        yield pd.DataFrame({"node": nodes, "leader": nodes[root]})
