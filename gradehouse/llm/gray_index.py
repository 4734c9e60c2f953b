"""Hamming-distance matching of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share many bits. Each index node stores, as a mask and
a pattern, the bits common to all fingerprints in its subtree that no ancestor already stores. A
search accumulates a probe's Hamming distance while descending and prunes a subtree as soon as it
exceeds the threshold (Tang et al., EDBT 2015). There are no false negatives.

The index has two tiers. Fingerprints are range-partitioned by Gray order into equal-sized shards,
regardless of their distribution. The upper levels are broadcast and route each probe to the few
shards that it can match; the lower levels are built by the task that searches a shard.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gradehouse.llm.frames import repartition_and_group
from gradehouse.operators.components import union_sets
from gradehouse.operators.numbering import number_rows
from gradehouse.operators.skew import lookup_table
from gradehouse.sources.scratch import scratch_table

FAN_OUT = 4

# The upper bound caps the broadcast levels at about 22 MB (16 bytes per node).
MIN_SHARDS = 16
MAX_SHARDS = 2**20

# Approximate limit on probes per task, as a multiple of the target shard size.
PROBES_PER_MEMBER = 16

# Limits on (probe, node) pairs per search step and on edges buffered before a union-find merge.
_MAX_FRONTIER_SIZE = 16_384
_MAX_BUFFERED_EDGES = 1_000_000

# One index level: masks and patterns (one row per parent) and the node count.
Level = tuple[np.ndarray, np.ndarray, int]


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit code in the reflected Gray sequence, which is cyclic."""
    return F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = 250_000
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the components of matches within ``max_distance`` bits.

    ``fingerprints`` must have one column of distinct values and is read more than once. Each task
    emits only a spanning forest of its matches, so large near-duplicate clusters yield few edges.
    """
    codes = fingerprints.toDF("code")
    n_codes = codes.count()
    n_shards = min(max(math.ceil(n_codes / shard_rows), MIN_SHARDS), MAX_SHARDS)
    shard_size = max(math.ceil(n_codes / n_shards), 1)
    ranked_df = number_rows(
        codes.withColumn("rank", gray_rank(F.col("code"))), ["rank"]
    )
    sharded_df = ranked_df.selectExpr(
        f"(position - 1) div {shard_size} AS shard", "code", "rank"
    )

    probes = scratch_table(_route_to_shards(sharded_df, max_distance))
    n_salts = F.ceil(F.count("*") / (PROBES_PER_MEMBER * shard_rows)).alias("lanes")
    salt_counts = lookup_table(probes.groupBy("shard").agg(n_salts))
    probe_salt = F.pmod(F.xxhash64("code"), F.col("lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))

    def salt_and_group(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = df.join(salt_counts, "shard").withColumn("lane", salt).drop("lanes")
        return repartition_and_group(salted_df, "shard", "lane")

    def search_shard(shard_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        leaves = shard_table.sort_by("rank")["code"].to_numpy()
        return _build_spanning_forest(
            leaves, probe_table["code"].to_numpy(), max_distance
        )

    cogrouped = salt_and_group(sharded_df, all_salts).cogroup(
        salt_and_group(probes, probe_salt)
    )
    return cogrouped.applyInArrow(search_shard, "a long, b long")


def build_levels(masks: np.ndarray, patterns: np.ndarray) -> list[Level]:
    """Build the levels, root first, from Gray-ordered leaves. ``masks`` marks their known bits."""
    masks, patterns = masks.view(np.uint64), patterns.view(np.uint64)
    levels = []
    while (size := len(patterns)) > 1:
        masks, patterns = (
            np.pad(values, (0, -size % FAN_OUT), "edge").reshape(-1, FAN_OUT)
            for values in (masks, patterns)
        )
        shared_bits = np.bitwise_and.reduce(
            masks & ~(patterns ^ patterns[:, :1]), axis=1
        )
        levels.append((masks & ~shared_bits[:, None], patterns, size))
        masks, patterns = shared_bits, patterns[:, 0]
    return [(masks[None, :], patterns[None, :], size), *reversed(levels)]


def search(
    levels: list[Level], probes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe and leaf indices for all pairs within ``max_distance`` bits."""
    probes = probes.view(np.uint64)
    root_nodes = np.zeros(len(probes), np.intp)
    stack = [(0, np.arange(len(probes)), root_nodes, root_nodes.astype(np.uint8))]
    while stack:
        depth, probe, parent, distance = stack.pop()
        if len(probe) > _MAX_FRONTIER_SIZE:
            stack.append(
                (
                    depth,
                    probe[_MAX_FRONTIER_SIZE:],
                    parent[_MAX_FRONTIER_SIZE:],
                    distance[_MAX_FRONTIER_SIZE:],
                )
            )
            probe = probe[:_MAX_FRONTIER_SIZE]
            parent = parent[:_MAX_FRONTIER_SIZE]
            distance = distance[:_MAX_FRONTIER_SIZE]
        masks, patterns, size = levels[depth]
        diff_bits = (
            probes.take(probe)[:, None] ^ patterns.take(parent, 0)
        ) & masks.take(parent, 0)
        distance = distance[:, None] + np.bitwise_count(diff_bits)
        row, child = np.nonzero(distance <= max_distance)
        node = parent.take(row) * FAN_OUT + child
        row, child, node = (values[node < size] for values in (row, child, node))
        if depth + 1 == len(levels):
            yield probe.take(row), node
        elif len(row):
            stack.append((depth + 1, probe.take(row), node, distance[row, child]))


def _route_to_shards(sharded_df: DataFrame, max_distance: int) -> DataFrame:
    """Use the upper levels to pair each fingerprint with its candidate shards, up to its own."""
    shared_bits = F.bitwise_not(F.bit_and("code").bitwiseXOR(F.bit_or("code")))
    summaries = sharded_df.groupBy("shard").agg(
        shared_bits.alias("mask"), F.min("code").alias("pattern")
    )
    shards = summaries.toArrow().sort_by("shard")
    upper_levels_bc = sharded_df.sparkSession.sparkContext.broadcast(
        build_levels(shards["mask"].to_numpy(), shards["pattern"].to_numpy())
    )

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy()
            source_shards = batch["shard"].to_numpy()
            for probe, shard in search(upper_levels_bc.value, codes, max_distance):
                keep = shard <= source_shards.take(probe)
                yield pa.record_batch(
                    {"shard": shard[keep], "code": codes.take(probe[keep])}
                )

    return sharded_df.select("shard", "code").mapInArrow(route, "shard long, code long")


def _build_spanning_forest(
    leaves: np.ndarray, probes: np.ndarray, max_distance: int
) -> pa.Table:
    codes, code_indices = np.unique(
        np.concatenate([leaves, probes]), return_inverse=True
    )
    root = np.arange(len(codes))
    edges, n_edges = [], 0
    for probe, leaf in search(
        build_levels(np.full_like(leaves, -1), leaves), probes, max_distance
    ):
        if n_edges > _MAX_BUFFERED_EDGES:
            union_sets(root, *np.hstack(edges))
            edges, n_edges = [], 0
        edges.append([code_indices.take(leaf), code_indices.take(len(leaves) + probe)])
        n_edges += len(leaf)
    if edges:
        union_sets(root, *np.hstack(edges))
    non_roots = np.flatnonzero(root != np.arange(len(codes)))
    return pa.table({"a": codes.take(non_roots), "b": codes.take(root.take(non_roots))})
