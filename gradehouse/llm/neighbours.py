"""Nearest-neighbour search by cosine similarity, with a vantage-point tree per shard.

A small tree, built from a sample and broadcast, partitions the space into cells. Each cell is one
shard, or several if it is large. A query searches its own cell first. Those results are then used
to prune the other cells, by the same triangle inequality as within a tree.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.llm.frames import bounded_sample, repartition_and_group
from gradehouse.llm.vantage_tree import VantagePointTree, Vectors, build_tree, search
from gradehouse.operators.skew import lookup_table
from gradehouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_table,
)

# Approximate limit on vector components in an index shard, a query block or the sample.
MAX_TILE_VALUES = 4 * 1024 * 1024

# A table that fits in one shard is still split into a few cells if each justifies a task.
FEW_CELLS = 8
MIN_CELL_ROWS = 200
SAMPLE_ROWS_PER_CELL = 32

# Query batch size for tree traversal, in total vector components.
_TRAVERSAL_BATCH_VALUES = 128 * 1024

_CELL_KEYS = ["dim", "cell"]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded nearest-neighbour index.

    Attributes:
        cells: One routing tree per vector dimension, whose leaves are the cells.
        n_shards: The number of ``shards`` in each cell.
        slots: The per-shard trees, with a row for each distinct vector and its ``ids``.
    """

    cells: Broadcast
    n_shards: DataFrame
    slots: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_values: int = MAX_TILE_VALUES,
) -> VectorIndex:
    """Index all valid vectors, deriving cells from a sample of at most ``tile_values`` components.

    Skips rows with a null id and vectors that are null, empty, all zero or contain a null or
    non-finite component. Ids are deduplicated, keeping the smallest vector. Cells are sharded by id
    hash, so duplicate vectors cause no skew; within a shard they share a slot. Other columns are
    ignored, and empty input gives an empty index.
    """
    valid_df, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors, id_col, vector_col),
        n_rows=F.count("*"),
        n_values=F.coalesce(F.sum("dim"), F.lit(0)),
        longest=F.coalesce(F.max("dim"), F.lit(1)),
    )
    min_cells = min(metrics["n_rows"] // MIN_CELL_ROWS, FEW_CELLS)
    n_cells = max(math.ceil(metrics["n_values"] / tile_values), min_cells)
    n_sampled = min(n_cells * SAMPLE_ROWS_PER_CELL, tile_values // metrics["longest"])
    sample = bounded_sample(valid_df, n_sampled).toArrow()
    cells = vectors.sparkSession.sparkContext.broadcast(
        {
            dim: tuple(
                build_tree(Vectors(dim_rows["vector"]).unit, SAMPLE_ROWS_PER_CELL)[1]
            )
            for dim, dim_rows in _split_by_dimension(sample)
        }
    )

    routed_df = materialize(_route_to_cells(valid_df, cells))
    n_shards = _count_tiles_per_cell(routed_df, tile_values, "shards")
    sharded_df = routed_df.join(n_shards, _CELL_KEYS).withColumn(
        "shard", _assign_tile("shards")
    )
    columns = "dim int, cell long, shard long, slot long, ids array<long>, radius double, vector"
    schema = f"{columns} {dict(valid_df.dtypes)['vector']}"
    slots = repartition_and_group(sharded_df, *_CELL_KEYS, "shard").applyInArrow(
        _build_shard, schema
    )
    return VectorIndex(cells, n_shards, scratch_table(slots))


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    factor: float = 2.0,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    tile_values: int = MAX_TILE_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A cell or branch is pruned unless it could contain a vector ``factor`` times closer than the
    current k-th neighbour. A factor of 1 gives an exact search. Larger factors are faster, and each
    result is at most ``factor`` times as distant as the true neighbour of the same rank. Scores are
    always exact double-precision cosine similarities, and ties go to the smaller id.

    Queries are filtered as in ``build_index``. They are compared only with vectors of the same
    dimension, and return fewer than ``k`` rows, possibly none, if there are not enough of those.
    """
    if k < 1 or factor < 1:
        raise ValueError("Both k and the pruning factor must be at least 1")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k + exclude_self, factor)

    def search_cells(routed_df: DataFrame) -> DataFrame:
        """Search every (shard, query block) pair within each cell as a separate cogroup."""
        n_blocks = _count_tiles_per_cell(routed_df, tile_values, "blocks")
        tile_keys = [*_CELL_KEYS, "shard", "block"]
        shards = index.slots.join(n_blocks, _CELL_KEYS).withColumn(
            "block", _explode_tiles("blocks")
        )
        blocks = (
            routed_df.join(n_blocks, _CELL_KEYS)
            .withColumn("block", _assign_tile("blocks"))
            .drop("blocks")
        )
        blocks = blocks.join(index.n_shards, _CELL_KEYS).withColumn(
            "shard", _explode_tiles("shards")
        )
        matches = (
            repartition_and_group(shards, *tile_keys)
            .cogroup(repartition_and_group(blocks, *tile_keys))
            .applyInArrow(search_tile, "query_id long, ids array<long>, score double")
            .select("query_id", F.explode("ids").alias("vec_id"), "score")
        )
        return (
            matches.filter(F.col("vec_id") != F.col("query_id"))
            if exclude_self
            else matches
        )

    routed_queries = materialize(
        _route_to_cells(_filter_valid_vectors(queries, id_col, vector_col), index.cells)
    )
    initial_top_k = scratch_table(
        _select_top_k(
            search_cells(routed_queries.withColumn("bar", F.lit(-math.inf))), k
        )
    )
    thresholds = (
        initial_top_k.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "bar")
    )
    bounded_queries = routed_queries.withColumnRenamed("cell", "home").join(
        thresholds, "id", "left"
    )
    # Without a k-th neighbour there is no pruning threshold, so the search radius is unbounded.
    bounded_queries = bounded_queries.fillna(-math.inf, "bar")
    cross_cell_queries = _route_to_cells(bounded_queries, index.cells, factor).filter(
        F.col("cell") != F.col("home")
    )
    return _select_top_k(
        initial_top_k.drop("rank").union(search_cells(materialize(cross_cell_queries))),
        k,
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in ``approx_df``, or 1 if none exist."""
    keys = ["query_id", "vec_id"]
    hits = exact_df.select(keys).join(
        approx_df.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    # Keeping float32 halves storage and shuffle size; tasks upcast before computing.
    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    typed_df = df.select(F.col(id_col).cast("long"), vector).toDF("id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    deduped_df = (
        typed_df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    return deduped_df.withColumn("dim", F.size("vector"))


def _route_to_cells(
    df: DataFrame, cells: Broadcast, factor: float | None = None
) -> DataFrame:
    """Route each row to its own ``cell``.

    If ``factor`` is set, route it to every cell that could beat its score threshold (``bar``).
    """

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, dim_rows in _split_by_dimension(pa.table(batch)):
                tree = VantagePointTree(*cells.value.get(dim, (0, {})))
                thresholds = dim_rows["bar"].to_numpy() if factor else None
                unit_vectors = Vectors(dim_rows["vector"]).unit
                for low, _, active, _ in tree.descend(
                    unit_vectors, thresholds, factor or 1
                ):
                    if low not in tree.splits:
                        cell = pa.repeat(low, len(active))
                        yield from dim_rows.take(active).append_column(
                            "cell", cell
                        ).to_batches()

    return df.mapInArrow(route, df.withColumn("cell", F.lit(0).cast("long")).schema)


def _split_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for dim in pc.unique(table["dim"]).to_pylist():
        yield dim, table.filter(pc.equal(table["dim"], dim))


def _count_tiles_per_cell(df: DataFrame, tile_values: int, count_col: str) -> DataFrame:
    return lookup_table(
        df.groupBy(*_CELL_KEYS).agg(F.ceil(F.sum("dim") / tile_values).alias(count_col))
    )


def _assign_tile(count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count_col))


def _explode_tiles(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    vectors = Vectors(shard["vector"])
    vector_bytes = vectors.scaled.view(f"V{vectors.scaled[0].nbytes}").ravel()
    _, first_indices, inverse = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    ids = pa.ListArray.from_arrays(
        np.cumsum([0, *np.bincount(inverse)], dtype=np.int32),
        shard["id"].to_numpy()[np.argsort(inverse, kind="stable")],
    )
    order, tree = build_tree(vectors.unit[first_indices])
    radii = {slot: radius for slot, (_, radius) in tree.splits.items()}
    return (
        shard.select([*_CELL_KEYS, "shard", "vector"])
        .take(first_indices[order])
        .append_column("slot", pa.array(np.arange(tree.n_slots)))
        .append_column("ids", ids.take(order))
        .append_column(
            "radius", pa.array(map(radii.get, range(tree.n_slots)), pa.float64())
        )
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, factor: float) -> pa.Table:
    """Return the top ``k`` slots for each query, each with its ``k`` smallest ids."""
    matches = [_MATCH_SCHEMA.empty_table()]
    if shard.num_rows == 0:
        return matches[0]
    shard = shard.sort_by("slot")
    ids = pc.list_slice(shard["ids"].combine_chunks(), 0, k)
    first_ids = pc.list_element(ids, 0).to_numpy()
    points = Vectors(shard["vector"])
    radii = shard["radius"].to_numpy()
    inner_nodes = np.flatnonzero(~np.isnan(radii)).tolist()
    tree = VantagePointTree(
        len(radii), {slot: (points.unit[slot], radii[slot]) for slot in inner_nodes}
    )

    batch_size = max(_TRAVERSAL_BATCH_VALUES // points.unit.shape[1], 1)
    for offset in range(0, block.num_rows, batch_size):
        batch = block.slice(offset, batch_size)
        queries = Vectors(batch["vector"])
        thresholds = batch["bar"].to_numpy()
        query, slot, score = search(
            tree, points, first_ids, queries, thresholds, k, factor
        )
        matches.append(
            pa.table(
                [batch["id"].take(query), ids.take(slot), score], schema=_MATCH_SCHEMA
            )
        )
    return pa.concat_tables(matches)
