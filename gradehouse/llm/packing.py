"""Pack documents into training sequences using variable-sized best-fit decreasing bin packing.

Pieces are placed longest first, each into the open sequence with the tightest fit, regardless of
that sequence's length. If none has room, a sequence with the lowest cost per token is opened.
Finally, each sequence is downsized to the cheapest length that holds its contents (cf. Crainic
et al., 2011). Nothing is truncated, and only documents over the maximum length are split.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gradehouse.llm.frames import group_by_shard, null_to_empty

SHARD_BYTES = 8 * 1024 * 1024

# Estimated per-row overhead, added to the content size when sizing shards.
_ROW_BYTES = 128


def compute_sequence_costs(
    lengths: Iterable[int], overhead: float = 128.0, attention_scale: float = 32_768.0
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    Each sequence has a fixed ``overhead``, and attention doubles the cost of a token at a length of
    ``attention_scale``. Both short and very long sequences therefore have a high cost per token.
    """
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


DEFAULT_COSTS = compute_sequence_costs([512, 1024, 2048, 4096, 8192])


def pack_texts(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack texts into sequences, counting tokens by splitting on ASCII whitespace.

    ``costs`` maps each allowed length to its cost. Returns one row per sequence: ``sequence_id``,
    ``capacity``, ``n_tokens``, ``pieces`` and their ``doc_ids``. Each piece has a ``doc_id``, a
    ``start`` token offset, ``n_tokens`` and ``content``. Concatenating a document's pieces in
    ``start`` order reproduces its text exactly.

    Pieces are hash-partitioned into independently packed shards of about ``shard_bytes``, so the
    texts are shuffled once and the result is deterministic. The same hash breaks ties between
    pieces of equal length. A null or empty text becomes a zero-token piece, null ids are preserved,
    and duplicate rows are packed once per occurrence. Other columns are ignored, and empty input
    produces no sequences.
    """
    max_length = _max_sequence_length(costs)
    texts = docs.select(id_col, null_to_empty(text_col)).toDF("doc_id", "content")
    texts, n_shards = _plan_shards(texts, F.octet_length("content"), shard_bytes)
    with_counts = texts.withColumn("total", F.regexp_count("content", F.lit(r"\S+")))
    chunks = F.regexp_extract_all(
        "content", F.lit(rf"\s*+(?:\S++\s*+){{1,{max_length}}}+"), 0
    )
    split_expr = F.when(F.col("total") > max_length, chunks).otherwise(
        F.array("content")
    )
    return _pack(with_counts, split_expr, costs, n_shards)


def pack_tokens(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    id_col: str = "doc_id",
    tokens_col: str = "ids",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack arrays of token ids in the same way as ``pack_texts``. Null arrays count as empty."""
    max_length = _max_sequence_length(costs)
    tokens = docs.select(id_col, F.coalesce(tokens_col, F.array())).toDF(
        "doc_id", "content"
    )
    tokens, n_shards = _plan_shards(
        tokens, 8 * F.size("content").cast("long"), shard_bytes
    )
    with_counts = tokens.withColumn("total", F.size("content"))
    starts = F.sequence(F.lit(1), F.greatest("total", F.lit(1)), F.lit(max_length))
    split_expr = F.transform(
        starts, lambda start: F.slice("content", start, max_length)
    )
    return _pack(with_counts, split_expr, costs, n_shards)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order and return each piece's bin and each bin's final capacity."""
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    assignments, loads = [], []
    for length in lengths:
        best_fit_index = bisect.bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            bin_id = len(loads)
            free_space = next(size for size in by_unit_cost if size >= length)
            loads.append(0)
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
        loads[bin_id] += length
        assignments.append(bin_id)
    return assignments, [
        next(size for size in by_cost if size >= load) for load in loads
    ]


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    return max(costs)


def _plan_shards(
    docs: DataFrame, content_bytes: Column, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the documents, with a ``copy`` number to distinguish duplicates, and the shard count."""
    n_bytes, n_rows, n_distinct = docs.agg(
        F.coalesce(F.sum(content_bytes + _ROW_BYTES), F.lit(1)),
        F.count("*"),
        F.count_distinct(F.xxhash64("doc_id", "content")),
    ).first()
    if n_distinct == n_rows:
        numbered_docs = docs.withColumn("copy", F.lit(1).cast("long"))
    else:
        copy_number = F.explode(F.sequence(F.lit(1), "count")).alias("copy")
        numbered_docs = (
            docs.groupBy("doc_id", "content")
            .count()
            .select("doc_id", "content", copy_number)
        )
    return numbered_docs, math.ceil(n_bytes / shard_bytes)


def _pack(
    docs: DataFrame, split_expr: Column, costs: Mapping[int, float], n_shards: int
) -> DataFrame:
    max_length = max(costs)
    parts = docs.select(
        "doc_id", "copy", "total", F.posexplode(split_expr).alias("part", "content")
    )
    start = F.col("part") * max_length
    pieces = parts.select(
        F.xxhash64("doc_id", "copy", "part", "content").alias("draw"),
        "doc_id",
        start.alias("start"),
        F.least(F.col("total") - start, F.lit(max_length)).alias("n_tokens"),
        "content",
    )
    schema = StructType.fromDDL("sequence_id long, capacity int, n_tokens int")
    schema.add("pieces", ArrayType(pieces.drop("draw").schema.toNullable()))
    packed = group_by_shard(pieces, n_shards).applyInArrow(
        lambda shard: _pack_shard(shard, costs), schema
    )
    return packed.withColumn("doc_ids", F.col("pieces.doc_id"))


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    lengths = pieces["n_tokens"].to_numpy()
    packing_order = np.lexsort((pieces["draw"].to_numpy(), -lengths))
    assignments, capacities = pack_best_fit(lengths[packing_order].tolist(), costs)
    sequence_order = packing_order[np.argsort(assignments, kind="stable")]
    offsets = np.cumsum([0, *np.bincount(assignments)], dtype=np.int32)
    fields = pieces.drop_columns(["draw", "shard"]).take(sequence_order)
    piece_structs = pa.StructArray.from_arrays(
        [f.combine_chunks() for f in fields], fields.column_names
    )
    return pa.table(
        {
            "sequence_id": (pieces["shard"][0].as_py() << 32)
            + np.arange(len(capacities)),
            "capacity": pa.array(capacities, pa.int32()),
            "n_tokens": np.add.reduceat(
                lengths[sequence_order], offsets[:-1], dtype=np.int32
            ),
            "pieces": pa.ListArray.from_arrays(offsets, piece_structs),
        }
    )
