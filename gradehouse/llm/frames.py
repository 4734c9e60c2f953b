"""DataFrame transformations shared by several operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gradehouse.operators.skew import (
    fits_broadcast,
    lookup_table_with_metrics,
    num_shuffle_partitions,
)

_HASH_RANGE = 2**48
_MANY_TASKS = 32_768


def null_to_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``. An explicit partition count stops AQE coalescing small, costly groups."""
    return df.repartition(num_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by a ``shard`` derived from the ``draw`` hash, spreading shards evenly across tasks."""
    sharded_df = df.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    n_tasks = min(n_shards, max(num_shuffle_partitions(df.sparkSession), _MANY_TASKS))
    return sharded_df.repartitionById(n_tasks, "shard").groupBy("shard")


def split_duplicate_candidates(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows guaranteed to be unique on ``columns`` and potential duplicates.

    Only row hashes are shuffled. If the duplicate hashes are too large to broadcast, every row is
    treated as a potential duplicate.
    """
    key_hash = F.xxhash64(*columns)
    counts = df.groupBy(key_hash.alias("_mark")).count()
    dup_hashes, metrics = lookup_table_with_metrics(
        counts.filter("count > 1").select("_mark")
    )
    if metrics["n_rows"] == 0:
        return df, df.limit(0)
    if not fits_broadcast(metrics["n_bytes"]):
        return df.limit(0), df
    join_cond = key_hash == F.col("_mark")
    return df.join(dup_hashes, join_cond, "left_anti"), df.join(
        dup_hashes, join_cond, "left_semi"
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each value of the struct ``key`` in ``keys_df``.

    Struct equality is null-safe on fields, so rows with a null id also match.
    """
    # A nullability mismatch would make the join cast its key and trigger another shuffle.
    key = key.cast(keys_df.schema[0].dataType.simpleString())
    deduped_df = docs.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduped_df.join(keys_df.toDF("key"), "key", "left_semi").select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows.

    Each task filters its rows before the limit, so the shuffle is not much larger than the sample.
    """
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    return (
        df.filter(row_hash < fraction * _HASH_RANGE)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def train_averaged_weights(
    examples: DataFrame,
    train: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    n_shards: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train a linear model on each shard of the examples and average them (Mann et al., 2009).

    ``train`` receives one deterministically shuffled shard and returns the 64-bit keys and the
    values of its weights. The result has the same format, sorted by key.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        keys, weights = train(shard.sort_by("draw"))
        # The null-key row carries the example count, used to weight the shards in the average.
        return pa.table(
            {
                "key": pa.concat_arrays(
                    [pa.array(keys, pa.int64()), pa.nulls(1, pa.int64())]
                ),
                "weight": np.append(weights, 1.0) * shard.num_rows,
            }
        )

    row_hash = F.xxhash64(F.lit("shuffle"), *examples.columns)
    totals = (
        group_by_shard(examples.withColumn("draw", row_hash), n_shards)
        .applyInArrow(train_shard, "key long, weight double")
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    weights = totals["weight"].to_numpy()
    return totals["key"].drop_null().to_numpy(), weights[:-1] / weights[-1:]
