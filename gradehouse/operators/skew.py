"""Data skew utilities that keep a hot key from overloading a single task.

Aggregations already benefit from partial aggregation before the shuffle. This module covers the
remaining cases: ordered operations within a group, lookups on skewed keys, and many-to-many joins.
"""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gradehouse.sources.scratch import materialize, materialize_with_metrics

MAX_GROUP_ROWS_SETTING = "spark.gradehouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.gradehouse.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Broadcast thresholds, by compressed file size and by measured value size.
MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_VALUE_BYTES = 16 * 1024 * 1024

# Number of 64-bit words in a bitmap filter, sized so the words and their indexes fit a broadcast.
SIEVE_WORDS = MAX_BROADCAST_VALUE_BYTES // 16

# Number of similarly sized range buckets, and the approximate sample size for their boundaries.
STRETCHES = 32
STRETCH_SAMPLE = 1024

# Maximum number of salt buckets on each side of a skewed join key.
MAX_LANES = 4096

SLICE = "_slice"
CONTENDS = "_contends"


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks. It never affects results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's files are small enough to broadcast."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table is small; otherwise Spark picks the strategy."""
    return F.broadcast(table) if is_broadcastable(table) else table


def join_skewed(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows``, which may be skewed on ``key``, to a materialized table.

    A small table is broadcast. Otherwise rows are counted per key first, and hot keys are salted.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, [key], keep_unmatched=how == "left")


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for use in joins, adding a broadcast hint if it is small.

    Large tables benefit too: adaptive query execution (AQE) splits a hot key only when both join
    inputs are plain shuffles, not when one comes directly from an aggregation on the join key.
    """
    return lookup_table_with_metrics(rows)[0]


def lookup_table_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Build a ``lookup_table``, computing ``n_rows`` and any extra aggregates in the same pass."""
    row_bytes = F.lit(8 * len(rows.columns))
    for field in rows.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    table, metrics = materialize_with_metrics(
        rows,
        store,
        n_rows=F.count("*"),
        n_bytes=F.coalesce(F.sum(row_bytes), F.lit(0)),
        **aggregates,
    )
    return (
        F.broadcast(table) if fits_broadcast(metrics["n_bytes"]) else table
    ), metrics


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether a table's measured value size is within the broadcast threshold."""
    return n_bytes <= MAX_BROADCAST_VALUE_BYTES


def split_by_bitmap_filter(
    rows: DataFrame, build_side: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on ``key``.

    A bitmap of the hashed keys in the materialized ``build_side`` is broadcast, so ``rows`` is not
    shuffled. Only the possible matches need a shuffle for an exact join. More keys raise the false
    positive rate, but the bitmap size stays bounded.
    """
    bitmap, is_set = _build_bitmap_filter(rows, build_side, key)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def mark_max_candidates(
    rows: DataFrame, key: str, order_by: str, census: DataFrame | None = None
) -> DataFrame:
    """Add a ``CONTENDS`` flag marking rows that may hold the maximum ``order_by`` per ``key``.

    Every true maximum is flagged, along with a few false positives. Spark sorts a task's entire
    input to compute a string maximum, whereas a numeric maximum needs no sort. Values are therefore
    mapped to numbered range buckets, and a scan of the two columns finds each key's highest bucket.

    Bucket boundaries affect only how many rows can be pruned. They are sampled from ``rows``, or
    from ``census`` if given: a cheaper table with the same column. In a small table, all rows are
    flagged.
    """
    if is_broadcastable(rows):
        return rows.withColumn(CONTENDS, F.lit(True))
    values = (rows if census is None else census).select(order_by)
    fraction = STRETCH_SAMPLE / max(count_rows(values), STRETCH_SAMPLE)
    sample = sorted(value for (value,) in values.sample(fraction, 0).dropna().collect())
    step = len(sample) // STRETCHES + 1
    bucket = _range_bucket_index(F.col(order_by), sample[step::step])

    max_buckets = rows.groupBy(key).agg(F.xxhash64(key, F.max(bucket)).alias("_mark"))
    hashed = rows.withColumn("_mark", F.xxhash64(key, bucket))
    bitmap, is_set = _build_bitmap_filter(hashed, max_buckets, "_mark")
    is_candidate = F.isnotnull("_word").alias(CONTENDS)
    return hashed.join(bitmap, is_set, "left").select(*rows.columns, is_candidate)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum partition count that keeps the rows sorted per task bounded."""
    return math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def num_partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and keeps the rows sorted per task bounded."""
    return max(spark.sparkContext.defaultParallelism, min_partitions_for(spark, n_rows))


def count_rows(rows: DataFrame) -> int:
    """Count rows without a shuffle by summing per-task counts in an ``Observation``."""
    observation = Observation()
    observed = rows.select(F.lit(1)).observe(observation, F.count("*").alias("n_rows"))
    observed.write.format("noop").mode("append").save()
    return observation.get["n_rows"]


def salted_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join narrow, possibly skewed ``rows`` to a lookup table with one row per ``key``.

    Rows are salted with a hash of all their columns, and each lookup row is replicated only to the
    salt buckets its key uses. Nothing is broadcast, and ``rows`` is read twice.
    """
    salt = F.pmod(
        F.xxhash64(*rows.columns), F.lit(num_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.withColumn("_lane", salt)
    replicated_lookup = salted.select(key, "_lane").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_lane"], "left").drop("_lane")


def split_skewed_groups(
    rows: DataFrame, group_by: Sequence[str], census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by group size into ``(non_skewed, skewed)``, or ``(rows, None)`` without skew.

    Group sizes are computed from ``census`` if given: a cheaper table with at least as many rows in
    each group. Grouping columns must not be null.
    """
    group_sizes = (
        (rows if census is None else census).groupBy(*group_by).count().dropna()
    )
    oversized = group_sizes.filter(F.col("count") > max_group_rows(rows.sparkSession))
    hot_keys, metrics = lookup_table_with_metrics(oversized.select(*group_by))
    if metrics["n_rows"] == 0:
        return rows, None
    join_keys = list(group_by)
    return rows.join(hot_keys, join_keys, "left_anti"), rows.join(
        hot_keys, join_keys, "left_semi"
    )


def reduce_groups(
    rows: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``reduce_fn(rows)`` with skew handling. It must not combine rows across keys.

    Non-skewed rows are repartitioned by ``key`` into partitions of bounded size, so every step of
    ``reduce_fn`` reuses one shuffle and values repeated in adjacent rows compress well. Hot keys
    rely on Spark's partial aggregation before the shuffle. ``group_sizes`` can supply a precomputed
    ``count`` per key.
    """
    spark = rows.sparkSession
    group_sizes = rows.groupBy(key).count() if group_sizes is None else group_sizes
    hot_key = F.when(F.col("count") > max_group_rows(spark), F.struct(key)).alias(
        "_crowd"
    )
    hot_keys, metrics = lookup_table_with_metrics(
        group_sizes.groupBy(hot_key).agg(F.sum("count").alias("_size")),
        n_crowds=F.count("_crowd"),
        n_ordinary=F.coalesce(
            F.sum(F.when(F.isnull("_crowd"), F.col("_size"))), F.lit(0)
        ),
    )
    n_partitions = num_partitions_for(spark, metrics["n_ordinary"])
    if metrics["n_crowds"] == 0:
        return reduce_fn(rows.repartition(n_partitions, key))
    is_hot = F.struct(key) == F.col("_crowd")
    non_skewed = rows.join(hot_keys, is_hot, "left_anti").repartition(n_partitions, key)
    return reduce_fn(non_skewed).unionByName(
        reduce_fn(rows.join(hot_keys, is_hot, "left_semi"))
    )


def slice_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``SLICE`` id that splits each skewed group into task-sized ranges of ``order_by``.

    Slice ids increase with the sort order, and tied rows share a slice. Rows are deduplicated in
    every group, since a range boundary cannot separate identical rows.
    """
    non_skewed, skewed = split_skewed_groups(rows.distinct(), group_by, census=rows)
    unsplit = non_skewed.withColumn(SLICE, F.lit(0))
    if skewed is None:
        return unsplit
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    partitioned = skewed.repartitionByRange(*group_by, *order_by)
    return unsplit.unionByName(
        materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping tasks balanced when a key has many rows on both sides.

    AQE detects skew from a join's input size, so it misses keys with a large output. Such keys are
    salted on both sides, which splits their output into buckets of about ``max_group_rows`` rows.
    Set ``keep_unmatched`` for a left join. Both inputs are read twice.
    """
    spark = left.sparkSession
    how = "left" if keep_unmatched else "inner"
    salt_plan, metrics = lookup_table_with_metrics(
        _plan_salt_buckets(left, right, keys),
        n_crowds=F.count("_key"),
        size=F.sum("_size"),
    )
    if metrics["n_crowds"] == 0:
        return left.join(right, list(keys), how)

    join_keys = [*keys, "_left_lane", "_right_lane"]
    n_partitions = max(
        num_shuffle_partitions(spark), min_partitions_for(spark, metrics["size"])
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce(f"_{side}_lanes", F.lit(1)))
        other_salts = F.sequence(
            F.lit(0), F.coalesce(f"_{other_side}_lanes", F.lit(1)) - 1
        )
        return (
            rows.join(salt_plan, F.struct(*keys) == F.col("_key"), "left").select(
                *rows.columns,
                f"_{other_side}_lanes",
                salt.alias(f"_{side}_lane"),
                F.explode(other_salts).alias(f"_{other_side}_lane"),
            )
            # An explicit partition count stops AQE from coalescing small inputs into one partition.
            .repartition(n_partitions, *join_keys)
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), join_keys, how
    )
    if keep_unmatched:
        # A key with multiple right-side salt buckets has matches, even if one bucket is empty.
        is_matched = F.col("_left_lanes").isNotNull()
        joined = joined.filter(is_matched | (F.coalesce("_right_lanes", F.lit(1)) == 1))
    return joined.drop("_left_lane", "_right_lane", "_left_lanes", "_right_lanes")


def _build_bitmap_filter(
    rows: DataFrame, build_side: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return a bitmap of build-side keys and a join condition matching at most one word per row."""
    key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = F.broadcast(
        build_side.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return bitmap, (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)


def _range_bucket_index(value: Column, bounds: Sequence[Any], first: int = 0) -> Column:
    """Count the sorted ``bounds`` at or below ``value`` by binary search. Nulls get bucket 0."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    upper = _range_bucket_index(value, bounds[mid + 1 :], first + mid + 1)
    return F.when(value >= bounds[mid], upper).otherwise(
        _range_bucket_index(value, bounds[:mid], first)
    )


def _plan_salt_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute salt bucket and row counts per hot key. A null ``_key`` row totals all other keys."""
    threshold = max_group_rows(left.sparkSession)
    # Struct equality is null-safe for fields, so skewed null keys are salted too.
    key = F.struct(*keys).alias("_key")
    is_left = F.col("on_left")
    all_keys = left.select(key, F.lit(True).alias("on_left")).union(
        right.select(key, F.lit(False))
    )
    key_counts = all_keys.groupBy("_key").agg(
        F.greatest(F.count_if(is_left), F.lit(1.0)).alias("n_left"),
        F.greatest(F.count_if(~is_left), F.lit(1.0)).alias("n_right"),
    )

    def num_salt_buckets(count_col: str) -> Column:
        return F.least(
            F.ceil(F.sum(count_col) / math.isqrt(threshold)), F.lit(MAX_LANES)
        )

    hot_key = F.when(F.col("n_left") * F.col("n_right") > threshold, F.col("_key"))
    return key_counts.groupBy(hot_key.alias("_key")).agg(
        num_salt_buckets("n_left").alias("_left_lanes"),
        num_salt_buckets("n_right").alias("_right_lanes"),
        F.sum(F.col("n_left") + F.col("n_right")).cast("long").alias("_size"),
    )
