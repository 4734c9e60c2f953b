"""Upserts with surrogate key generation, for tables that do not support MERGE."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.functions.logic import any_of
from gradehouse.operators.skew import (
    fits_broadcast,
    is_broadcastable,
    lookup_table,
    lookup_table_with_metrics,
    split_by_bitmap_filter,
    num_partitions_for,
)
from gradehouse.sources.partitions import PartitionedTable
from gradehouse.sources.scratch import materialize_with_metrics, scratch_table
from gradehouse.sources.snapshots import Draft

# New rows are hashed into this many buckets, each with its own residue class of surrogate keys.
KEY_BUCKETS = 1 << 16


def max_surrogate_key(surrogate_key: str) -> Column:
    """Return an aggregate expression for the maximum surrogate key, with a lower bound of 0."""
    return F.greatest(F.max(surrogate_key), F.lit(0))


def assign_surrogate_keys(
    df: DataFrame,
    surrogate_key: str,
    natural_key: Sequence[str],
    existing_keys: DataFrame | int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Fill each null ``surrogate_key`` with a unique key greater than all existing keys.

    ``existing_keys`` is either a DataFrame of the keys in use or their maximum.

    Rows are bucketed by a hash of the natural key and each bucket is numbered independently, so
    keys have gaps. Keys are deterministic across task retries and reruns. If given, ``n_tasks``
    sets the number of shuffle partitions used to sort the buckets.
    """
    max_key = (
        existing_keys
        if isinstance(existing_keys, int)
        else existing_keys.agg(max_surrogate_key(surrogate_key)).scalar()
    )
    bucket = F.col("_lane")
    df = df.withColumn("_lane", F.pmod(F.xxhash64(*natural_key), KEY_BUCKETS))
    if n_tasks is not None:
        df = df.repartition(n_tasks, bucket)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("long")
        - 1
    )
    new_key = max_key + 1 + bucket + row_index * KEY_BUCKETS
    return df.withColumn(surrogate_key, F.coalesce(surrogate_key, new_key)).drop(
        "_lane"
    )


@dataclass(frozen=True)
class Upsert:
    """Rules for merging source rows, with unique non-null natural keys, into a target table.

    Matched target rows are updated with the source values, including nulls, as configured below.
    All other columns and rows are unchanged, including rows with a null in their natural key.
    Unmatched source rows are inserted, with nulls for any missing columns.

    Attributes:
        natural_key: The join key columns. The table is partitioned by the first.
        surrogate_key: The column in which inserted rows get unique keys above the current maximum.
        update: Columns that are always updated on a match.
        update_where: Columns that are updated only if the target row meets their condition.
    """

    natural_key: list[str]
    surrogate_key: str
    update: Sequence[str] = ()
    update_where: Mapping[str, Column] = field(default_factory=dict)

    def write(
        self, draft: Draft, table_name: str, source_df: DataFrame, initial: DataFrame
    ) -> DataFrame:
        """Upsert into a draft's table, starting from ``initial`` if the table does not exist yet.

        Reads only the partitions that the source rows map to, and rewrites only those with inserted
        or changed rows. Returns a subset of the merged table that contains every source key.
        """
        table = PartitionedTable(draft, table_name, self.natural_key[0], initial)
        n_partitions = table.n_partitions
        is_large = n_partitions > 1 or not is_broadcastable(table.read())
        if is_large:
            source_df, source_metrics = lookup_table_with_metrics(
                source_df, scratch_table
            )
        affected_partitions = table.touched_by(source_df)
        target_df = table.read(affected_partitions)
        n_existing, max_key = target_df.agg(
            F.count("*"), max_surrogate_key(self.surrogate_key)
        ).first()
        max_key = max(max_key, table.entry.get("highest_key", 0))

        n_tasks = None
        if not is_large:
            candidates_df = target_df
        elif fits_broadcast(source_metrics["n_bytes"]):
            candidates_df = target_df.join(source_df, self.natural_key, "left_semi")
        else:
            candidates_df, _ = split_by_bitmap_filter(
                target_df, source_df, self.natural_key[0]
            )
            n_tasks = num_partitions_for(
                draft.store.spark, max(source_metrics["n_rows"], n_existing)
            )
        changes_df, change_metrics = materialize_with_metrics(
            self._changes(candidates_df, source_df, max_key, n_tasks),
            n_added=F.count_if(~F.col("_altered")),
            n_altered=F.count_if("_altered"),
            highest=max_surrogate_key(self.surrogate_key),
            partitions=F.collect_set(table.partition()),
        )
        if change_metrics["partitions"] or not table.entry:
            if set(change_metrics["partitions"]) != affected_partitions:
                target_df = table.read(change_metrics["partitions"])
                n_existing = target_df.count()
            output_df = changes_df.select(target_df.columns)
            updated_keys = changes_df.filter("_altered").select(self.surrogate_key)
            if fits_broadcast(8 * change_metrics["n_altered"]):
                unchanged_df = target_df.join(
                    F.broadcast(updated_keys), self.surrogate_key, "left_anti"
                )
                n_unchanged = n_existing - change_metrics["n_altered"]
            else:
                maybe_updated_df, unchanged_df = split_by_bitmap_filter(
                    target_df, updated_keys, self.surrogate_key
                )
                output_df = output_df.unionByName(
                    maybe_updated_df.join(updated_keys, self.surrogate_key, "left_anti")
                )
                n_unchanged = unchanged_df.count() if n_partitions > 1 else 0
            table.replace(
                change_metrics["partitions"],
                output_df,
                unchanged_df,
                n_existing + change_metrics["n_added"],
                n_unchanged,
            )
        table.entry["highest_key"] = max(max_key, change_metrics["highest"])
        return table.read(
            affected_partitions if table.n_partitions == n_partitions else None
        )

    def _changes(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        max_key: int,
        n_tasks: int | None,
    ) -> DataFrame:
        """Return inserted and updated rows with their new values, flagging updates as ``_altered``.

        If given, ``n_tasks`` sets the number of shuffle partitions.
        """
        if n_tasks is not None:
            target_df = target_df.repartition(n_tasks, *self.natural_key)
            source_df = source_df.repartition(n_tasks, *self.natural_key)
        value_columns = [
            name for name in source_df.columns if name not in self.natural_key
        ]
        is_new = F.col(self.surrogate_key).isNull()
        merged_columns = {
            name: F.when(
                is_new | self.update_where.get(name, name in self.update),
                F.col("_offer")[name],
            ).otherwise(F.col(name))
            for name in value_columns
        }
        is_changed = any_of(
            ~value.eqNullSafe(F.col(name)) for name, value in merged_columns.items()
        )
        changes_df = (
            source_df.select(
                *self.natural_key, F.struct(*value_columns).alias("_offer")
            )
            .join(target_df, self.natural_key, "left")
            .filter(is_new | is_changed)
            .withColumns({**merged_columns, "_altered": ~is_new})
            .drop("_offer")
        )
        return assign_surrogate_keys(
            changes_df, self.surrogate_key, self.natural_key, max_key, n_tasks
        )


def replace_rows(
    draft: Draft,
    table_name: str,
    source_df: DataFrame,
    key_columns: Sequence[str],
    outdated: DataFrame | None = None,
) -> DataFrame:
    """Replace the table's rows that match ``source_df`` on the non-null ``key_columns``.

    ``source_df`` should be materialized. If given, ``outdated`` lists the source keys plus any
    additional keys whose rows should be deleted. The table is partitioned by the first key column.
    Only the affected partitions are read and rewritten, and the result includes at least those.
    """
    table = PartitionedTable(draft, table_name, key_columns[0], source_df.limit(0))
    outdated = (source_df if outdated is None else outdated).select(*key_columns)
    if not table.entry:
        table.replace(
            table.touched_by(outdated), source_df, table.initial, outdated.count()
        )
        return table.read()
    keys, key_metrics = lookup_table_with_metrics(outdated)
    n_partitions = table.n_partitions
    affected_partitions = table.touched_by(keys)
    if key_metrics["n_rows"]:
        target_df = table.read(affected_partitions)
        unchanged_df = target_df.join(keys, list(key_columns), "left_anti")
        n_unchanged = target_df.count()
        n_rows = n_unchanged + key_metrics["n_rows"]
        if not fits_broadcast(key_metrics["n_bytes"]):
            source_df = source_df.unionByName(unchanged_df)
            unchanged_df = unchanged_df.limit(0)
            n_unchanged = 0
        table.replace(affected_partitions, source_df, unchanged_df, n_rows, n_unchanged)
    return table.read(
        affected_partitions if table.n_partitions == n_partitions else None
    )


def append_rows(
    draft: Draft, table_name: str, source_df: DataFrame, partition_key: str
) -> None:
    """Append to a table partitioned by ``partition_key``. Evaluates ``source_df`` several times."""
    table = PartitionedTable(draft, table_name, partition_key, source_df.limit(0))
    if n_rows := source_df.count():
        affected_partitions = table.touched_by(source_df)
        target_df = table.read(affected_partitions)
        n_existing = target_df.count()
        table.replace(
            affected_partitions, source_df, target_df, n_existing + n_rows, n_existing
        )


def read_matching_rows(
    draft: Draft, table_name: str, source_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the table's rows that match ``source_df`` on ``key_columns``.

    ``source_df`` should be materialized and have the table's schema. Partitions are pruned by the
    first key column.
    """
    table = PartitionedTable(draft, table_name, key_columns[0], source_df.limit(0))
    if not table.entry:
        return table.initial
    keys = lookup_table(source_df.select(*key_columns).distinct())
    return table.read(table.touched_by(keys)).join(keys, list(key_columns), "left_semi")
