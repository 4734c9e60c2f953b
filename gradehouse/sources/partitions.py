"""Tables hash-partitioned on a single key, so a batch only touches the affected partitions."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.skew import min_partitions_for
from gradehouse.sources.snapshots import Draft

PARTITION_ROWS_SETTING = "spark.gradehouse.partitionRows"
DEFAULT_PARTITION_ROWS = 2_000_000

# Capped because the manifest lists every partition and each batch collects affected partition IDs.
MAX_PARTITIONS = 65_536

# Each shuffle-free rewrite adds a file to a partition. The partition is compacted once it has this
# many more files than its size requires.
MAX_FILES_PER_PARTITION = 8

_PARTITION_COLUMN = "partition"


@dataclass(frozen=True)
class PartitionedTable:
    """A hash-partitioned table in a draft, falling back to ``initial`` if it does not exist yet.

    A small table is a single folder. It is repartitioned when it exceeds twice the target size of
    its current partitions.
    """

    draft: Draft
    name: str
    key: str
    initial: DataFrame

    @property
    def entry(self) -> dict[str, Any]:
        """The table's entry in the draft manifest."""
        return self.draft.tables.get(self.name, {})

    @property
    def n_partitions(self) -> int:
        return self.entry.get("n_partitions", 1)

    def partition(self, n_partitions: int | None = None) -> Column:
        """Return an expression for each row's partition ID."""
        return F.pmod(F.xxhash64(self.key), F.lit(n_partitions or self.n_partitions))

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the keys in ``df`` hash to."""
        if self.n_partitions == 1:
            return {0}
        return {
            part_id for (part_id,) in df.select(self.partition()).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.entry:
            return self.initial
        if partitions is None or self.n_partitions == 1:
            return self.draft.read(self.name)
        return self.draft.read_folders(self.name, self._folders(set(partitions)))

    def replace(
        self,
        partitions: Collection[int],
        df: DataFrame,
        retained_df: DataFrame,
        n_rows: int,
        n_retained: int = 0,
    ) -> None:
        """Overwrite partitions with ``df`` and ``retained_df``, at most ``n_rows`` rows in total.

        ``retained_df`` is read directly from those partitions and written back without a shuffle.
        It accounts for ``n_retained`` of ``n_rows``. Shuffled rows are sorted in tasks of bounded
        size, with several tasks per partition if needed.
        """
        other_paths = self._folders(
            set(range(self.n_partitions)).difference(partitions)
        )
        n_partitions = self.n_partitions
        n_incoming = n_rows - n_retained
        if self._partitions_for(n_rows) > 2 * max(len(partitions), 1):
            other_df = self.draft.read_folders(self.name, other_paths, df.schema)
            n_total = n_rows + other_df.count()
            if (n_required := self._partitions_for(n_total)) > 2 * n_partitions:
                n_partitions = n_required
                n_rows = n_total
                df = df.union(other_df)
                other_paths = []

        # Sorted files compress better and let key lookups skip most Parquet pages.
        if n_partitions == 1:
            self.draft.write(
                self.name, df.unionByName(retained_df).sortWithinPartitions(self.key)
            )
            return
        part_id = self.partition(n_partitions)
        incoming = df.withColumn(_PARTITION_COLUMN, part_id)
        retained = retained_df.withColumn(_PARTITION_COLUMN, part_id)
        if n_partitions == self.n_partitions and self._has_few_files(
            partitions, n_rows
        ):
            output_df = self._in_ranges(incoming, n_incoming).unionByName(retained)
        else:
            output_df = self._in_ranges(incoming.unionByName(retained), n_rows)
        self.draft.write(
            self.name,
            output_df.sortWithinPartitions(_PARTITION_COLUMN, self.key),
            [_PARTITION_COLUMN],
        )
        [folder] = self.entry["paths"]
        new_paths = [
            f"{folder}/{name}" for name in self.draft.store.names(folder) if "=" in name
        ]
        schema = df.schema.jsonValue()
        self.entry.update(
            paths=other_paths + sorted(new_paths),
            schema=schema,
            n_partitions=n_partitions,
        )

    def _in_ranges(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition by range so tasks are balanced and each writes few table partitions.

        Including the non-key columns splits a skewed key across tasks.
        """
        n_tasks = max(min_partitions_for(self.draft.store.spark, n_rows), 1)
        range_columns = dict.fromkeys([_PARTITION_COLUMN, self.key, *df.columns])
        return df.hint("repartition_by_range", n_tasks, *range_columns)

    def _has_few_files(self, partitions: Collection[int], n_rows: int) -> bool:
        n_files = len(self.read(partitions).inputFiles())
        n_extra = n_files - min_partitions_for(self.draft.store.spark, n_rows)
        return n_extra < MAX_FILES_PER_PARTITION * len(partitions)

    def _folders(self, partitions: set[int]) -> list[str]:
        paths = self.entry["paths"] if self.n_partitions > 1 else []
        return [path for path in paths if int(path.rpartition("=")[2]) in partitions]

    def _partitions_for(self, n_rows: int) -> int:
        conf = self.draft.store.spark.conf
        rows_per_partition = int(
            conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
        )
        return min(math.ceil(n_rows / rows_per_partition), MAX_PARTITIONS)
