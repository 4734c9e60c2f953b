"""Distributed row numbering that avoids moving a whole table or large group to one partition."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.operators.skew import SLICE, lookup_table, split_skewed_groups
from gradehouse.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Assign global row numbers starting at 1, sorted by ``order_by``, which should have no ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Each
    index is then offset by the sizes of the preceding partitions. Only the partition sizes are
    collected to the driver.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    indexed = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({SLICE: F.spark_partition_id(), output_col: local_index})
    )
    sizes = dict(indexed.groupBy(SLICE).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.lit(list(itertools.accumulate(preceding_sizes, initial=1)))
    return indexed.withColumn(
        output_col, F.get(offsets, SLICE) + F.col(output_col)
    ).drop(SLICE)


def number_rows_within_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
    *,
    census: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Assign row numbers starting at 1 within each group, sorted by ``order_by``.

    Non-skewed groups use a single window, over ``n_partitions`` partitions if given. Skewed groups
    are numbered across partitions. See ``split_skewed_groups`` for ``census``.
    """
    non_skewed, skewed = split_skewed_groups(rows, group_by, census)
    if n_partitions is not None:
        non_skewed = non_skewed.repartition(n_partitions, *group_by)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    numbered = non_skewed.withColumn(
        output_col, F.row_number().over(window).cast("long")
    )
    if skewed is None:
        return numbered

    indexed = number_rows(skewed, [*group_by, *order_by], output_col)
    offsets = lookup_table(
        indexed.groupBy(*group_by).agg(F.min(output_col).alias("_start"))
    )
    group_row_number = F.col(output_col) - F.col("_start") + 1
    numbered_skewed = indexed.join(offsets, list(group_by)).withColumn(
        output_col, group_row_number
    )
    return numbered.unionByName(numbered_skewed.drop("_start")).select(
        *rows.columns, output_col
    )
