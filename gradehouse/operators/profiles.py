"""Profiling metrics for tables and decoded files, used to reconcile a copy with its source."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField

from gradehouse.operators.extraction import all_rows, all_tables, full_text
from gradehouse.schemas import TEXT, struct_of
from gradehouse.sources.tables import local_table

_COLUMN_NAMES_SCHEMA = struct_of(table_name=TEXT, column_name=TEXT)


def summarize_decoding(documents: DataFrame) -> DataFrame:
    """Return each document's decoding error, or its text and page, table, row and cell counts."""
    failed = F.col("error").isNotNull()
    arrays = {
        "n_pages": F.col("pages"),
        "n_tables": all_tables(),
        "n_rows": all_rows(),
        "n_cells": F.flatten(F.array_compact(all_rows())),
    }
    counts = {
        name: F.coalesce(F.array_size(array), F.lit(0))
        for name, array in arrays.items()
    }
    summary_cols = {"text": full_text(), **counts}
    return documents.select(
        "doc_id",
        failed.alias("failed"),
        "error",
        *(F.when(~failed, column).alias(name) for name, column in summary_cols.items()),
    )


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List every column with its 1-based ordinal position and its table's row count."""
    listings = []
    for name, table in tables.items():
        columns = F.posexplode(F.lit(table.columns)).alias("place", "column_name")
        listing = table.agg(F.count("*").alias("n_rows")).select("n_rows", columns)
        listings.append(listing.withColumn("table_name", F.lit(name)))
    return functools.reduce(DataFrame.union, listings).select(
        "table_name", "column_name", (F.col("place") + 1).alias("ordinal"), "n_rows"
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts and a control ``total`` for each column.

    The total is the sum of numeric values, the sum of string lengths, or the count of true values.
    """
    # One narrow aggregation per column is several times faster than one with many distinct counts.
    column_stats = [
        _aggregate_column_values(name, table, column)
        for name, table in tables.items()
        for column in table.schema
    ]
    column_names = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    placeholder_rows = local_table(
        column_stats[0].sparkSession, column_names, _COLUMN_NAMES_SCHEMA
    )
    metrics = ["n_rows", "n_nulls", "n_distinct", "total"]
    return (
        functools.reduce(DataFrame.union, column_stats)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(_COLUMN_NAMES_SCHEMA.names)
        .agg(*(F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics))
    )


def _aggregate_column_values(
    table_name: str, table: DataFrame, column: StructField
) -> DataFrame:
    """Compute partial control totals for each distinct value of a column."""
    value = amount = F.col(column.name)
    if isinstance(column.dataType, StringType):
        amount = F.length(value)
    elif isinstance(column.dataType, BooleanType):
        amount = value.cast("int")
    n_rows = F.count("*")
    partial_totals = table.groupBy(value).agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column.name).alias("column_name"),
        n_rows.alias("n_rows"),
        F.when(value.isNull(), n_rows).alias("n_nulls"),
        value.isNotNull().cast("long").alias("n_distinct"),
        (amount.cast("decimal(21,2)") * n_rows.cast("decimal(16,0)")).alias("total"),
    )
    return partial_totals.drop(column.name)
