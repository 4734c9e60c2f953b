"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet files."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Round doubles to this many decimals to tolerate floating-point differences between engines.
DECIMALS = 10


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that ``result`` and the query have the same columns (names, order, types) and rows."""
    with connect(data_dir) as connection:
        connection.register(
            "actual", result.toArrow() if isinstance(result, DataFrame) else result
        )
        connection.execute(f"CREATE TABLE expected AS {statement}")
        actual_columns, expected_columns = (
            [
                column[:2]
                for column in connection.sql(f"DESCRIBE {table_name}").fetchall()
            ]
            for table_name in ("actual", "expected")
        )
        assert (
            actual_columns == expected_columns
        ), f"{actual_columns} != {expected_columns}"

        select_list = ", ".join(
            f'round("{name}", {DECIMALS})' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in actual_columns
        )
        extra, missing = (
            connection.sql(
                f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            )
            .limit(5)
            .fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert (
            not extra and not missing
        ), f"surplus rows {extra}, missing rows {missing}"
