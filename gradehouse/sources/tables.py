"""Read tables from a data folder: ``NAME.parquet`` files or directories, or a snapshot store."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradehouse import schemas
from gradehouse.sources.places import escape_glob
from gradehouse.sources.snapshots import SnapshotStore


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's relative paths in the current snapshot, falling back to ``NAME.parquet``."""
    tables = SnapshotStore(spark, data_dir).current().tables
    return tables[name]["paths"] if name in tables else [f"{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    paths = [f"{data_dir}/{path}" for path in table_paths(spark, data_dir, name)]
    return spark.read.schema(schemas.TABLES[name]).parquet(*paths)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob can also match a single file.
    escaped_dir = escape_glob(data_dir)
    return reader.parquet(
        f"{escaped_dir}/{{{','.join(table_paths(spark, data_dir, name))}}}"
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation from literal rows, so the optimizer knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
