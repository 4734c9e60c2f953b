"""Materialize intermediate results in the shared folder set by ``spark.checkpoint.dir``."""

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gradehouse.sources.places import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TO_RELEASE: ContextVar[list[str]] = ContextVar("scratch tables to release")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation on later reads or executor loss."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back in ``spark`` (default: their own session).

    This has more startup overhead than ``materialize``, but repeated reads are much faster and size
    statistics are accurate. A checkpoint inherits its plan's size estimate, and iteratively joining
    checkpoints multiplies those estimates until query planning stalls.
    """
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark, "table")
    _TO_RELEASE.get([]).append(folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextlib.contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables created within this context."""
    created_folders: list[str] = []
    token = _TO_RELEASE.set(created_folders)
    try:
        yield
    finally:
        _TO_RELEASE.reset(token)
        for table in (StoragePath(spark, folder) for folder in created_folders):
            table.files.delete(table.path(""), True)


def materialize_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` using ``store``, computing aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_columns)), observation.get


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="gradehouse-"))
    return sc.getCheckpointDir()
