"""Read transcript files from a landing folder or from a table of packed files.

A transcript is any file directly in the folder whose name ends in lower-case ``.pdf``. Spark's
``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``. Every
file must be accounted for, so this module lists the folder itself and reads the files with Arrow.
"""

import functools
import itertools
import math
import os
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.sources.places import StoragePath
from gradehouse.sources.scratch import materialize_with_metrics, scratch_folder
from gradehouse.sources.tables import local_table

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRANSCRIPT_SUFFIX = ".pdf"

BYTES_PER_TASK = 128 * 1024 * 1024
FILES_PER_TASK = 10_000
FILES_PER_BATCH = 64

# Maximum number of file names that any process holds in memory while listing a folder.
FILES_PER_PAGE = 100_000

_LISTING = schemas.struct_of(doc_id=schemas.TEXT, n_bytes=schemas.LONG)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``doc_id`` (file name) and ``content`` of each transcript in a shared folder.

    The folder must be accessible to all executors. It is listed once, eagerly, a page at a time.
    The listing is then repartitioned based on file count and total size, and only the resulting
    tasks read file contents. Content is null if a file has since been deleted or access is denied.
    """
    listing, metrics = materialize_with_metrics(
        (
            list_mounted(spark, folder)
            if _is_mounted(folder)
            else list_remote(spark, folder)
        ),
        files=F.count("*"),
        size=F.coalesce(F.sum("n_bytes"), F.lit(0)),
    )
    n_tasks = math.ceil(
        max(metrics["size"] / BYTES_PER_TASK, metrics["files"] / FILES_PER_TASK)
    )
    file_names = listing.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism), "doc_id"
    )
    return file_names.mapInArrow(functools.partial(_read_files, folder), schemas.FILES)


def list_mounted(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``doc_id`` and ``n_bytes`` of each transcript in a mounted folder.

    A directory listing is not splittable, so a single task streams the names. Fetching sizes takes
    one call per file, so that step runs in parallel.
    """

    def list_pages(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(_open_folder(folder)[1]) as entries:
            transcripts = (
                {"doc_id": entry.name}
                for entry in entries
                if entry.name.endswith(TRANSCRIPT_SUFFIX) and entry.is_file()
            )
            for page in itertools.batched(transcripts, FILES_PER_PAGE):
                yield pa.RecordBatch.from_pylist(list(page))

    file_names = spark.range(1, numPartitions=1).mapInArrow(list_pages, "doc_id string")
    repartitioned = file_names.repartition(
        spark.sparkContext.defaultParallelism, "doc_id"
    )
    return repartitioned.mapInArrow(
        functools.partial(_add_file_sizes, folder), _LISTING
    )


def list_remote(spark: SparkSession, folder: str) -> DataFrame:
    """List transcripts on any Hadoop file system, writing each page before fetching the next."""
    transcripts = (
        (name, entry.getLen())
        for entry in StoragePath(spark, folder).entries()
        if (name := entry.getPath().getName()).endswith(TRANSCRIPT_SUFFIX)
        and entry.isFile()
    )
    listing_path = scratch_folder(spark, "listing")
    for page in itertools.chain([()], itertools.batched(transcripts, FILES_PER_PAGE)):
        local_table(spark, page, _LISTING).write.mode("append").parquet(listing_path)
    return spark.read.schema(_LISTING).parquet(listing_path)


def select_packed_transcripts(packed_files: DataFrame) -> DataFrame:
    """Filter a table or stream of files to transcripts, renaming ``file_path`` to ``doc_id``.

    Packing small files into Parquet avoids listing and opening each one, and is the preferred input
    for deliveries with many millions of files.
    """
    path = F.col("file_path")
    transcripts = packed_files.filter(
        ~path.contains("/") & path.endswith(TRANSCRIPT_SUFFIX)
    )
    return transcripts.withColumnRenamed("file_path", "doc_id")


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of each file, as a record of what a run ingested."""
    return files.select(
        "doc_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:") or "://" not in folder


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if _is_mounted(folder):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _add_file_sizes(
    folder: str, listing: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _open_folder(folder)
    for batch in listing:
        infos = filesystem.get_file_info(
            [f"{path}/{name}" for name in batch["doc_id"].to_pylist()]
        )
        yield batch.append_column(
            "n_bytes", pa.array([info.size for info in infos], pa.int64())
        )


def _read_files(
    folder: str, listing: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _open_folder(folder)

    def read_file(name: str) -> bytes | None:
        try:
            with filesystem.open_input_file(f"{path}/{name}") as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in listing:
        for names in itertools.batched(batch["doc_id"].to_pylist(), FILES_PER_BATCH):
            contents = pa.array([read_file(name) for name in names], pa.binary())
            yield pa.record_batch({"doc_id": pa.array(names), "content": contents})
