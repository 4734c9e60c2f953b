"""Hadoop file system helpers, and staged writes that publish output as a plain folder."""

import re
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

# Replaced output is archived in this subfolder. The underscore hides it from Spark, Hive and Arrow.
REPLACED = "_replaced"

_MARKER = "_written_by_gradehouse"


class StoragePath:
    """A folder, with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = self.path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> Any:
        """Return the Hadoop ``Path`` for ``name`` under the root."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def exists(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def entries(self, name: str = "") -> Iterator[Any]:
        """Yield the Hadoop ``FileStatus`` of each entry in a subfolder, using a paged listing."""
        listing = self.files.listStatusIterator(self.path(name))
        while listing.hasNext():
            yield listing.next()

    def names(self, name: str = "") -> list[str]:
        """Return the entry names in a small subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [entry.getPath().getName() for entry in self.entries(name)]

    def read_bytes(self, name: str) -> bytes:
        stream = self.files.open(self.path(name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self.files.create(self.path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, raising FileExistsError if the destination exists."""
        src_path = self.path(source)
        dst_path = self.path(destination)
        self.files.mkdirs(dst_path.getParent())
        if self.files.exists(dst_path) or not self.files.rename(src_path, dst_path):
            raise FileExistsError(
                f"Could not move {source} to {destination} in {self.root}"
            )


def escape_glob(path: str) -> str:
    """Escape a path for use in a Hadoop glob pattern."""
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)


def write_and_swap(
    spark: SparkSession, target: str, name: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn`` on a staging folder, move it to ``target/name``, and return that path.

    A failed write is not visible to readers. Previous output is archived in ``target/_replaced``.
    Raises FileExistsError if ``target/name`` exists but was not written by this function.
    """
    storage = StoragePath(spark, target)
    run_id = uuid.uuid4().hex
    if storage.exists(name) and not storage.exists(f"{name}/{_MARKER}"):
        raise FileExistsError(
            f"{storage.root}/{name} holds something else; choose another target"
        )
    staging_dir = f"_staged/{name}-{run_id}"
    write_fn(f"{storage.root}/{staging_dir}")
    storage.create(f"{staging_dir}/{_MARKER}")
    if storage.exists(name):
        storage.move(name, f"{REPLACED}/{name}-{run_id}")
    storage.move(staging_dir, name)
    return f"{storage.root}/{name}"
