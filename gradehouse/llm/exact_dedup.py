"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.llm.frames import select_one_row_per_key, null_to_empty
from gradehouse.operators.skew import salted_lookup, num_shuffle_partitions
from gradehouse.sources.scratch import scratch_table


class DigestIndex:
    """Index mapping each seen text's SHA-256 ``digest`` to its canonical document, ``keep_id``.

    The index is an append-only Parquet table under ``path``, bucketed and sorted by digest. Each
    batch is repartitioned to match the buckets and sort-merge joined, so the index is never
    shuffled. ``buckets`` applies only when the index is created and defaults to the number of
    shuffle partitions; allow one per few million expected texts. Use one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        requested_buckets = F.lit(buckets or num_shuffle_partitions(spark)).alias(
            "buckets"
        )
        layout = spark.range(1, numPartitions=1).select(requested_buckets)
        layout.write.mode("ignore").parquet(f"{path}/layout")
        self.buckets = (
            spark.read.schema(layout.schema).parquet(f"{path}/layout").first().buckets
        )

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._as_table() as table:
            return self.spark.table(table)

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        repartitioned = candidates.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, candidates: DataFrame) -> None:
        """Append unseen candidates as one file per bucket. Their digests must be distinct."""
        with self._as_table() as table:
            self.unseen(candidates.select("digest", "keep_id")).write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""
            CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION :folder
            """,
            args={"folder": f"{self.path}/digests"},
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def deduplicate(
    docs: DataFrame,
    index: DigestIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a batch to the index and identify the canonical copy of each document.

    Returns ``doc_id``, ``digest``, ``keep_id``, ``kept`` and ``group_size``, the number of
    documents in this batch with that text. An already indexed text keeps its canonical document;
    among new duplicates, the largest id is kept. Reprocessing a batch, e.g. after a crash, is
    idempotent. Only ids and digests are shuffled.

    Texts of any length are compared without normalization, and null is treated as empty. Rows with
    the same id and text count as one document. A null id sorts below all others. Other columns are
    ignored, and an empty batch returns no rows.
    """
    digests = scratch_table(docs.select(_identity_columns(id_col, text_col)).distinct())
    aggregations = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    # Materialize so the anti-join is not pushed below the aggregate and run on every duplicate.
    groups = scratch_table(digests.groupBy("digest").agg(*aggregations))
    index.add(groups)

    group_sizes = groups.drop("keep_id").repartition(index.buckets, "digest")
    canonical_lookup = group_sizes.join(index.entries().hint("merge"), "digest")
    return salted_lookup(digests, canonical_lookup, "digest").select(
        "doc_id",
        "digest",
        "keep_id",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "group_size",
    )


def drop_exact_copies(
    docs: DataFrame,
    index: DigestIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows that ``deduplicate`` keeps, one per id and text."""
    canonical_docs = deduplicate(docs, index, id_col=id_col, text_col=text_col).filter(
        "kept"
    )
    key = F.struct(_identity_columns(id_col, text_col))
    return select_one_row_per_key(
        docs, key, canonical_docs.select(F.struct("doc_id", "digest"))
    )


def _identity_columns(id_col: str, text_col: str) -> list[Column]:
    digest = F.unhex(F.sha2(null_to_empty(text_col), 256))
    return [F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest")]
