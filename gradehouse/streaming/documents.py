"""Streaming jobs for transcript files and decoded transcripts.

Writes are ordered by ``doc_id`` and ``row_no``, not by arrival time. The final tables match those
of a single batch load, regardless of micro-batch boundaries or late-arriving documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType

from gradehouse.functions.dates import utc_date
from gradehouse.functions.layout import NRP_LAYOUT, Layout
from gradehouse.functions.measures import gpa
from gradehouse.ingest import STAGED_RECORDS
from gradehouse.operators.extraction import extract_records
from gradehouse.operators.merge import (
    DIMENSION_UPSERTS,
    dimension_rows,
    merge_dimensions,
    merge_enrollments,
)
from gradehouse.operators.skew import (
    CONTENDS,
    broadcast_if_small,
    lookup_table,
    mark_max_candidates,
    reduce_groups,
)
from gradehouse.operators.upsert import replace_rows, read_matching_rows
from gradehouse.operators.validation import expected_status, extract_validated_records
from gradehouse.schemas import (
    ENROLLMENT_KEY,
    LONG,
    MEASURES,
    RECORD_KEY,
    TEXT,
    struct_of,
)
from gradehouse.sources.decoders import Decoder, decode_any, decode_files
from gradehouse.sources.scratch import scratch_table
from gradehouse.sources.snapshots import Draft, SnapshotStore
from gradehouse.streaming.runner import start_foreach_batch
from gradehouse.warehouse import Warehouse

UNREADABLE_FILES = "unreadable_files"
REJECTED_ARRIVALS = "rejected_arrivals"
NET_ENROLLMENTS = "net_enrollments"
NET_DIMENSIONS = {"dim_student": "net_students", "dim_course": "net_courses"}
STUDENT_GPA = "student_gpa"
DAILY_OUTCOMES = "daily_outcomes"

STUDENT_GPA_SCHEMA = struct_of(
    student_id=TEXT, student_name=TEXT, n_passed=LONG, credits=LONG, gpa=DoubleType()
)
DAILY_OUTCOMES_SCHEMA = struct_of(
    day=DateType(), status=TEXT, n_documents=LONG, n_records=LONG
)

# Aggregates that select a key's first and last write. Each write is a struct ordered by record key.
_DECIDING = {"first": F.min, "last": F.max}


def stage_files(
    files: DataFrame,
    store: SnapshotStore,
    *,
    decoder: Decoder = decode_any,
    layout: Layout = NRP_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append extracted records to ``staged_records`` and failed files to ``unreadable_files``."""

    def process_batch(documents: DataFrame, draft: Draft) -> None:
        draft.append(
            STAGED_RECORDS, extract_records(documents, layout, carry=["received_at"])
        )
        draft.append(
            UNREADABLE_FILES, documents.filter(F.col("error").isNotNull()).drop("pages")
        )

    return start_foreach_batch(
        decode_files(files, decoder), store, process_batch, interval
    )


def maintain_warehouse(
    documents: DataFrame,
    store: SnapshotStore,
    initial: Warehouse,
    *,
    layout: Layout = NRP_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of documents into the store's warehouse, falling back to ``initial``.

    The ``net_`` tables track the first and last write per key, and late documents are compared with
    them by ``doc_id``. A late document therefore never overwrites newer values, but may supply the
    first grade of an enrollment inserted by the stream. Invalid documents are recorded in
    ``rejected_arrivals``.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        if "highest_initial_key" not in draft.notes:
            facts = Warehouse.from_snapshot(draft, initial).fact_enrollment
            draft.notes["highest_initial_key"] = (
                facts.agg(F.max("enrollment_pk")).first()[0] or 0
            )
        inserted_by_stream = F.col("enrollment_pk") > draft.notes["highest_initial_key"]

        _append_rejections(draft, batch_df)
        writes = _aggregate_batch_writes(batch_df)
        enrollments, _ = _resolve_enrollments(draft, writes)
        incoming = {
            name: _resolve_dimension(draft, name, writes) for name in NET_DIMENSIONS
        }
        incoming["dim_term"] = dimension_rows("dim_term", enrollments)
        dimensions = merge_dimensions(draft, initial, incoming)
        merge_enrollments(draft, dimensions, enrollments, regrade=inserted_by_stream)

    dim_grade = Warehouse.from_snapshot(store.current(), initial).dim_grade
    return start_foreach_batch(
        _extract_stream_records(documents, dim_grade, layout, *NET_DIMENSIONS),
        store,
        process_batch,
        interval,
    )


def maintain_student_gpa(
    documents: DataFrame,
    store: SnapshotStore,
    dim_grade: DataFrame,
    *,
    layout: Layout = NRP_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``student_gpa`` incrementally, recomputing only the students in each micro-batch.

    A student is deleted from the table if a late document shows that their only passed enrollment
    was first recorded with a failing grade.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        _append_rejections(draft, batch_df)
        writes = _aggregate_batch_writes(batch_df)
        _, enrollments = _resolve_enrollments(draft, writes)
        affected_students = lookup_table(
            _resolve_dimension(draft, "dim_student", writes)
        )
        standings = (
            enrollments.join(
                broadcast_if_small(dim_grade).filter("is_passing"), "grade_sk"
            )
            .groupBy("student_id")
            .agg(
                F.count("*").alias("n_passed"),
                F.sum("credits_taken").alias("credits"),
                gpa(F.sum("weighted_points"), F.sum("credits_taken")).alias("gpa"),
            )
            .join(affected_students, "student_id")
            .select(STUDENT_GPA_SCHEMA.names)
        )
        replace_rows(
            draft, STUDENT_GPA, standings, ["student_id"], outdated=affected_students
        )

    return start_foreach_batch(
        _extract_stream_records(documents, dim_grade, layout, "dim_student"),
        store,
        process_batch,
        interval,
    )


def monitor_outcomes(
    documents: DataFrame,
    store: SnapshotStore,
    dim_grade: DataFrame,
    *,
    layout: Layout = NRP_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain document and record counts in ``daily_outcomes`` by status and UTC date received."""

    def process_batch(statuses: DataFrame, draft: Draft) -> None:
        batch_counts = statuses.select(
            utc_date(F.col("received_at")).alias("day"),
            "status",
            F.lit(1).cast("long").alias("n_documents"),
            "n_records",
        )
        counts = batch_counts.unionByName(
            draft.read_or_empty(DAILY_OUTCOMES, batch_counts.schema)
        )
        sums = [F.sum(name).alias(name) for name in ("n_documents", "n_records")]
        draft.write(DAILY_OUTCOMES, counts.groupBy("day", "status").agg(*sums))

    return start_foreach_batch(
        expected_status(documents, dim_grade, layout), store, process_batch, interval
    )


def _extract_stream_records(
    documents: DataFrame, dim_grade: DataFrame, layout: Layout, *dimensions: str
) -> DataFrame:
    """Extract validated records with the columns for enrollments and the given dimensions."""
    attributes = [
        column for name in dimensions for column in DIMENSION_UPSERTS[name].update
    ]
    columns = [
        "faults",
        *RECORD_KEY,
        *ENROLLMENT_KEY,
        *attributes,
        "grade_sk",
        *MEASURES,
    ]
    return extract_validated_records(documents, dim_grade, layout).select(*columns)


def _aggregate_batch_writes(batch_df: DataFrame) -> DataFrame:
    """Materialize the ``first`` and ``last`` valid write to each enrollment in a batch."""
    valid_df = batch_df.filter(F.col("faults").isNull()).drop("faults")
    first = F.min(F.struct(*RECORD_KEY, "grade_sk")).alias("first")
    last = F.max(F.struct(*valid_df.drop(*ENROLLMENT_KEY, "grade_sk").columns)).alias(
        "last"
    )

    def aggregate_by_enrollment(records: DataFrame) -> DataFrame:
        return records.groupBy(*ENROLLMENT_KEY).agg(first, last)

    return scratch_table(reduce_groups(valid_df, "student_id", aggregate_by_enrollment))


def _resolve_enrollments(
    draft: Draft, writes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch into ``net_enrollments`` and return the resolved grades and measures.

    The first result covers the batch's enrollments. The second covers at least all enrollments of
    the batch's students.
    """
    incoming = writes.select(*ENROLLMENT_KEY, "first", _last_write_struct(*MEASURES))
    merged = _merge_with_stored_writes(draft, NET_ENROLLMENTS, incoming, ENROLLMENT_KEY)
    stored = replace_rows(draft, NET_ENROLLMENTS, merged, ENROLLMENT_KEY)
    columns = [
        *ENROLLMENT_KEY,
        "first.grade_sk",
        *(f"last.{name}" for name in MEASURES),
    ]
    return merged.select(*columns), stored.select(*columns)


def _resolve_dimension(draft: Draft, name: str, writes: DataFrame) -> DataFrame:
    """Upsert a batch's students or courses and return their latest attributes across batches."""
    key = DIMENSION_UPSERTS[name].natural_key
    attributes = DIMENSION_UPSERTS[name].update
    candidates = writes.select(*key, "last.*")
    # Prune candidates to reduce the sort. A document repeats its student, but rarely a course.
    if name == "dim_student":
        candidates = candidates.groupBy(*key, "doc_id", *attributes).agg(
            F.max("row_no").alias("row_no")
        )
    else:
        candidates = mark_max_candidates(candidates, *key, "doc_id").filter(CONTENDS)
    last = F.struct(*RECORD_KEY, *attributes).alias("last")
    incoming = scratch_table(_deciding(candidates.select(*key, last), key))
    merged = _merge_with_stored_writes(draft, NET_DIMENSIONS[name], incoming, key)
    replace_rows(draft, NET_DIMENSIONS[name], merged, key)
    return merged.select(*key, "last.*").drop(*RECORD_KEY)


def _merge_with_stored_writes(
    draft: Draft, name: str, incoming: DataFrame, key: list[str]
) -> DataFrame:
    """Resolve the first and/or last write for each incoming key against the stored writes."""
    if name not in draft.tables:
        return incoming
    existing = read_matching_rows(draft, name, incoming, key)
    return scratch_table(_deciding(incoming.unionByName(existing), key))


def _deciding(writes: DataFrame, key: list[str]) -> DataFrame:
    write_columns = writes.drop(*key).columns
    return writes.groupBy(*key).agg(
        *(_DECIDING[name](name).alias(name) for name in write_columns)
    )


def _last_write_struct(*columns: str) -> Column:
    return F.struct(*(f"last.{name}" for name in (*RECORD_KEY, *columns))).alias("last")


def _append_rejections(draft: Draft, batch_df: DataFrame) -> None:
    rejected = batch_df.filter(F.col("faults").isNotNull())
    draft.append(REJECTED_ARRIVALS, rejected.select("doc_id", "faults.*").distinct())
