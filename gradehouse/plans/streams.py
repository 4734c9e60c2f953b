"""Streaming jobs that run until all available input has been processed.

When rerun with the same ``target``, a job resumes from its checkpoint and reads only new files.
Its result is empty until the first file arrives.
"""

from pyspark.sql import DataFrame, SparkSession

from gradehouse import schemas
from gradehouse.analysis.transcripts import enrollment_listing
from gradehouse.ingest import STAGED_RECORDS
from gradehouse.sources.decoders import Decoder, decode_json
from gradehouse.sources.folders import select_packed_transcripts
from gradehouse.sources.snapshots import SnapshotStore, open_store
from gradehouse.sources.tables import read_table, stream_table, table_paths
from gradehouse.streaming import documents, requests, results
from gradehouse.warehouse import Warehouse


def stream_stage_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder = decode_json,
) -> DataFrame:
    """Decode incoming files into a staging table of course records and return that table."""
    store = open_store(spark, target)
    file_stream = select_packed_transcripts(
        _read_input_stream(store, data_dir, "transcript_files")
    )
    documents.stage_files(file_stream, store, decoder=decoder).awaitTermination()
    return store.current().read_or_empty(
        STAGED_RECORDS, schemas.TABLES["course_records"]
    )


def stream_ingest_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge incoming transcripts into the warehouse and return its enrollments."""
    store = open_store(spark, target)
    initial_warehouse = Warehouse.read(spark, data_dir)
    document_stream = _read_input_stream(store, data_dir, "source_documents")
    documents.maintain_warehouse(
        document_stream, store, initial_warehouse
    ).awaitTermination()
    return enrollment_listing(
        Warehouse.from_snapshot(store.current(), initial_warehouse)
    )


def stream_student_gpa(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each student's GPA from incoming transcripts."""
    store = open_store(spark, target)
    dim_grade = read_table(spark, data_dir, "dim_grade")
    document_stream = _read_input_stream(store, data_dir, "source_documents")
    documents.maintain_student_gpa(document_stream, store, dim_grade).awaitTermination()
    return store.current().read_or_empty(
        documents.STUDENT_GPA, documents.STUDENT_GPA_SCHEMA
    )


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count incoming transcripts by day and status to detect broken sources or layout changes."""
    store = open_store(spark, target)
    dim_grade = read_table(spark, data_dir, "dim_grade")
    document_stream = _read_input_stream(store, data_dir, "source_documents")
    documents.monitor_outcomes(document_stream, store, dim_grade).awaitTermination()
    return store.current().read_or_empty(
        documents.DAILY_OUTCOMES, documents.DAILY_OUTCOMES_SCHEMA
    )


def stream_course_failure_rates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the failure rate for each course name as enrollments arrive."""
    store = open_store(spark, target)
    warehouse = Warehouse.read(spark, data_dir)
    enrollment_stream = _read_input_stream(store, data_dir, "fact_enrollment")
    results.maintain_failure_rates(
        enrollment_stream, store, warehouse
    ).awaitTermination()
    return store.current().read_or_empty(
        results.FAILURE_RATES, results.FAILURE_RATES_SCHEMA
    )


def stream_grade_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect enrollments with conflicting grades in the staged records."""
    store = open_store(spark, target)
    record_stream = _read_input_stream(store, data_dir, "course_records")
    results.watch_grade_conflicts(record_stream, store).awaitTermination()
    return store.current().read_or_empty(
        results.GRADE_CONFLICTS, results.GRADE_CONFLICTS_SCHEMA
    )


def stream_transcript_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Answer each incoming request once with the student's stored GPA and earned credits."""
    store = open_store(spark, target)
    warehouse = Warehouse.read(spark, data_dir)
    request_stream = _read_input_stream(store, data_dir, "transcript_requests")
    requests.answer_requests(request_stream, store, warehouse).awaitTermination()
    return requests.read_answers(store.current())


def stream_outdated_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find requests followed within 30 days by a new document for the same student."""
    store = open_store(spark, target)
    request_stream = _read_input_stream(store, data_dir, "transcript_requests")
    record_stream = _read_input_stream(store, data_dir, "course_records")
    requests.watch_outdated_requests(
        request_stream, record_stream, store
    ).awaitTermination()
    return requests.read_outdated_requests(store.current())


def _read_input_stream(target: SnapshotStore, data_dir: str, name: str) -> DataFrame:
    """Stream a table. A snapshot table can be streamed only until a load rewrites its files."""
    paths = table_paths(target.spark, data_dir, name)
    if paths != [f"{name}.parquet"]:
        draft = target.draft()
        metadata_key = f"followed_{name}"
        if not set(draft.notes.get(metadata_key, ())) <= set(paths):
            raise ValueError(
                f"{name} has been rewritten and would count twice; use a new target"
            )
        if draft.notes.get(metadata_key) != paths:
            draft.publish(**{metadata_key: paths})
    return stream_table(target.spark, data_dir, name)
