"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gradehouse import Warehouse, ingest, schemas
from gradehouse.plans import streams, streams_sql
from gradehouse.sources.snapshots import Draft, open_store
from gradehouse.sources.tables import stream_table
from gradehouse.streaming.documents import (
    REJECTED_ARRIVALS,
    UNREADABLE_FILES,
    maintain_warehouse,
)
from tests.awkward import make_edge_case_tables
from tests.builders import (
    LARGE_SCALE_SETTINGS,
    GRADES,
    NEW_YEAR,
    executed_plans,
    make_record,
    collect_sorted,
    run_cases_concurrently,
    session_settings,
    table,
    make_transcript,
    make_warehouse,
    write_tables,
)
from tests.comparison import assert_matches_sql

STREAM_SOURCE_TABLES = {
    "stream_stage_files": ["transcript_files"],
    "stream_ingest_documents": ["source_documents"],
    "stream_student_gpa": ["source_documents"],
    "stream_ingest_monitor": ["source_documents"],
    "stream_course_failure_rates": ["fact_enrollment"],
    "stream_grade_corrections": ["course_records"],
    "stream_transcript_requests": ["transcript_requests"],
    "stream_outdated_requests": ["transcript_requests", "course_records"],
}


@pytest.fixture(scope="module")
def troubled_runs(request, spark, tmp_path_factory):
    """Run each job on two out-of-order batches, restarting after injected failures.

    The first batch fails after publishing and the second fails before publishing.
    """
    pending_failures = {}
    original_publish = Draft.publish

    def publish_with_injected_failure(draft, **metadata):
        failure_point = pending_failures.pop(draft.store.root, None)
        snapshot = (
            None
            if failure_point == "before publishing"
            else original_publish(draft, **metadata)
        )
        if failure_point:
            raise OSError(f"power cut {failure_point}")
        return snapshot

    def run_job(name):
        job = getattr(streams, name)
        tables = make_edge_case_tables()
        job_dir = base_dir / name
        source_rows = {
            source: tables.pop(source) for source in STREAM_SOURCE_TABLES[name]
        }
        for rows in source_rows.values():
            random.Random(3).shuffle(rows)
        data_dir = write_tables(job_dir, tables)
        store = open_store(spark)
        for batch_index, failure_point in enumerate(
            ("after publishing", "before publishing")
        ):
            write_tables(
                job_dir,
                {source: rows[batch_index::2] for source, rows in source_rows.items()},
            )
            pending_failures[store.root] = failure_point
            with pytest.raises(StreamingQueryException, match=failure_point):
                job(spark, data_dir, store.root)
        return job(spark, data_dir, store.root).toArrow(), data_dir, store

    base_dir = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, LARGE_SCALE_SETTINGS
    ):
        patch.setattr(Draft, "publish", publish_with_injected_failure)
        return run_cases_concurrently(
            request, "test_disorder_and_crashes_give_the_batch_result", "name", run_job
        )


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_disorder_and_crashes_give_the_batch_result(troubled_runs, name):
    result, data_dir, store = troubled_runs[name].result()
    assert_matches_sql(result, getattr(streams_sql, name.upper()), data_dir)
    assert store.latest_version() == 2


def test_late_arriving_earlier_document_updates_only_grade(spark, tmp_path, store):
    key_columns = ["enrollment_pk", "student_sk"]
    output_columns = [
        *key_columns,
        "student_name",
        "course_name",
        "grade_letter",
        "credits_taken",
    ]

    def ingest_batch(*documents):
        data_dir = write_tables(tmp_path, {"source_documents": documents})
        stream_df = stream_table(spark, data_dir, "source_documents")
        maintain_warehouse(stream_df, store, Warehouse.empty(spark)).awaitTermination()
        warehouse = Warehouse.from_snapshot(store.current())
        return collect_sorted(
            warehouse.enrollments("student", "course", "grade"), *output_columns
        )

    [initial_row] = ingest_batch(
        make_transcript("2.pdf", ["IF1001", "Baru", "3", "2023/Gs", "A"], name="Baru")
    )
    [updated_row] = ingest_batch(
        make_transcript("1.pdf", ["IF1001", "Lama", "2", "2023/Gs", "E"], name="Lama"),
        make_transcript(
            "3.pdf", ["IF1001", "Salah", "250", "2023/Gs", "A"], name="Salah"
        ),
    )

    assert initial_row[2:] == ("Baru", "Baru", "A", 3)
    assert updated_row == (*initial_row[:2], "Baru", "Baru", "E", 3)
    assert collect_sorted(store.current().read(REJECTED_ARRIVALS), "doc_id") == [
        ("3.pdf",)
    ]


def test_streamed_documents_are_applied_after_existing_data(spark, tmp_path, store):
    batch_document = make_transcript("2.pdf", ["IF1001", "Logika", "3", "2023/Gs", "A"])
    stream_document = make_transcript(
        "1.pdf", ["IF1001", "Logika", "2", "2023/Gs", "E"]
    )
    empty_warehouse = Warehouse.empty(spark)
    ingest.load_documents(
        store.draft(),
        empty_warehouse,
        table(spark, "source_documents", [batch_document]),
    )
    data_dir = write_tables(tmp_path, {"source_documents": [stream_document]})

    stream_df = stream_table(spark, data_dir, "source_documents")
    maintain_warehouse(stream_df, store, empty_warehouse).awaitTermination()

    enrollments_df = Warehouse.read(spark, store.root).enrollments("grade")
    assert collect_sorted(enrollments_df, "grade_letter", "credits_taken") == [("A", 2)]


def test_gpa_row_is_deleted_when_only_pass_becomes_failure(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, {"dim_grade": GRADES})
    for doc_id, letter, expected in (("2.pdf", "A", [(4.0,)]), ("1.pdf", "E", [])):
        document = make_transcript(doc_id, ["IF1001", "Logika", "3", "2023/Gs", letter])
        write_tables(tmp_path, {"source_documents": [document]})
        assert (
            collect_sorted(
                streams.stream_student_gpa(spark, data_dir, store.root), "gpa"
            )
            == expected
        )


def test_unreadable_files_are_recorded_in_separate_table(spark, tmp_path, store):
    # The first file is deliberately truncated.
    files = [("torn.pdf", b"[{", NEW_YEAR), ("blank.pdf", b"[]", NEW_YEAR)]
    data_dir = write_tables(tmp_path / "odd [name]", {"transcript_files": files})

    staged_df = streams.stream_stage_files(spark, data_dir, store.root)

    assert staged_df.isEmpty()
    assert staged_df.schema == schemas.TABLES["course_records"]
    assert collect_sorted(store.current().read(UNREADABLE_FILES), "doc_id") == [
        ("torn.pdf",)
    ]


def test_empty_sources_return_empty_results_with_same_schema(
    spark, tmp_path, troubled_runs
):
    for name in schemas.TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    for name, future in troubled_runs.items():
        result = getattr(streams, name)(spark, str(tmp_path)).toArrow()
        expected_schema = future.result()[0].schema
        assert (result.num_rows, result.schema.names) == (0, expected_schema.names)
        assert result.schema.types == expected_schema.types


@pytest.fixture(scope="module")
def long_history():
    """Return an initial batch for 200 students and an incremental batch for one of them."""

    def make_batch(student_numbers, letter, credits):
        student_ids = {n: f"502623{n:04d}" for n in student_numbers}
        rows = [[f"IF100{n}", "Logika", credits, "2023/Gs", letter] for n in range(2)]
        return {
            "source_documents": [
                make_transcript(f"{letter}{n}", *rows, student=student_ids[n])
                for n in student_ids
            ],
            "course_records": [
                make_record(f"{letter}{n}", row_no, grade, student=student_ids[n])
                for n in student_ids
                for row_no, grade in enumerate([letter, "E"])
            ],
        }

    return make_batch(range(200), "A", "3"), make_batch([7], "B", "2")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "result"),
    [
        ("stream_ingest_documents", "fact_enrollment"),
        ("stream_student_gpa", "student_gpa"),
        ("stream_grade_corrections", "grade_conflicts"),
    ],
)
def test_small_batch_reads_and_rewrites_one_partition_and_cleans_up_scratch_tables(
    spark, tmp_path, store, long_history, name, result
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_scratch_paths = set(checkpoint_dir.glob("*/table-*"))
    initial_tables = {
        **dict.fromkeys(schemas.WAREHOUSE_TABLES, []),
        "dim_grade": GRADES,
    }
    job = getattr(streams, name)
    data_dir = write_tables(tmp_path, {**initial_tables, **long_history[0]})
    job(spark, data_dir, store.root)

    with executed_plans(spark) as plans:
        job(spark, write_tables(tmp_path, long_history[1]), store.root)

    paths_before, paths_after = (
        set(store.snapshot(version).paths(result)) for version in (1, 2)
    )
    scanned_paths = {
        path
        for path in paths_before
        if re.search(rf"{re.escape(path)}\b", "".join(plans))
    }
    assert len(paths_before) > 5 and len(paths_before - paths_after) == 1
    assert scanned_paths == paths_before - paths_after
    assert set(checkpoint_dir.glob("*/table-*")) == initial_scratch_paths


def test_streaming_from_store_succeeds_until_source_is_rewritten(spark, store):
    source_store = open_store(spark)
    warehouse = make_warehouse(spark, [(1, 1, 20201, "E")])
    ingest.publish_warehouse(source_store, warehouse)
    for _ in range(2):
        rates_df = streams.stream_course_failure_rates(
            spark, source_store.root, store.root
        )
        assert collect_sorted(rates_df) == [("Course 1", 1, 1, 1.0)]

    ingest.publish_warehouse(source_store, warehouse)
    with pytest.raises(ValueError, match="rewritten"):
        streams.stream_course_failure_rates(spark, source_store.root, store.root)
