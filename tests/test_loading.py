import datetime
from decimal import Decimal

import pytest
from hypothesis import strategies as st

from gradehouse import Warehouse, ingest, schemas
from gradehouse.plans import loading
from gradehouse.sources.partitions import PARTITION_ROWS_SETTING
from gradehouse.sources.snapshots import Draft
from gradehouse.sources.tables import read_table
from tests.builders import (
    GRADE_BY_LETTER,
    GRADES,
    NEW_YEAR,
    executed_plans,
    make_fact,
    make_record,
    collect_sorted,
    session_settings,
    table,
    write_tables,
)

RECORD_VALUES = st.fixed_dictionaries(
    {
        "student": st.sampled_from(["0026231001", "5026221002"]),
        "name": st.sampled_from(["Sari", "Dewi"]),
        "course": st.sampled_from(["IF1001", "IF1002"]),
        "title": st.sampled_from(["Logika", ""]),
        "credits": st.sampled_from([0, 1, 2, 3, 4, 5, 6, 250, None]),
        "grade": st.sampled_from(["A", "bc", "E", "T"]),
    }
)
DOCUMENTS = st.lists(
    st.lists(RECORD_VALUES, min_size=1, max_size=3), min_size=6, max_size=9
)


def upsert_enrollments_sequentially(documents, replace_grades):
    """Return the enrollments after upserting each record in order, skipping invalid documents."""
    names, titles, grades, measures = {}, {}, {}, {}
    for document in documents:
        unknown_grade = (None, None, Decimal(0), False)
        grade_rows = [
            GRADE_BY_LETTER.get(row["grade"].upper(), unknown_grade) for row in document
        ]
        graded_records = [
            (row, *grade[1:]) for row, grade in zip(document, grade_rows, strict=True)
        ]
        if any(row["credits"] is None for row in document):
            continue
        if any(row["credits"] * points >= 1000 for row, _, points, _ in graded_records):
            continue
        for row, letter, points, is_passing in graded_records:
            key, credits = (row["student"], row["course"]), row["credits"]
            names[row["student"]], titles[row["course"]] = row["name"], row["title"]
            measures[key] = (credits, credits * is_passing, credits * points)
            if replace_grades or key not in grades:
                grades[key] = letter
    return sorted(
        (*key, names[key[0]], titles[key[1]], grades[key], *measures[key])
        for key in grades
    )


def test_failed_load_resumes_after_last_committed_quarter(spark, store, monkeypatch):
    before_new_year = NEW_YEAR - datetime.timedelta(microseconds=1)
    rows = [
        make_record("z", 1, "E", at=before_new_year),
        make_record("a", 1, "A", name="Dewi", at=NEW_YEAR),
    ]
    records_df = table(spark, "course_records", rows)
    empty_warehouse = Warehouse.empty(spark)
    result_cols = ["enrollment_pk", "student_name", "grade_letter", "weighted_points"]
    original_write = Draft.write

    def fail_on_second_fact_write(draft, name, *args):
        if (draft.version, name) == (2, "fact_enrollment"):
            raise OSError("disk full")
        return original_write(draft, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Draft, "write", fail_on_second_fact_write)
        ingest.load_by_quarter(store, empty_warehouse, records_df)
    committed_df = Warehouse.from_snapshot(store.current()).enrollments(
        "student", "grade"
    )
    [(key, *after_crash)] = collect_sorted(committed_df, *result_cols)
    assert after_crash == ["Sari", "E", 0]

    for _ in range(2):
        resumed_df = ingest.load_by_quarter(
            store, empty_warehouse, records_df
        ).enrollments("student", "grade")
        assert collect_sorted(resumed_df, *result_cols) == [(key, "Dewi", "E", 12)]
        assert store.latest_version() == 2

    with pytest.raises(ValueError, match="2025-Q1"):
        with_late_record_df = table(
            spark, "course_records", [*rows, make_record("b", 1)]
        )
        ingest.load_by_quarter(store, empty_warehouse, with_late_record_df)


def test_invalid_record_quarantines_entire_document(spark, tmp_path, store):
    rows = [
        make_record("bad", 1, credits=None),
        make_record("bad", 2),
        make_record("good", 1),
    ]
    data_dir = write_tables(tmp_path, {"course_records": rows, "dim_grade": GRADES})

    loading.reject_invalid_documents(spark, data_dir, store.root)

    quarantine_df = store.current().read("quarantine")
    assert collect_sorted(quarantine_df, "doc_id", "row_no") == [("bad", 1), ("bad", 2)]
    assert collect_sorted(store.current().read("loadable"), "doc_id", "row_no") == [
        ("good", 1)
    ]


def test_load_scans_batch_twice_and_rewrites_only_affected_partitions(
    spark, tmp_path, store
):
    def make_transcript_records(students, grade):
        return [
            make_record(
                f"{grade}{n}.pdf",
                row_no,
                grade,
                student=f"502623{n:04d}",
                course=f"IF100{row_no}",
            )
            for n in students
            for row_no in range(8)
        ]

    def load_batch(batch_name, rows):
        data_dir = write_tables(tmp_path / batch_name, {"course_records": rows})
        records_df = read_table(spark, data_dir, "course_records")
        return ingest.load_records(store.draft(), Warehouse.empty(spark), records_df)

    with session_settings(spark, {PARTITION_ROWS_SETTING: "100"}):
        load_batch("first", make_transcript_records(range(300), "A"))
        with executed_plans(spark) as plans:
            facts_df = load_batch(
                "second", make_transcript_records(range(5), "B")
            ).fact_enrollment

    old_paths, new_paths = (
        set(store.snapshot(version).paths("fact_enrollment")) for version in (1, 2)
    )
    assert len(old_paths) == 24 and 1 <= len(old_paths - new_paths) <= 5
    assert collect_sorted(facts_df.groupBy("weighted_points").count()) == [
        (9, 5 * 8),
        (12, 295 * 8),
    ]
    assert sum("second/course_records.parquet" in plan for plan in plans) == 2


def test_enrollment_keys_are_stable_persistent_and_never_reused(spark, tmp_path, store):
    def assign_keys(batch_name, student_numbers, **existing_tables):
        rows = [make_record("a", n, student=f"502623{n:04d}") for n in student_numbers]
        tables = {
            **dict.fromkeys(schemas.WAREHOUSE_TABLES, []),
            "course_records": rows,
            **existing_tables,
        }
        data_dir = write_tables(tmp_path / batch_name, tables)
        keys_df = loading.assign_enrollment_keys(spark, data_dir, store.root)
        return set(collect_sorted(keys_df, "student_id", "enrollment_pk"))

    # With this many rows, hundreds share a hash bucket with a row from the other batch.
    first_keys = assign_keys("a", range(5000, 9000))
    all_keys = assign_keys("ab", range(9000))
    second_keys = assign_keys("b", range(5000))

    assert first_keys | second_keys == all_keys
    assert len({key for _, key in all_keys}) == 9000
    persisted_keys_df = store.current().read(ingest.ENROLLMENT_KEYS)
    assert collect_sorted(persisted_keys_df, "student_id", "enrollment_pk") == sorted(
        all_keys
    )
    with pytest.raises(ValueError, match="contradicts"):
        assign_keys(
            "c",
            [1],
            fact_enrollment=[make_fact(min(all_keys)[1], None, None, None, "A")],
        )
