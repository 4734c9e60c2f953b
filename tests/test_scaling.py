"""Tests that task memory stays bounded and shuffles stay small as tables grow."""

import datetime
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.models import effects, grades
from gradehouse.operators import skew
from gradehouse.operators.upsert import Upsert
from gradehouse.plans import loading, reports, streams
from gradehouse.sources.partitions import PARTITION_ROWS_SETTING
from gradehouse.sources.snapshots import STREAM_CHECKPOINT
from gradehouse.streaming import documents as arrivals
from tests.builders import (
    GRADES,
    NEW_YEAR,
    executed_plans,
    make_record,
    collect_sorted,
    session_settings,
    table,
    make_transcript,
    make_warehouse,
    write_tables,
)


def get_hash_shuffles(spark, job, data_dir):
    """Run a job and return (columns, keys, partition count) for each hash shuffle."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), executed_plans(spark) as plans:
        job(spark, data_dir).write.format("noop").mode("append").save()
    pattern = (
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*), (\d+)\)"
    )
    parse_names = re.compile(r"(\w+)#").findall
    matches = re.findall(pattern, "".join(plans))
    return [
        (set(parse_names(columns)), parse_names(keys), int(n_tasks))
        for columns, keys, n_tasks in matches
    ]


def has_state_store(store):
    return store.exists(f"{STREAM_CHECKPOINT}/state")


@pytest.mark.usefixtures("as_if_large")
def test_reduce_groups_bounds_partition_size_with_skewed_keys(spark):
    # Null and 0 have 200 rows each, and every other key has one.
    key = F.when(F.col("id") >= 400, F.col("id")).when(F.col("id") % 2 == 0, 0)
    df = spark.range(0, 800, numPartitions=16).select("id", key.alias("key"))
    with session_settings(spark, {skew.TASK_ROWS_SETTING: "25"}):
        reduced_df = skew.reduce_groups(df, "key", lambda part_df: part_df)
    assert collect_sorted(reduced_df) == collect_sorted(df)
    assert max(
        collect_sorted(reduced_df.groupBy(F.spark_partition_id()).count(), "count")
    ) <= (50,)


def test_grade_conflicts_span_batches_without_state_store(spark, tmp_path, store):
    first_record = make_record("b", 1, "a")
    late_record = make_record("a", 1, "E")
    for batch in (
        [first_record, first_record, make_record("c", 1, "A")],
        [first_record, late_record],
    ):
        data_dir = write_tables(tmp_path, {"course_records": batch})
        conflicts_df = streams.stream_grade_corrections(spark, data_dir, store.root)
    assert [row[3:] for row in collect_sorted(conflicts_df)] == [
        (3, 2, "a", "E", "c", "A")
    ]
    assert not has_state_store(store)


def test_outdated_requests_deduplicates_records_across_batches(spark, tmp_path, store):
    next_day = NEW_YEAR + datetime.timedelta(days=1)
    for request_ids, row_numbers in (
        ([1], [-1, 0, 63, 63]),
        ([1, 2], [0, 1, 63, 64, 2**31 - 1]),
    ):
        batch = {
            "transcript_requests": [
                (request_id, "5026231001", NEW_YEAR) for request_id in request_ids
            ],
            "course_records": [
                make_record("a", row_no, at=next_day) for row_no in row_numbers
            ],
        }
        data_dir = write_tables(tmp_path, batch)
        outdated_df = streams.stream_outdated_requests(spark, data_dir, store.root)
    assert collect_sorted(outdated_df, "request_id", "doc_id", "n_records") == [
        (1, "a", 6),
        (2, "a", 6),
    ]
    assert not has_state_store(store)


@pytest.mark.parametrize("n_words", [1, skew.SIEVE_WORDS])
def test_bitmap_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", n_words)
    df = spark.range(-200, 200).select(F.nullif("id", F.lit(1)).alias("id"))
    keys_df = spark.range(-200, 200, 10).select(F.col("id").cast("int"))
    candidates_df, unmatched_df = skew.split_by_bitmap_filter(df, keys_df, "id")
    assert set(collect_sorted(keys_df)) <= set(collect_sorted(candidates_df))
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)


@pytest.mark.usefixtures("as_if_large")
def test_upsert_shuffles_only_matching_rows_when_batch_exceeds_broadcast_limit(
    spark, store, monkeypatch
):
    target_df = spark.range(200).select("id", "id", "id").toDF("pk", "name", "value")
    updates_df = target_df.filter("pk % 10 = 1").select(
        "name", (-F.col("value")).alias("value")
    )
    draft = store.draft()
    upsert = Upsert(["name"], "pk", ["value"])
    upsert.write(draft, "table", updates_df.limit(0), initial=target_df)
    row_counts = []
    original_changes = Upsert._changes
    original_hint = type(target_df).hint

    def spy_on_changes(self, matched_df, *args):
        row_counts.append(matched_df.count())
        return original_changes(self, matched_df, *args)

    def spy_on_hint(self, *args):
        row_counts.append(self.count())
        return original_hint(self, *args)

    monkeypatch.setattr(skew, "MAX_BROADCAST_VALUE_BYTES", 0)
    monkeypatch.setattr(Upsert, "_changes", spy_on_changes)
    monkeypatch.setattr(type(target_df), "hint", spy_on_hint)
    upsert.write(draft, "table", updates_df, initial=target_df)

    assert collect_sorted(draft.read("table")) == [
        (n, n, -n if n % 10 == 1 else n) for n in range(200)
    ]
    assert row_counts == [20, 20]


@pytest.mark.parametrize("job", [loading.load_records, reports.gpa_rank_movement])
def test_load_shuffles_records_by_student_id_only(spark, awkward_dir, job):
    shuffles = get_hash_shuffles(spark, job, awkward_dir)
    record_shuffle_keys = [
        keys for columns, keys, _ in shuffles if {"student_id", "course_id"} <= columns
    ]
    assert set(map(tuple, record_shuffle_keys)) == {("student_id",)}


@pytest.mark.parametrize(
    "job", [loading.load_records_replacing_grades, reports.enrollment_details]
)
def test_facts_are_shuffled_before_term_and_grade_joins(spark, awkward_dir, job):
    shuffles = get_hash_shuffles(spark, job, awkward_dir)
    shuffled_columns = set().union(
        *(columns for columns, keys, _ in shuffles if keys == ["student_sk"])
    )
    assert "weighted_points" in shuffled_columns
    assert not shuffled_columns & {
        "term_name",
        "semester",
        "grade_letter",
        "grade_points",
    }


def test_solver_blocks_colocate_classmates_to_reduce_shuffle(spark):
    # Twenty classes of ten students each take five courses of their own.
    student_col = F.floor(F.col("id") / 5).alias("student_sk")
    course_col = (F.col("id") % 100).alias("course_sk")
    results_df = spark.range(1000).select(
        student_col, course_col, F.lit(0.0).alias("excess")
    )
    count_dfs = [
        results_df.groupBy(f"{entity}_sk").agg(F.count("*").alias(f"{entity}_results"))
        for entity in ("student", "course")
    ]
    with (
        session_settings(spark, {skew.MAX_GROUP_ROWS_SETTING: "100"}),
        effects.laid_out(results_df) as layouts,
        effects.in_blocks(layouts, *count_dfs) as blocks,
    ):
        assert (blocks.results.count(), blocks.routes.count()) == (1000, 100)
        assert max(
            collect_sorted(blocks.results.groupBy("block").count(), "count")
        ) <= (100,)


def test_fit_effects_is_exact_when_student_exceeds_block_size(spark):
    pairs = [(0, n % 3) for n in range(9)] + [(1 + n // 2, n % 3) for n in range(8)]
    points = np.arange(len(pairs)) % 5.0
    rows = [(*pair, float(value)) for pair, value in zip(pairs, points, strict=True)]
    results_df = spark.createDataFrame(
        rows, "student_sk long, course_sk long, points double"
    )
    with session_settings(spark, {skew.MAX_GROUP_ROWS_SETTING: "4"}):
        fitted = effects.fit_effects(results_df, 5.0, 1e-9)

    design = np.array(
        [np.eye(8)[course] + np.eye(8)[3 + student] for student, course in pairs]
    )
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(8), design.T @ (points - points.mean())
    )
    actual = collect_sorted(fitted.courses, "course_sk", "course_effect")
    actual += collect_sorted(fitted.students, "student_sk", "student_effect")
    assert [effect for _, effect in actual] == pytest.approx(expected, abs=1e-9)


def test_historical_results_are_joined_to_effects_once(spark):
    results = [(1, 1, 20201, "A"), (2, 1, 20201, "E"), (1, 2, 20231, "A")]
    with executed_plans(spark) as plans:
        grades.predict_course_failure(make_warehouse(spark, results), 2023)
    assert sum("nanvl(course_effect" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "job", [streams.stream_ingest_documents, streams.stream_student_gpa]
)
def test_streamed_documents_are_reduced_in_bounded_tasks(spark, tmp_path, store, job):
    rows = [[f"IF100{n}", "Logika", "3", "2023/Gs", "A"] for n in range(3)]
    documents = [
        make_transcript(f"{n}.pdf", *rows, student=f"502623{n:04d}") for n in range(30)
    ]
    initial_tables = {
        **dict.fromkeys(schemas.WAREHOUSE_TABLES, []),
        "dim_grade": GRADES,
    }
    data_dir = write_tables(tmp_path, {**initial_tables, "source_documents": documents})
    with session_settings(spark, {skew.TASK_ROWS_SETTING: "10"}):
        shuffles = get_hash_shuffles(
            spark, lambda *args: job(*args, store.root), data_dir
        )
    assert (["student_id"], 9) in [(keys, n_tasks) for _, keys, n_tasks in shuffles]
    assert not has_state_store(store)


@pytest.mark.parametrize("n_words", [1, skew.SIEVE_WORDS])
def test_mark_max_candidates_flags_max_per_key_and_preserves_rows(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", -1)
    monkeypatch.setattr(skew, "SIEVE_WORDS", n_words)
    max_rows = [
        (None, "z"),
        ("a", "\U0001f600"),
        ("a", "\U0001f600"),
        ("b", None),
        ("c", ""),
    ]
    non_max_rows = [(key, f"{n:03d}") for n in range(100) for key in (None, "a")]
    input_rows = [*max_rows, *non_max_rows, ("a", "\uffff"), ("c", None)]
    df = spark.createDataFrame(input_rows, "key string, place string")
    marked_df = skew.mark_max_candidates(df, "key", "place")
    assert collect_sorted(marked_df, "key", "place") == collect_sorted(df)
    assert set(
        collect_sorted(marked_df.filter(~F.col(skew.CONTENDS)), "key", "place")
    ).isdisjoint(max_rows)


def test_upsert_shuffle_partitions_scale_with_row_count(spark, store, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_VALUE_BYTES", 0)
    target_df = (
        spark.range(200).select("id", "id", F.lit(0)).toDF("pk", "name", "value")
    )

    def run_upsert(*_):
        df = spark.range(100, 399).select(
            F.col("id").alias("name"), F.lit(0).alias("id")
        )
        updates_df = skew.join_skewed(
            df, spark.range(1).withColumn("value", F.lit(1)), "id"
        )
        upsert = Upsert(["name"], "pk", ["value"])
        return upsert.write(store.draft(), "table", updates_df.drop("id"), target_df)

    with session_settings(
        spark, {skew.TASK_ROWS_SETTING: "25", skew.MAX_GROUP_ROWS_SETTING: "16"}
    ):
        shuffles = get_hash_shuffles(spark, run_upsert, None)
    partitionings = {(keys[-1], n_tasks) for _, keys, n_tasks in shuffles}
    assert {("_right_lane", 12), ("name", 12), ("_lane", 12)} <= partitionings


@pytest.mark.parametrize("n_students", [1, 30])
def test_stream_splits_table_partition_sort_across_tasks(
    spark, tmp_path, store, n_students
):
    rows = [
        [f"IF{1000 + n}", "Logika", "3", "2023/Gs", "A"]
        for n in range(300 // n_students)
    ]
    documents = [
        make_transcript(f"{n}.pdf", *rows, student=f"502623{n:04d}")
        for n in range(n_students)
    ]
    data_dir = write_tables(
        tmp_path, {"dim_grade": GRADES, "source_documents": documents}
    )
    with session_settings(
        spark, {skew.TASK_ROWS_SETTING: "25", PARTITION_ROWS_SETTING: "100"}
    ):
        gpa_df = streams.stream_student_gpa(spark, data_dir, store.root)

    assert collect_sorted(gpa_df, "n_passed", "gpa") == [(len(rows), 4.0)] * n_students
    rows_per_file_df = (
        store.current()
        .read(arrivals.NET_ENROLLMENTS)
        .groupBy(F.input_file_name())
        .count()
    )
    assert max(collect_sorted(rows_per_file_df, "count")) <= (40,)


def test_student_name_resolution_uses_one_candidate_per_document(
    spark, tmp_path, store, monkeypatch
):
    rows = [[f"IF{1000 + n}", "Logika", "3", "2023/Gs", "A"] for n in range(40)]
    documents = [
        make_transcript("2.pdf", *rows[:5], name="Baru"),
        make_transcript("1.pdf", *rows[5:]),
    ]
    data_dir = write_tables(
        tmp_path, {"dim_grade": GRADES, "source_documents": documents}
    )
    candidate_counts = []
    original_deciding = arrivals._deciding

    def spy_on_deciding(candidates_df, key):
        candidate_counts.append(candidates_df.count())
        return original_deciding(candidates_df, key)

    monkeypatch.setattr(arrivals, "_deciding", spy_on_deciding)
    gpa_df = streams.stream_student_gpa(spark, data_dir, store.root)

    assert collect_sorted(gpa_df, "student_name", "n_passed") == [("Baru", 40)]
    assert candidate_counts == [2]
