"""Test the physical plan properties that determine how jobs perform on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from gradehouse import Warehouse
from gradehouse.analysis.rankings import compute_student_gpas, get_top_student
from gradehouse.models.effects import laid_out
from gradehouse.operators import skew
from gradehouse.plans import documents, loading, reports
from gradehouse.sources.scratch import scratch_table
from tests.builders import (
    executed_plans,
    collect_sorted,
    session_settings,
    make_warehouse,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        documents.document_text,
        documents.table_rows,
        documents.student_headers,
        documents.extract_records,
        documents.dropped_course_rows,
        documents.listed_attempts,
        documents.ingest_status,
    ],
)
def test_extraction_has_no_shuffles_or_python_udfs(spark, awkward_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(job(spark, awkward_dir))
    )


def test_header_extraction_prunes_nested_tables_column(spark, awkward_dir):
    plan = get_executed_plan(documents.student_headers(spark, awkward_dir))
    assert "pages:array<struct<text:string>>" in plan


def test_gpa_query_prunes_columns_and_aggregates_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(compute_student_gpas(Warehouse.read(spark, awkward_dir)))
    assert (
        "<student_sk:bigint,grade_sk:bigint,credits_taken:int,weighted_points:decimal"
        in plan
    )
    assert "partial_sum" in plan
    assert "hashpartitioning(grade_sk" not in plan


def test_top_student_query_avoids_full_sort(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        get_top_student(Warehouse.read(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.gpa_ranking,
        reports.course_failure_rates,
        reports.cohort_standing,
        reports.enrollment_details,
        loading.resolve_records,
        loading.load_change_feed,
    ],
)
def test_no_cross_joins_or_single_partition_stages(spark, awkward_dir, job):
    with executed_plans(spark) as plans:
        job(spark, awkward_dir).write.format("noop").mode("append").save()
    assert any(".parquet" in plan for plan in plans)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", "".join(plans))


@pytest.mark.parametrize(
    "job",
    [
        reports.enrollment_details,
        reports.student_failure_share,
        loading.resolve_records,
        loading.load_records,
    ],
)
def test_course_join_is_salted_above_broadcast_limit(
    spark, awkward_dir, monkeypatch, job
):
    broadcast_rows = collect_sorted(job(spark, awkward_dir))
    monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", -1)
    skew_settings = {skew.MAX_GROUP_ROWS_SETTING: "2"}
    with session_settings(spark, skew_settings), executed_plans(spark) as plans:
        assert collect_sorted(job(spark, awkward_dir)) == broadcast_rows
    assert re.search(r"hashpartitioning\(course_\w+#\w+, _left_lane", "".join(plans))


@pytest.mark.parametrize("kind", ["student", "course"])
def test_solver_iterations_shuffle_effects_but_not_enrollments(spark, kind):
    facts_df = make_warehouse(
        spark, [(n, 1, 20201, "A") for n in range(40)]
    ).fact_enrollment
    enrollments_df = scratch_table(facts_df.withColumn("excess", F.lit(0.0)))
    counts_df = enrollments_df.groupBy(f"{kind}_sk").count()
    effects_df = scratch_table(counts_df.withColumnRenamed("count", f"{kind}_results"))
    with laid_out(enrollments_df) as layouts:
        assert layouts.joined(kind, effects_df).count() == 40
        plan = get_executed_plan(layouts.joined(kind, effects_df))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
