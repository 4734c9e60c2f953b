"""Check that each job expressible in SQL exactly matches its reference query."""

import pytest
from pyspark.sql import functions as F

from gradehouse.plans import (
    loading,
    loading_sql,
)
from gradehouse.sources.tables import read_table
from tests.builders import (
    LARGE_SCALE_SETTINGS,
    collect_sorted,
    run_cases_concurrently,
    session_settings,
)
from tests.comparison import assert_matches_sql

SURROGATE_KEY_JOBS = [
    (loading.upsert_students, loading_sql.UPSERT_STUDENTS_WITHOUT_KEYS, "dim_student"),
    (loading.upsert_courses, loading_sql.UPSERT_COURSES_WITHOUT_KEYS, "dim_course"),
    (loading.upsert_terms, loading_sql.UPSERT_TERMS_WITHOUT_KEYS, "dim_term"),
    (
        loading.assign_enrollment_keys,
        loading_sql.ASSIGN_ENROLLMENT_KEYS_WITHOUT_KEYS,
        "fact_enrollment",
    ),
]


def run_jobs(request, test_name, spark, data_dir):
    return run_cases_concurrently(
        request, test_name, "job", lambda job: job(spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def realistic_results(request, spark, sample_dir):
    return run_jobs(request, "test_on_realistic_tables", spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        return run_jobs(request, "test_on_awkward_tables", spark, awkward_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "statement", "table"),
    SURROGATE_KEY_JOBS,
    ids=[table for *_, table in SURROGATE_KEY_JOBS],
)
def test_existing_surrogate_keys_are_preserved_and_new_keys_exceed_max(
    spark, awkward_dir, job, statement, table
):
    existing_df = read_table(spark, awkward_dir, table)
    key_col = existing_df.columns[0]
    max_key = existing_df.agg(F.max(key_col)).first()[0]

    result_df = job(spark, awkward_dir)

    assert_matches_sql(result_df.drop(key_col), statement, awkward_dir)
    key_pairs = collect_sorted(result_df, f"stored_{key_col[-2:]}", key_col)
    assert {old is None for old, _ in key_pairs} == {True, False}
    assert all(new > max_key if old is None else new == old for old, new in key_pairs)
    assert len({new for _, new in key_pairs}) == len(key_pairs)
