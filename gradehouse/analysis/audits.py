"""Data quality checks for warehouse inconsistencies caused by upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.functions.measures import credits_earned
from gradehouse.operators.skew import broadcast_if_small
from gradehouse.warehouse import Warehouse


def find_stale_grades(warehouse: Warehouse) -> DataFrame:
    """Return enrollments whose measures were corrected without updating the grade.

    ``implied_letter`` is the grade that matches the stored measures, or null if there is no unique
    match.
    """
    credits, earned, points = map(F.col, schemas.MEASURES)
    expected_points = F.coalesce(F.col("grade_points") * credits, F.lit(0))
    expected_earned = credits_earned(credits, F.col("is_passing"))
    stale_enrollments = (
        warehouse.enrollments("grade", how="left")
        .filter((points != expected_points) | (earned != expected_earned))
        .withColumns(
            {"stored_letter": F.col("grade_letter"), "expected_points": expected_points}
        )
        .drop("grade_points", "is_passing")
    )
    unique_grades = (
        warehouse.dim_grade.groupBy("grade_points", "is_passing")
        .agg(
            F.min("grade_letter").alias("implied_letter"),
            F.count("*").alias("n_letters"),
        )
        .filter(F.col("n_letters") == 1)
    )
    # Derive grade points from the measures to get an equi-join instead of checking every grade.
    join_conditions = [
        F.col("grade_points")
        == F.try_divide(points, credits).try_cast(schemas.GRADE_POINTS),
        expected_points == points,
        expected_earned == earned,
    ]
    return stale_enrollments.join(
        broadcast_if_small(unique_grades), join_conditions, "left"
    ).select(
        "enrollment_pk",
        "stored_letter",
        "implied_letter",
        *schemas.MEASURES,
        "expected_points"
    )


def find_grade_repairs(warehouse: Warehouse) -> DataFrame:
    """Return stale enrollments whose measures imply exactly one grade, with its ``grade_sk``."""
    stale_grades = find_stale_grades(warehouse).select(
        "enrollment_pk", "stored_letter", "implied_letter"
    )
    grades = broadcast_if_small(warehouse.dim_grade)
    repairs = stale_grades.join(
        grades, F.col("implied_letter") == F.col("grade_letter")
    )
    return repairs.select(*stale_grades.columns, "grade_sk")


def find_credit_mismatches(warehouse: Warehouse) -> DataFrame:
    """Return courses whose ``credits`` differ from ``credits_taken`` in at least one enrollment."""
    is_mismatch = F.col("credits_taken") != F.col("credits")
    # Nearly all enrollments match, and partial aggregation reduces those to one row per course
    # before the shuffle.
    enrollment_counts = (
        warehouse.enrollments("course")
        .groupBy(
            "course_id",
            "credits",
            F.when(is_mismatch, F.col("credits_taken")).alias("other"),
            F.when(is_mismatch, F.col("student_sk")).alias("student"),
        )
        .count()
    )
    course_stats = enrollment_counts.groupBy("course_id", "credits").agg(
        F.sum("count").alias("n_enrollments"),
        F.sum(F.when(F.col("other").isNotNull(), F.col("count"))).alias("n_mismatched"),
        F.count_distinct("student").alias("n_students"),
        F.sort_array(F.collect_set("other")).alias("other_credits"),
    )
    return course_stats.filter(F.col("n_mismatched") > 0)
