"""Student GPA rankings.

GPA is total weighted points divided by total credits over a student's passed enrollments.
Both totals exclude failures and include every passed retake.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.concurrency import map_concurrently
from gradehouse.functions.formats import format_ranking_line
from gradehouse.functions.measures import gpa, sum_passed
from gradehouse.operators.numbering import number_rows, number_rows_within_groups
from gradehouse.operators.skew import broadcast_if_small
from gradehouse.sources.scratch import materialize
from gradehouse.warehouse import Warehouse

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def compute_student_gpas(warehouse: Warehouse) -> DataFrame:
    """Compute ``gpa`` for students with a passing grade; null if their passed credits total 0."""
    totals = (
        warehouse.enrollments("grade")
        .filter("is_passing")
        .groupBy("student_sk")
        .agg(gpa(F.sum("weighted_points"), F.sum("credits_taken")).alias("gpa"))
    )
    return warehouse.describe(totals, "student")


def gpa_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank students from 1 by descending GPA, nulls last, breaking ties by student id."""
    columns = ["student_id", "student_name", "gpa"]
    ranked = number_rows(
        compute_student_gpas(warehouse).select(columns), _ranking_order()
    )
    return ranked.select("position", *columns)


def get_top_student(warehouse: Warehouse) -> DataFrame:
    """Return the top-ranked student, if any, without a full sort."""
    return compute_student_gpas(warehouse).orderBy(_ranking_order()).limit(1)


def gpa_report(ranking: DataFrame) -> DataFrame:
    """Format a ranking as printable lines."""
    line = format_ranking_line(F.col("position"), F.col("student_name"), F.col("gpa"))
    return ranking.select("position", line.alias("line"))


def compute_rank_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare each student's GPA and position before and after a load, using their latest name."""

    def build_prefixed_ranking(prefix: str, warehouse: Warehouse) -> DataFrame:
        renames = {"gpa": f"{prefix}_gpa", "position": f"{prefix}_position"}
        return gpa_ranking(warehouse).drop("student_name").withColumnsRenamed(renames)

    rankings = map_concurrently(build_prefixed_ranking, {"old": before, "new": after})
    comparison = rankings["old"].join(rankings["new"], "student_id", "full")
    return comparison.join(after.dim_student, "student_id").select(
        "student_id",
        "student_name",
        "old_gpa",
        "new_gpa",
        "old_position",
        "new_position",
        (F.col("old_position") - F.col("new_position")).alias("places_gained"),
    )


def rank_by_grade_scales(warehouse: Warehouse, scales: DataFrame) -> DataFrame:
    """Rank students under each named grade scale, recomputing GPA from its grade points.

    A letter grade is included only if the scale defines it as passing.
    """
    credits_by_grade = warehouse.fact_enrollment.groupBy("student_sk", "grade_sk").agg(
        F.sum("credits_taken").alias("credits")
    )
    totals = (
        warehouse.describe(credits_by_grade, "grade", "student")
        .select("student_id", "grade_letter", "credits")
        .join(broadcast_if_small(scales).filter("is_passing"), "grade_letter")
        .groupBy("scale_name", "student_id")
        .agg(
            F.sum("credits").alias("credits"),
            gpa(
                F.sum(F.col("grade_points") * F.col("credits")), F.sum("credits")
            ).alias("gpa"),
        )
    )
    return number_rows_within_groups(
        materialize(totals), ["scale_name"], _ranking_order()
    )


def compute_best_attempt_gpa(warehouse: Warehouse) -> DataFrame:
    """Compute the standard GPA and a GPA over each course's best attempt, even if it failed."""
    attempt = F.struct("grade_points", "credits_taken", "weighted_points")
    courses = (
        warehouse.enrollments("grade")
        .groupBy("student_sk", "course_sk")
        .agg(
            F.max(F.when(F.col("course_sk").isNotNull(), attempt)).alias("best"),
            sum_passed("weighted_points").alias("passed_points"),
            sum_passed("credits_taken").alias("passed_credits"),
        )
    )
    students = courses.groupBy("student_sk").agg(
        F.count("best").alias("n_courses"),
        gpa(F.sum("best.weighted_points"), F.sum("best.credits_taken")).alias(
            "best_gpa"
        ),
        gpa(F.sum("passed_points"), F.sum("passed_credits")).alias("standard_gpa"),
    )
    return warehouse.describe(
        students.filter(F.col("n_courses") > 0), "student"
    ).select("student_id", "n_courses", "best_gpa", "standard_gpa")


def rank_within_cohorts(warehouse: Warehouse) -> DataFrame:
    """Compute each student's rank and percentile within their study program and entry year.

    The window functions run over each cohort's GPA histogram. GPAs have six decimal places, so a
    histogram has at most a few million rows regardless of cohort size.
    """
    students = materialize(
        compute_student_gpas(warehouse)
        .filter(F.col("gpa").isNotNull())
        .select(
            "student_id", F.struct("study_program", "entry_year").alias("cohort"), "gpa"
        )
    )
    cohort_window = Window.partitionBy("cohort")
    histogram = students.groupBy("cohort", "gpa").agg(F.count("*").alias("n_tied"))
    histogram = histogram.withColumns(
        {
            "cohort_size": F.sum("n_tied").over(cohort_window),
            "n_at_most": F.sum("n_tied").over(cohort_window.orderBy("gpa")),
        }
    )
    size = F.col("cohort_size")
    cumulative_count = F.col("n_at_most")
    median_low = F.min(F.when(cumulative_count * 2 >= size, F.col("gpa"))).over(
        cohort_window
    )
    median_high = F.min(F.when(cumulative_count * 2 > size, F.col("gpa"))).over(
        cohort_window
    )
    cohort_stats = histogram.withColumn("cohort_median", (median_low + median_high) / 2)
    return students.join(cohort_stats, ["cohort", "gpa"]).select(
        "student_id",
        "cohort.*",
        "gpa",
        size,
        (size - cumulative_count + 1).alias("cohort_rank"),
        (cumulative_count / size).alias("percentile"),
        "cohort_median",
    )


def estimate_gpa_percentiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate GPA percentiles per entry year and overall (``all``) using mergeable sketches."""
    year = F.coalesce(F.col("entry_year").cast("string"), F.lit("unknown"))
    quantiles = [percentile / 100 for percentile in percentiles]
    cohorts = (
        compute_student_gpas(warehouse)
        .filter(F.col("gpa").isNotNull())
        .select("gpa", F.explode(F.array(year, F.lit("all"))).alias("cohort"))
        .groupBy("cohort")
        .agg(
            F.count("*").alias("n_students"),
            F.percentile_approx("gpa", quantiles, PERCENTILE_ACCURACY).alias("gpa"),
        )
    )
    cutoffs = F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "gpa"))
    return cohorts.select("cohort", "n_students", cutoffs).select(
        "cohort", "percent", "n_students", "gpa"
    )


def _ranking_order() -> list[Column]:
    return [F.desc_nulls_last("gpa"), F.asc("student_id")]
