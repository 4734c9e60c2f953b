"""Student academic progress metrics.

Window functions here run over one row per student and term, so each window partition is bounded
by the number of terms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.functions.measures import gpa, sum_passed
from gradehouse.functions.terms import term_ordinal
from gradehouse.warehouse import Warehouse

# The values of ``course_type``.
REQUIRED = "Wajib"
ELECTIVE = "Pilihan"

_TERM_COLUMNS = ["academic_year", "semester"]


def compute_student_standings(warehouse: Warehouse) -> DataFrame:
    """Compute earned credits and GPA for every student, including those without enrollments."""
    totals = (
        warehouse.enrollments("grade", how="left")
        .groupBy("student_sk")
        .agg(
            F.sum("credits_earned").alias("credits_earned"),
            gpa(sum_passed("weighted_points"), sum_passed("credits_taken")).alias(
                "gpa"
            ),
        )
    )
    students = warehouse.dim_student.join(totals, "student_sk", "left").fillna(
        0, "credits_earned"
    )
    return students.select("student_id", "student_name", "credits_earned", "gpa")


def compute_credit_progress(warehouse: Warehouse) -> DataFrame:
    """Compute each student's credits by course type and count of failed courses not yet passed."""
    course_totals = (
        warehouse.enrollments("grade", how="left")
        .groupBy("student_sk", "course_sk")
        .agg(
            F.sum("credits_taken").alias("taken"),
            F.sum("credits_earned").alias("earned"),
            F.bool_or("is_passing").alias("passed"),
        )
    )

    def sum_earned_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("earned")))

    course_type = F.coalesce("course_type", F.lit(""))
    aggregations = {
        "credits_taken": F.sum("taken"),
        "credits_earned": F.sum("earned"),
        "required_earned": sum_earned_if(course_type == REQUIRED),
        "elective_earned": sum_earned_if(course_type == ELECTIVE),
        "other_earned": sum_earned_if(~course_type.isin(REQUIRED, ELECTIVE)),
        "n_open_failures": F.count_if(
            F.col("course_id").isNotNull() & ~F.col("passed")
        ),
    }
    student_totals = (
        warehouse.describe(course_totals, "course", how="left")
        .groupBy("student_sk")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    students = warehouse.dim_student.join(student_totals, "student_sk", "left")
    return students.select("student_id", *aggregations).fillna(0)


def compute_term_gpa_trend(warehouse: Warehouse) -> DataFrame:
    """Compute the term GPA, previous term GPA and cumulative GPA for each student and term."""
    term_totals = (
        warehouse.enrollments("grade", "term")
        .dropna(subset=_TERM_COLUMNS)
        .groupBy("student_sk", *_TERM_COLUMNS)
        .agg(
            F.sum("credits_taken").alias("credits_taken"),
            F.sum("credits_earned").alias("earned"),
            sum_passed("weighted_points").alias("points"),
            sum_passed("credits_taken").alias("credits"),
        )
    )
    term_window = Window.partitionBy("student_sk").orderBy(*_TERM_COLUMNS)
    running_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    term_gpa = gpa(F.col("points"), F.col("credits"))
    return warehouse.describe(term_totals, "student").select(
        "student_id",
        *_TERM_COLUMNS,
        "credits_taken",
        F.sum("earned").over(running_window).alias("cumulative_earned"),
        term_gpa.alias("term_gpa"),
        F.lag(term_gpa).over(term_window).alias("previous_term_gpa"),
        gpa(
            F.sum("points").over(running_window), F.sum("credits").over(running_window)
        ).alias("cumulative_gpa"),
    )


def find_low_gpa_streaks(
    warehouse: Warehouse, gpa_threshold: float = 2.0, min_terms: int = 2
) -> DataFrame:
    """Find streaks of at least ``min_terms`` consecutive terms averaging below ``gpa_threshold``.

    The term average includes failed courses, and a term without grades ends a streak.
    """
    threshold = F.lit(gpa_threshold).cast("decimal(9,6)")
    low_terms = (
        warehouse.enrollments("grade", "term")
        .filter(term_ordinal().isNotNull())
        .groupBy("student_sk", *_TERM_COLUMNS)
        .agg(
            F.sum("weighted_points").alias("points"),
            F.sum("credits_taken").alias("credits"),
        )
        .filter(
            (F.col("credits") > 0) & (F.col("points") < threshold * F.col("credits"))
        )
    )
    # Gaps and islands: the term ordinal minus the row number is constant within a streak.
    row_num = F.row_number().over(
        Window.partitionBy("student_sk").orderBy(*_TERM_COLUMNS)
    )
    streaks = (
        low_terms.withColumn("streak", term_ordinal() - row_num)
        .groupBy("student_sk", "streak")
        .agg(
            F.min(F.struct(*_TERM_COLUMNS)).alias("first"),
            F.max(F.struct(*_TERM_COLUMNS)).alias("last"),
            F.count("*").cast("int").alias("n_terms"),
            gpa(F.sum("points"), F.sum("credits")).alias("average"),
        )
        .filter(F.col("n_terms") >= min_terms)
    )
    return warehouse.describe(streaks, "student").select(
        "student_id",
        F.col("first.academic_year").alias("first_year"),
        F.col("first.semester").alias("first_semester"),
        F.col("last.academic_year").alias("last_year"),
        F.col("last.semester").alias("last_semester"),
        "n_terms",
        "average",
    )


def compute_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute retention and active and last-seen counts by entry year and study semester."""
    students = warehouse.dim_student.filter(F.col("entry_year").isNotNull())
    latest_term = F.max("term_number").over(Window.partitionBy("student_sk"))
    study_semester = F.col("term_number") - F.col("entry_year").cast("long") * 2 + 1
    semester_counts = (
        warehouse.enrollments("term")
        .select("student_sk", term_ordinal().alias("term_number"))
        .dropna()
        .distinct()
        .withColumn("is_last", F.col("term_number") == latest_term)
        .join(students, "student_sk")
        .groupBy("entry_year", study_semester.cast("int").alias("study_semester"))
        .agg(F.count("*").alias("n_active"), F.count_if("is_last").alias("n_last_seen"))
    )
    cohort_sizes = students.groupBy("entry_year").agg(F.count("*").alias("cohort_size"))
    return semester_counts.join(cohort_sizes, "entry_year").withColumn(
        "retention", F.col("n_active") / F.col("cohort_size")
    )
