"""Infer study programs from course enrollments, since no load populates them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.skew import join_skewed, lookup_table_with_metrics
from gradehouse.sources.scratch import scratch_table
from gradehouse.warehouse import Warehouse

# Scores are summed in fixed point at this resolution, so totals do not depend on summation order.
RESOLUTION = 1e-6


def infer_study_programs(warehouse: Warehouse) -> DataFrame:
    """Return the stored program and a ``predicted_program`` for each student with an enrollment.

    Uses sparse naive Bayes. A course contributes evidence for each program among its students,
    based on their count relative to the program's size. Each student is scored against those
    programs and the largest program, which no other program can outscore on its prior alone. The
    student's own label is excluded from all counts (leave-one-out), so comparing the two columns
    measures accuracy.
    """
    enrollments = (
        warehouse.fact_enrollment.select("student_sk", "course_sk").dropna().distinct()
    )
    enrollments = warehouse.describe(enrollments, "student").select(
        *enrollments.columns, "study_program"
    )
    # Co-locate each student's courses so scores are partially aggregated before the shuffle.
    enrollments = scratch_table(
        enrollments.hint("rebalance", "student_sk").sortWithinPartitions("student_sk")
    )
    students = enrollments.select("student_sk", "study_program").distinct()
    program = F.col("study_program").alias("program")
    program_sizes, metrics = lookup_table_with_metrics(
        students.dropna().groupBy(program).agg(F.count("*").alias("size")),
        n_labelled=F.sum("size"),
    )

    counts = (
        enrollments.dropna()
        .groupBy("course_sk", program)
        .agg(F.count("*").alias("n_students"))
    )
    peer_counts = join_skewed(enrollments, scratch_table(counts), "course_sk")
    n_peers = (F.col("n_students") - _own_program_indicator(F.col("program"))).alias(
        "n_peers"
    )
    peer_counts = peer_counts.select(*students.columns, n_peers, "program")
    # Leaving one student out can demote at most one program, so keep the two largest.
    largest_programs = [
        row.program for row in program_sizes.orderBy(F.desc("size"), "program").take(2)
    ]
    fallback_program = F.explode(F.lit(largest_programs).cast("array<string>"))
    fallback_candidates = students.select("*", F.lit(0), fallback_program)
    candidates = peer_counts.union(fallback_candidates).join(program_sizes, "program")

    n_others = metrics["n_labelled"] - F.col("study_program").isNotNull().cast("int")
    prior = F.try_divide(
        F.col("size") - _own_program_indicator(F.col("program")), n_others
    )
    log_likelihood = _to_fixed_point(
        F.log(F.try_divide(prior + F.col("n_peers"), prior))
    )
    score = (F.sum(log_likelihood) + F.min(_to_fixed_point(F.log(prior)))).alias(
        "score"
    )
    scores = candidates.groupBy("student_sk", "program").agg(score).dropna()
    best_program = F.min(F.struct(-F.col("score"), "program"))["program"].alias(
        "predicted_program"
    )
    predictions = scores.groupBy("student_sk").agg(best_program)
    all_students = students.select("student_sk").join(predictions, "student_sk", "left")
    return warehouse.describe(all_students, "student").select(
        "student_id", "study_program", "predicted_program"
    )


def _own_program_indicator(program: Column) -> Column:
    return program.eqNullSafe(F.col("study_program")).cast("int")


def _to_fixed_point(value: Column) -> Column:
    return (value / RESOLUTION).cast("long")
