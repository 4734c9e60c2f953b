"""Find pairs of courses that the same students tend to fail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.functions.measures import is_failure
from gradehouse.operators.skew import lookup_table, salted_join
from gradehouse.sources.scratch import materialize, scratch_table
from gradehouse.warehouse import Warehouse


def find_cofailed_courses(warehouse: Warehouse, min_students: int = 3) -> DataFrame:
    """Return all course pairs where at least ``min_students`` failed both, with exact counts.

    Among students who took both courses, ``lift`` is the ratio of observed co-failures to the
    number expected if the failures were independent.

    To avoid a self-join of all enrollments, candidates are generated from failures only. Each pair
    is then counted by looking up the smaller course's students in the larger course.
    """
    outcomes = scratch_table(
        warehouse.enrollments("grade")
        .dropna(subset=["student_sk", "course_sk"])
        .groupBy("student_sk", "course_sk")
        .agg(F.bool_or(is_failure()).alias("failed"))
    )
    course_sizes = lookup_table(
        outcomes.groupBy("course_sk").agg(F.count("*").alias("size"))
    )
    failures = materialize(outcomes.filter("failed").join(course_sizes, "course_sk"))

    candidates = materialize(_generate_candidate_pairs(failures, min_students))
    frequent_pairs = _count_shared_students(candidates, failures).filter(
        F.col("n_failed_both") >= min_students
    )
    pair_counts = _count_shared_students(
        materialize(frequent_pairs.select("smaller", "larger")), outcomes
    )

    for side in ("smaller", "larger"):
        course_ids = warehouse.dim_course.select(
            F.col("course_sk").alias(side), "course_id"
        )
        course = F.struct("course_id", F.col(f"n_failed_{side}").alias("n_failed"))
        pair_counts = (
            pair_counts.join(course_ids, side)
            .withColumn(side, course)
            .drop("course_id")
        )
    a = F.least("smaller", "larger")
    b = F.greatest("smaller", "larger")
    lift_numerator = F.col("n_failed_both").cast("double") * F.col("n_took_both")
    return pair_counts.select(
        a["course_id"].alias("course_a"),
        b["course_id"].alias("course_b"),
        "n_took_both",
        a["n_failed"].alias("n_failed_a"),
        b["n_failed"].alias("n_failed_b"),
        "n_failed_both",
        (lift_numerator / (a["n_failed"].cast("double") * b["n_failed"])).alias("lift"),
    )


def _generate_candidate_pairs(failures: DataFrame, min_students: int) -> DataFrame:
    """Generate a superset of the frequent pairs using prefix filtering.

    For each course, exclude the ``min_students - 1`` failing students with the most failed courses.
    If ``min_students`` students failed the same two courses, the one with the fewest failures is
    excluded from neither, so no frequent pair is missed. The excluded students are those who would
    otherwise generate the most pairs.
    """
    failure_counts = lookup_table(
        failures.groupBy("student_sk").agg(F.count("*").alias("load"))
    )
    rank_window = Window.partitionBy("course_sk").orderBy(F.desc("load"), "student_sk")
    # Spark also applies this rank limit before the shuffle, so large courses do not cause skew.
    excluded = (
        failures.join(failure_counts, "student_sk")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") < min_students)
    )
    prefixes = materialize(
        failures.join(excluded, ["student_sk", "course_sk"], "left_anti").select(
            "student_sk", F.struct("size", "course_sk").alias("course")
        )
    )
    join_sides = [prefixes.toDF("student_sk", side) for side in ("smaller", "larger")]
    pairs = salted_join(*join_sides, ["student_sk"]).filter(
        F.col("smaller") < F.col("larger")
    )
    pair_keys = pairs.select("smaller.course_sk", "larger.course_sk")
    return pair_keys.toDF("smaller", "larger").distinct()


def _count_shared_students(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each pair, count students with an outcome in both courses and who failed each or both."""

    def select_outcomes(side: str) -> DataFrame:
        return outcomes.select("student_sk", "course_sk", "failed").toDF(
            "student_sk", side, f"failed_{side}"
        )

    return (
        salted_join(pairs, select_outcomes("smaller"), ["smaller"])
        .join(select_outcomes("larger"), ["student_sk", "larger"])
        .groupBy("smaller", "larger")
        .agg(
            F.count("*").alias("n_took_both"),
            F.count_if("failed_smaller").alias("n_failed_smaller"),
            F.count_if("failed_larger").alias("n_failed_larger"),
            F.count_if(F.col("failed_smaller") & F.col("failed_larger")).alias(
                "n_failed_both"
            ),
        )
    )
