"""Grade distributions and student headcounts, with subtotals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.warehouse import STANDARD_SCALE, Warehouse

STANDARD_LETTERS = tuple(letter for letter, _, _ in STANDARD_SCALE)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14


def build_grade_cube(
    warehouse: Warehouse, letters: Sequence[str] = STANDARD_LETTERS
) -> DataFrame:
    """Count enrollments, students and grades by study program, course type and academic year.

    All subtotals are included. The ``rolled_up`` bitmask distinguishes them from null dimension
    values: 4 means study program is rolled up, 2 course type and 1 academic year.

    The cube is aggregated in stages to avoid expanding the fact rows. Course type and year are
    rolled up per student first, so row counts equal distinct student counts. Each student has one
    program, so those counts are additive across programs.
    """
    grade_letter = F.col("grade_letter")
    count_exprs = {
        "n_enrollments": F.count("*"),
        **{
            f"n_{letter.lower()}": F.count_if(grade_letter == letter)
            for letter in letters
        },
        "n_ungraded": F.count_if(grade_letter.isNull()),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    student = "student_sk"
    course_type = "course_type"
    year = "academic_year"

    per_student = (
        warehouse.enrollments("grade", "term", "course", how="left")
        .groupBy(student, course_type, year)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupingSets(
            [
                [student, course_type, year],
                [student, course_type],
                [student, year],
                [student],
            ],
            *(student, course_type, year),
        )
        .agg(F.grouping_id().alias("level"), *sum_exprs)
    )
    group_cols = ["level", course_type, year]
    cube = (
        warehouse.describe(per_student, "student", how="left")
        .groupingSets(
            [["study_program", *group_cols], group_cols], "study_program", *group_cols
        )
        .agg(
            (F.grouping("study_program") * 4 + F.col("level"))
            .cast("int")
            .alias("rolled_up"),
            F.count(student).alias("n_students"),
            *sum_exprs,
        )
    )
    total_col, *grade_cols = count_exprs
    return cube.select(
        "rolled_up",
        "study_program",
        course_type,
        year,
        total_col,
        "n_students",
        *grade_cols,
    )


def student_headcounts(records: DataFrame) -> DataFrame:
    """Return exact row counts and approximate student counts per course, per term and overall."""

    def build_sketches(group_col: str) -> DataFrame:
        return records.groupBy(F.col(group_col).alias("name")).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("student_id", SKETCH_BITS).alias("sketch"),
        )

    term_sketches = build_sketches("term_name")
    overall_sketch = term_sketches.agg(
        F.lit("all").alias("name"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    all_sketches = (
        build_sketches("course_id")
        .withColumn("level", F.lit("course"))
        .unionByName(term_sketches.withColumn("level", F.lit("term")))
        .unionByName(overall_sketch.withColumn("level", F.lit("all")))
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias(
        "n_students"
    )
    return all_sketches.select("level", "name", "n_rows", estimate)
