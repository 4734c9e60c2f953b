"""Model grade points as a global mean plus a student effect (ability) and a course effect (ease).

The effects minimize squared error with an L2 (ridge) ``penalty``, which shrinks effects with few
results towards zero. They remain distributed throughout: each iteration shuffles them to the cached
result partitions and aggregates. Only a few scalar aggregates are collected to the driver.
"""

import contextlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.operators.skew import (
    lookup_table,
    max_group_rows,
    lookup_table_with_metrics,
    num_shuffle_partitions,
    num_partitions_for,
)
from gradehouse.sources.scratch import scratch_table
from gradehouse.warehouse import Warehouse

MAX_SOLVER_STEPS = 500


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model of student and course effects.

    Attributes:
        mean: The mean grade points of the results, or None if there are no results.
        results: The training data: ``student_sk``, ``course_sk``, ``points`` and any other columns.
        students: ``student_sk``, ``student_effect`` and the result count ``student_results``.
        courses: ``course_sk``, ``course_effect`` and the result count ``course_results``.
    """

    mean: float | None
    results: DataFrame
    students: DataFrame
    courses: DataFrame


@dataclass(frozen=True)
class PartitionedResults:
    """Result keys, cached and pre-partitioned for joins with student and course effects.

    Skewed keys are salted with the ``lane`` column, and their effects are replicated to each bucket.
    """

    by_student: DataFrame
    by_course: DataFrame

    def joined(self, dimension: str, effects: DataFrame) -> DataFrame:
        """Join each result to its student or course row, shuffling only ``effects``."""
        salts = F.explode(
            F.sequence(F.lit(0), _salt_bucket_count(effects, dimension) - 1)
        )
        results = getattr(self, f"by_{dimension}")
        return results.join(
            effects.withColumn("lane", salts), [f"{dimension}_sk", "lane"]
        )


@contextlib.contextmanager
def laid_out(results: DataFrame) -> Iterator[PartitionedResults]:
    """Cache materialized results partitioned by student and by course, and unpersist on exit."""

    def partition_by(dimension: str) -> DataFrame:
        key = f"{dimension}_sk"
        counts = results.groupBy(key).agg(F.count("*").alias(f"{dimension}_results"))
        skewed_keys = counts.select(
            key, _salt_bucket_count(counts, dimension).alias("lanes")
        ).filter(F.col("lanes") > 1)
        salt = F.pmod(
            F.xxhash64("student_sk", "course_sk"), F.coalesce("lanes", F.lit(1))
        )
        return (
            results.join(lookup_table(skewed_keys), key, "left")
            .select("student_sk", "course_sk", "excess", salt.alias("lane"))
            .repartition(num_shuffle_partitions(results.sparkSession), key, "lane")
            .sortWithinPartitions(key, "lane")
            .persist()
        )

    layouts = PartitionedResults(partition_by("student"), partition_by("course"))
    try:
        yield layouts
    finally:
        layouts.by_student.unpersist()
        layouts.by_course.unpersist()


@dataclass(frozen=True)
class StudentBlocks:
    """Size-bounded blocks that co-locate each student's results, and classmates where possible.

    Each solver iteration shuffles one value per course and block instead of one per result. How
    well classmates are co-located affects only the shuffle size, not the solution.

    Attributes:
        results: ``block``, ``student_sk`` and ``course_sk``, partitioned by block and cached.
        routes: Distinct ``block`` and ``course_sk`` pairs, partitioned by course and cached.
        crowded: Skewed students with too many results for one block, or None if there are none.
    """

    results: DataFrame
    routes: DataFrame
    crowded: DataFrame | None


@contextlib.contextmanager
def in_blocks(
    layouts: PartitionedResults, students: DataFrame, courses: DataFrame
) -> Iterator[StudentBlocks]:
    """Partition results into cached blocks, using the result counts per student and per course."""
    spark = students.sparkSession
    student_size = F.col("student_results")
    max_rows = max_group_rows(spark)
    stats = students.agg(
        F.sum(student_size), F.avg(student_size), F.max(student_size)
    ).first()
    n_results, avg_student_size, max_student_size = (stat or 1 for stat in stats)

    # The co-location key (home) is a student's largest course whose students would fit in one block.
    course_size = F.col("course_results")
    course_rank = F.when(
        course_size * avg_student_size <= max_rows,
        course_size * 2**32 + F.hash("course_sk"),
    )
    colocation_key = F.coalesce(F.max(course_rank), F.col("student_sk"))
    n_buckets = math.ceil(n_results / max_rows)
    bucket = F.pmod(F.xxhash64("home"), F.lit(n_buckets))
    row_offset = (
        F.sum(student_size).over(
            Window.partitionBy(bucket).orderBy("home", "student_sk")
        )
        - student_size
    )
    assignments = (
        layouts.joined("course", courses)
        .groupBy("student_sk")
        .agg(F.count("*").alias("student_results"), colocation_key.alias("home"))
        .filter(student_size <= max_rows)
        .withColumn("block", bucket + F.floor(row_offset / max_rows) * n_buckets)
    )

    def repartition_and_cache(df: DataFrame, key: str) -> DataFrame:
        partitioned = df.repartition(num_partitions_for(spark, n_results), key)
        return partitioned.sortWithinPartitions(key).persist()

    assigned_results = layouts.joined("student", lookup_table(assignments))
    results = repartition_and_cache(
        assigned_results.select("block", "student_sk", "course_sk"), "block"
    )
    block_courses = repartition_and_cache(
        scratch_table(results.select("block", "course_sk").distinct()), "course_sk"
    )
    skewed_students = students.filter(student_size > max_rows).select("student_sk")
    try:
        yield StudentBlocks(
            results,
            block_courses,
            lookup_table(skewed_students) if max_student_size > max_rows else None,
        )
    finally:
        block_courses.unpersist()
        results.unpersist()


def fit_effects(results: DataFrame, penalty: float, tolerance: float) -> EffectsModel:
    """Fit student and course effects to within ``tolerance`` of the exact solution.

    Student effects have a closed form given the course effects, which leaves one linear system over
    the courses. It is solved by preconditioned conjugate gradients, using the variant with one
    reduction per iteration (Chronopoulos and Gear, 1989). Each row is diagonally dominant by a
    ``margin``, so the largest residual-to-margin ratio bounds the error of every effect.
    """
    results, mean = _center_results(results)
    with laid_out(results) as layouts:
        courses = _solve_course_effects(layouts, penalty, tolerance)
        return EffectsModel(
            mean, results, _compute_student_effects(layouts, penalty, courses), courses
        )


def _solve_course_effects(
    layouts: PartitionedResults, penalty: float, tolerance: float
) -> DataFrame:
    students = _compute_student_effects(layouts, penalty)
    residual = F.sum(F.col("excess") - F.col("student_effect"))
    state = lookup_table(
        layouts.joined("student", students)
        .groupBy("course_sk")
        .agg(
            F.count("*").alias("course_results"),
            (penalty + F.sum(penalty / (F.col("student_results") + penalty))).alias(
                "margin"
            ),
            (residual / (F.count("*") + penalty)).alias("step"),
            *(
                F.lit(0.0).alias(name)
                for name in ("course_effect", "direction", "direction_image")
            ),
        )
    )
    with in_blocks(layouts, students, state) as blocks:
        return _run_solver(layouts, blocks, state, penalty, tolerance)


def _run_solver(
    layouts: PartitionedResults,
    blocks: StudentBlocks,
    state: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    # "step" is the preconditioned residual (residual / diagonal); "*_image" is a matrix-vector product.
    precond_residual = F.col("step")
    diagonal = F.col("course_results") + penalty
    prev_energy = prev_alpha = float("inf")
    for _ in range(MAX_SOLVER_STEPS):
        state, metrics = lookup_table_with_metrics(
            _with_matrix_vector_product(layouts, blocks, state, penalty),
            energy=F.sum(diagonal * precond_residual * precond_residual),
            curvature=F.sum(F.col("step_image") * precond_residual),
            error_bound=F.coalesce(
                F.max(F.abs(diagonal * precond_residual) / F.col("margin")), F.lit(0.0)
            ),
        )
        if metrics["error_bound"] <= tolerance:
            return state.select("course_sk", "course_results", "course_effect")

        beta = metrics["energy"] / prev_energy
        alpha = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / prev_alpha
        )
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = F.col("step_image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "course_effect": F.col("course_effect") + alpha * direction,
                "step": precond_residual - alpha * direction_matvec / diagonal,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        ).drop("step_image")
        prev_energy, prev_alpha = metrics["energy"], alpha
    raise RuntimeError(f"The effects did not settle within {MAX_SOLVER_STEPS} steps")


def difficulty_adjusted_grades(
    warehouse: Warehouse, penalty: float = 5.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return raw and adjusted mean grade points for each student and course.

    A student's adjusted points are their expected points in a course of average difficulty. A
    course's adjusted points are the expected points of an average student taking it.
    """
    results = warehouse.enrollments("grade", "course", "student").select(
        "student_sk", "course_sk", F.col("grade_points").cast("double").alias("points")
    )
    model = fit_effects(results, penalty, tolerance)

    def build_report(dimension: str, effects: DataFrame) -> DataFrame:
        means = model.results.groupBy(f"{dimension}_sk").agg(
            F.avg("points").alias("mean_points")
        )
        return warehouse.describe(
            means.join(effects, f"{dimension}_sk"), dimension
        ).select(
            F.lit(dimension).alias("kind"),
            F.col(f"{dimension}_id").alias("id"),
            F.col(f"{dimension}_results").alias("n_enrollments"),
            "mean_points",
            (F.col(f"{dimension}_effect") + model.mean).alias("adjusted_points"),
        )

    return build_report("student", model.students).unionByName(
        build_report("course", model.courses)
    )


def _center_results(results: DataFrame) -> tuple[DataFrame, float | None]:
    """Materialize results for reuse; return them with centered points (``excess``) and the mean."""
    materialized = scratch_table(results)
    mean = materialized.agg(F.avg("points")).first()[0]
    return materialized.withColumn("excess", F.col("points") - mean), mean


def _compute_student_effects(
    layouts: PartitionedResults, penalty: float, courses: DataFrame | None = None
) -> DataFrame:
    """Compute the optimal student effects given the course effects, which default to zero."""
    results = layouts.by_student
    residual = F.col("excess")
    if courses is not None:
        results = layouts.joined("course", courses)
        residual -= F.col("course_effect")
    effects = results.groupBy("student_sk").agg(
        F.count("*").alias("student_results"),
        (F.sum(residual) / (F.count("*") + penalty)).alias("student_effect"),
    )
    return lookup_table(effects)


def _salt_bucket_count(counts: DataFrame, dimension: str) -> Column:
    return F.ceil(F.col(f"{dimension}_results") / max_group_rows(counts.sparkSession))


def _with_matrix_vector_product(
    layouts: PartitionedResults, blocks: StudentBlocks, state: DataFrame, penalty: float
) -> DataFrame:
    """Add ``step_image``, the system matrix times ``step``, from diagonal and student cross terms."""
    cross_terms = _cross_terms_for_blocks(blocks, state, penalty)
    if blocks.crowded is not None:
        cross_terms = cross_terms.union(
            _cross_terms_for_skewed_students(layouts, blocks.crowded, state, penalty)
        )
    diagonal_terms = state.withColumn(
        "step_image", (F.col("course_results") + penalty) * F.col("step")
    )
    # Each course has one state row, so summing every column totals the product and preserves the state.
    sums = [
        F.sum(name).alias(name) for name in diagonal_terms.drop("course_sk").columns
    ]
    return (
        diagonal_terms.unionByName(cross_terms, allowMissingColumns=True)
        .groupBy("course_sk")
        .agg(*sums)
    )


def _cross_terms_for_blocks(
    blocks: StudentBlocks, state: DataFrame, penalty: float
) -> DataFrame:
    def compute_cross_terms(results: pa.Table, residuals: pa.Table) -> pa.Table:
        residuals = residuals.sort_by("course_sk")
        course_idx = np.searchsorted(
            residuals["course_sk"].to_numpy(), results["course_sk"].to_numpy()
        )
        student_idx = np.unique(results["student_sk"].to_numpy(), return_inverse=True)[
            1
        ]
        student_totals = np.bincount(
            student_idx, residuals["step"].to_numpy()[course_idx]
        )
        student_terms = -student_totals / (np.bincount(student_idx) + penalty)
        cross_terms = np.bincount(course_idx, student_terms[student_idx])
        return pa.table(
            {"course_sk": residuals["course_sk"], "step_image": cross_terms}
        )

    residuals = blocks.routes.join(state, "course_sk").select(
        "block", "course_sk", "step"
    )
    cogrouped = blocks.results.groupBy("block").cogroup(residuals.groupBy("block"))
    schema = residuals.select("course_sk", F.col("step").alias("step_image")).schema
    return cogrouped.applyInArrow(compute_cross_terms, schema)


def _cross_terms_for_skewed_students(
    layouts: PartitionedResults,
    skewed_students: DataFrame,
    state: DataFrame,
    penalty: float,
) -> DataFrame:
    cross_term = -F.sum("step") / (F.count("*") + penalty)
    student_terms = (
        layouts.joined("course", state)
        .join(skewed_students, "student_sk", "left_semi")
        .groupBy("student_sk")
        .agg(F.count("*").alias("student_results"), cross_term.alias("step_image"))
    )
    return layouts.joined("student", student_terms).select("course_sk", "step_image")
