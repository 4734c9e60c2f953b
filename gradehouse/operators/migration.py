"""Migrate legacy students and enrollments, assigning surrogate keys unused by either system.

Students are matched on student id, and existing rows are never updated. Invalid rows are
quarantined with a ``reason``. Rows that already exist are skipped, so the migration is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.functions.logic import any_of
from gradehouse.functions.text import exceeds_length
from gradehouse.operators.skew import broadcast_if_small, lookup_table, salted_lookup
from gradehouse.operators.upsert import assign_surrogate_keys
from gradehouse.schemas import (
    DIM_STUDENT,
    FACT_ENROLLMENT,
    GRAIN,
    MAX_LENGTHS,
    MEASURES,
)
from gradehouse.sources.scratch import scratch_table
from gradehouse.warehouse import Warehouse


@dataclass(frozen=True)
class MigrationSplit:
    """Rows to insert with new keys (``added``) and rejected source rows (``quarantine``)."""

    added: DataFrame
    quarantine: DataFrame


def split_legacy_students(
    warehouse: Warehouse, source: DataFrame, enrollments: DataFrame
) -> MigrationSplit:
    """Split legacy students into rows to insert and rows to quarantine.

    New students are deduplicated by id, keeping the name that sorts first, and assigned a surrogate
    key that no source row references. Quarantine reasons are ``missing_value`` and ``too_long``.
    """
    validated = _validate_students(source)
    details = F.min(F.struct("student_name", "entry_year", "study_program")).alias(
        "details"
    )
    new_rows = (
        validated.filter(F.col("reason").isNull())
        .groupBy("student_id")
        .agg(details)
        .join(
            warehouse.dim_student.select("student_id", "student_sk"),
            "student_id",
            "left",
        )
        .filter(F.col("student_sk").isNull())
        .select("student_sk", "student_id", "details.*")
    )
    foreign_keys = enrollments.select("student_sk")
    used_keys = (
        warehouse.dim_student.unionByName(source)
        .select("student_sk")
        .union(foreign_keys)
    )
    added = scratch_table(
        assign_surrogate_keys(new_rows, "student_sk", ["student_id"], used_keys)
    )
    return MigrationSplit(
        added, validated.filter(F.col("reason").isNotNull()).distinct()
    )


def split_legacy_enrollments(
    warehouse: Warehouse,
    students: DataFrame,
    added_students: DataFrame,
    source: DataFrame,
) -> MigrationSplit:
    """Split legacy enrollments into rows to insert and rows to quarantine.

    Each new enrollment is inserted once, provided its valid rows have the same grade and measures.
    A source ``student_sk`` resolves to the existing student with that key, falling back to its id
    in the legacy ``students`` if unambiguous. Quarantine reasons are ``unknown_student``,
    ``unknown_course``, ``unknown_term``, ``unknown_grade``, ``missing_value`` and ``disagreement``.
    """
    student_key_map = _map_student_keys(warehouse, students, added_students)
    rows = source.distinct().join(student_key_map, "student_sk", "left")
    reason = F.when(F.col("person").isNull(), "unknown_student")
    for dimension in ("course", "term", "grade"):
        key = f"{dimension}_sk"
        match_col = f"has_{dimension}"
        dim_keys = warehouse.tables()[f"dim_{dimension}"].select(
            key, F.lit(True).alias(match_col)
        )
        rows = rows.join(broadcast_if_small(dim_keys), key, "left")
        is_required = F.col(key).isNotNull() | F.lit(dimension != "grade")
        reason = reason.when(
            is_required & F.col(match_col).isNull(), f"unknown_{dimension}"
        )
    reason = reason.when(any_of(map(F.isnull, MEASURES)), "missing_value")
    grain = F.struct(F.col("person").alias("student_sk"), "course_sk", "term_sk")
    validated = scratch_table(
        rows.select(
            *FACT_ENROLLMENT.names, grain.alias("grain"), reason.alias("reason")
        )
    )

    valid = validated.filter(F.col("reason").isNull())
    result = F.struct("grade_sk", *MEASURES)
    grain_results = scratch_table(
        valid.groupBy("grain").agg(
            F.min(result).alias("result"),
            (F.min(result) == F.max(result)).alias("agreed"),
        )
    )
    new_rows = (
        grain_results.filter("agreed")
        .select(F.lit(None).cast("long").alias("enrollment_pk"), "grain.*", "result.*")
        .join(warehouse.fact_enrollment, GRAIN, "left_anti")
    )
    used_keys = warehouse.fact_enrollment.unionByName(source)
    added = assign_surrogate_keys(new_rows, "enrollment_pk", GRAIN, used_keys).select(
        FACT_ENROLLMENT.names
    )

    conflicts = salted_lookup(valid, grain_results.drop("result"), "grain").filter(
        ~F.col("agreed")
    )
    invalid = validated.filter(F.col("reason").isNotNull()).drop("grain")
    quarantined_conflicts = conflicts.select(
        *FACT_ENROLLMENT.names, F.lit("disagreement")
    )
    return MigrationSplit(added, invalid.union(quarantined_conflicts))


def _validate_students(students: DataFrame) -> DataFrame:
    length_limited_cols = [name for name in DIM_STUDENT.names if name in MAX_LENGTHS]
    is_too_long = any_of(
        exceeds_length(name, MAX_LENGTHS[name]) for name in length_limited_cols
    )
    is_incomplete = F.isnull("student_id") | F.isnull("student_name")
    reason = F.when(is_incomplete, "missing_value").when(is_too_long, "too_long")
    return students.withColumn("reason", reason)


def _map_student_keys(
    warehouse: Warehouse, students: DataFrame, added: DataFrame
) -> DataFrame:
    """Map each resolvable source ``student_sk`` to its warehouse surrogate key (``person``)."""
    existing = warehouse.dim_student
    all_students = existing.unionByName(added).select(
        "student_id", F.col("student_sk").alias("person")
    )
    legacy_keys = (
        _validate_students(students)
        .filter(F.col("reason").isNull())
        .groupBy("student_sk")
        .agg(
            F.min("student_id").alias("student_id"),
            F.max("student_id").alias("other_id"),
        )
        .filter(F.col("student_id") == F.col("other_id"))
        .join(all_students, "student_id")
        .select("student_sk", "person")
    )
    existing_keys = existing.select("student_sk", F.col("student_sk").alias("own"))
    key_map = legacy_keys.join(existing_keys, "student_sk", "full")
    return lookup_table(
        key_map.select("student_sk", F.coalesce("own", "person").alias("person"))
    )
