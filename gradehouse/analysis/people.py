"""Deduplicate students who are stored under multiple student IDs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.analysis.duplicates import namesake_links
from gradehouse.operators.components import connected_components
from gradehouse.operators.skew import lookup_table, salted_lookup
from gradehouse.schemas import FACT_ENROLLMENT
from gradehouse.sources.scratch import scratch_table
from gradehouse.warehouse import Warehouse


def deduplicate_students(warehouse: Warehouse) -> tuple[Warehouse, DataFrame]:
    """Merge duplicate students under their smallest ID and return the warehouse and a merge report.

    Each connected component of ``namesake_links`` is treated as one person. Their enrollments are
    deduplicated by course and term, preferring graded enrollments, then the smallest original
    student ID. The report has one row per original student, with ``student_id``, ``kept_id``,
    ``n_kept`` and ``n_dropped``.
    """
    students = warehouse.dim_student
    facts = warehouse.fact_enrollment
    components = connected_components(namesake_links(warehouse)).toDF(
        "student_sk", "person"
    )
    members = scratch_table(
        components.join(students.select("student_sk", "student_id"), "student_sk")
    )
    canonical_ids = members.groupBy("person").agg(
        F.min(F.struct("student_id", "student_sk")).alias("kept")
    )
    id_mapping = lookup_table(
        salted_lookup(members, canonical_ids, "person").drop("person")
    )

    # Give each enrollment with a null course or term its own group so it is never deduplicated.
    null_key_group = F.when(
        F.isnull("course_sk") | F.isnull("term_sk"), F.col("enrollment_pk")
    )
    priority = F.struct(F.isnull("grade_sk"), "student_id", "enrollment_pk")
    affected_facts = scratch_table(facts.join(id_mapping, "student_sk"))
    dedup_groups = affected_facts.groupBy(
        "kept", "course_sk", "term_sk", null_key_group
    )
    retained_keys = dedup_groups.agg(
        F.min(priority)["enrollment_pk"].alias("enrollment_pk")
    )
    duplicate_facts = affected_facts.join(retained_keys, "enrollment_pk", "left_anti")
    drop_flags = lookup_table(
        duplicate_facts.select("enrollment_pk", F.lit(True).alias("dropped"))
    )
    flagged_facts = facts.join(drop_flags, "enrollment_pk", "left")

    remapped_facts = (
        flagged_facts.filter(F.col("dropped").isNull())
        .join(id_mapping, "student_sk", "left")
        .withColumn("student_sk", F.coalesce("kept.student_sk", "student_sk"))
    )
    duplicate_students = id_mapping.filter(
        F.col("student_sk") != F.col("kept.student_sk")
    )
    merged_warehouse = replace(
        warehouse,
        dim_student=students.join(duplicate_students, "student_sk", "left_anti"),
        fact_enrollment=remapped_facts.select(FACT_ENROLLMENT.names),
    )

    enrollment_counts = flagged_facts.groupBy("student_sk").agg(
        F.count_if(F.isnull("dropped")).alias("n_kept"),
        F.count("dropped").alias("n_dropped"),
    )
    merge_report = (
        students.join(id_mapping.drop("student_id"), "student_sk", "left")
        .join(enrollment_counts, "student_sk", "left")
        .withColumn("kept_id", F.coalesce("kept.student_id", "student_id"))
        .select("student_id", "kept_id", "n_kept", "n_dropped")
    )
    return merged_warehouse, merge_report.fillna(0)
