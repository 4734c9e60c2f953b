"""Profile a staged batch of course records and preview the effect of loading it.

Rows with the same ``doc_id`` and ``row_no`` are redelivered duplicates and are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.analysis.transcripts import enrollment_listing
from gradehouse.operators.merge import last_written, net_enrollments, resolve_keys
from gradehouse.operators.skew import lookup_table
from gradehouse.operators.upsert import assign_surrogate_keys
from gradehouse.operators.validation import grade_records, get_loadable_records
from gradehouse.schemas import ENROLLMENT_KEY, GRAIN, MEASURES, RECORD_KEY
from gradehouse.warehouse import Warehouse


def resolve_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each record's surrogate keys and measures. Keys are null for new dimension values."""
    deduped = records.select(
        *RECORD_KEY, *ENROLLMENT_KEY, "credits", "grade_letter"
    ).distinct()
    resolved = grade_records(resolve_keys(deduped, warehouse), warehouse.dim_grade)
    grade_cols = ["grade_sk", "grade_points", "is_passing"]
    return resolved.select(
        *RECORD_KEY, *GRAIN, *grade_cols, "credits_earned", "weighted_points"
    )


def resolve_enrollment_keys(
    records: DataFrame, warehouse: Warehouse, assigned_keys: DataFrame
) -> DataFrame:
    """Resolve a surrogate key for each enrollment in a batch.

    Use ``stored_pk`` if present, then the key in ``assigned_keys``, and otherwise generate one.
    Generated keys are greater than all stored and assigned keys.
    """
    stored = warehouse.enrollments("term", "course", "student").select(
        *ENROLLMENT_KEY, F.col("enrollment_pk").alias("stored_pk")
    )
    staged = (
        records.select(ENROLLMENT_KEY)
        .distinct()
        .join(stored, ENROLLMENT_KEY, "left")
        .join(assigned_keys, ENROLLMENT_KEY, "left")
        .withColumn("enrollment_pk", F.coalesce("stored_pk", "enrollment_pk"))
    )
    used_keys = warehouse.fact_enrollment.unionByName(
        assigned_keys, allowMissingColumns=True
    )
    return assign_surrogate_keys(staged, "enrollment_pk", ENROLLMENT_KEY, used_keys)


def find_key_conflicts(warehouse: Warehouse, assigned_keys: DataFrame) -> DataFrame:
    """Return surrogate key assignments that conflict with the warehouse.

    Either the enrollment is stored under a different key, or the key belongs to another enrollment.
    """
    stored = warehouse.enrollments("term", "course", "student", how="left")
    unmatched = assigned_keys.join(stored, assigned_keys.columns, "left_anti")
    natural_key_conflicts = unmatched.join(stored, ENROLLMENT_KEY, "left_semi")
    return natural_key_conflicts.unionByName(
        unmatched.join(stored, "enrollment_pk", "left_semi")
    )


def build_change_feed(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the inserts and measure updates that a load would apply, with old and new values."""
    incoming = net_enrollments(get_loadable_records(records, warehouse.dim_grade))
    stored = warehouse.enrollments("term", "course", "student").select(
        *ENROLLMENT_KEY,
        F.col("grade_sk").alias("old_grade_sk"),
        F.struct(*MEASURES).alias("old"),
    )
    is_new = F.col("old").isNull()
    changed = (
        incoming.join(stored, ENROLLMENT_KEY, "left")
        .filter(is_new | (F.col("old") != F.struct(*MEASURES)))
        .withColumn(
            "grade_sk",
            F.when(is_new, F.col("grade_sk")).otherwise(F.col("old_grade_sk")),
        )
    )
    return warehouse.describe(changed, "grade", how="left").select(
        *ENROLLMENT_KEY,
        F.when(is_new, "insert").otherwise("update").alias("change"),
        "grade_letter",
        *(F.col("old")[measure].alias(f"old_{measure}") for measure in MEASURES),
        *MEASURES,
    )


def find_unknown_grades(records: DataFrame, dim_grade: DataFrame) -> DataFrame:
    """Summarize records with unknown grades by raw grade letter and term.

    These records would be loaded but would not appear in any report.
    """
    return (
        grade_records(records, dim_grade)
        .filter(F.col("grade_sk").isNull())
        .select(*RECORD_KEY, "student_id", "credits", "grade_letter", "term_name")
        .distinct()
        .groupBy("grade_letter", "term_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("doc_id").alias("n_documents"),
            F.count_distinct("student_id").alias("n_students"),
            F.sum(F.coalesce("credits", F.lit(0))).alias("credits"),
        )
    )


def summarize_superseded_documents(records: DataFrame) -> DataFrame:
    """Count each document's enrollments and how many of them it was the first or last to list."""
    doc_enrollments = records.select("doc_id", *ENROLLMENT_KEY).distinct()
    doc_bounds = doc_enrollments.groupBy(*ENROLLMENT_KEY).agg(
        F.min("doc_id").alias("n_first"), F.max("doc_id").alias("n_last")
    )
    # Count doc_id occurrences instead of joining the bounds back, which would skew on hot keys.
    occurrences = doc_bounds.unpivot(
        [], ["n_first", "n_last"], "counter", "doc_id"
    ).unionByName(
        doc_enrollments.select("doc_id", F.lit("n_enrollments").alias("counter"))
    )
    counters = ["n_enrollments", "n_first", "n_last"]
    return (
        occurrences.groupBy("doc_id")
        .agg(*(F.count_if(F.col("counter") == name).alias(name) for name in counters))
        .withColumn("superseded", F.col("n_last") == 0)
    )


def reconcile_latest_transcripts(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return differences between each student's latest staged transcript and stored enrollments."""
    latest_docs = lookup_table(
        records.groupBy("student_id").agg(F.max("doc_id").alias("doc_id"))
    )
    latest_records = (
        records.join(latest_docs, ["student_id", "doc_id"], "left_semi")
        .groupBy(*ENROLLMENT_KEY)
        .agg(last_written("grade_letter", "credits").alias("last"))
        .select(*ENROLLMENT_KEY, "last.*")
    )

    def select_for_comparison(
        df: DataFrame, alias: str, letter_col: str, credits_col: str
    ) -> DataFrame:
        values = F.struct(
            F.col(letter_col).alias("letter"), F.col(credits_col).alias("credits")
        )
        return df.select(*ENROLLMENT_KEY, values.alias(alias))

    enrollments = enrollment_listing(warehouse.of_students(latest_docs))
    graded = grade_records(latest_records, warehouse.dim_grade)
    document_df = select_for_comparison(graded, "document", "scale_letter", "credits")
    stored_df = select_for_comparison(
        enrollments, "stored", "grade_letter", "credits_taken"
    )

    document = F.col("document")
    stored = F.col("stored")
    mismatch_type = (
        F.when(stored.isNull(), "not_stored")
        .when(document.isNull(), "not_in_document")
        .when(document != stored, "different")
    )
    return (
        document_df.join(stored_df, ENROLLMENT_KEY, "full")
        .filter(mismatch_type.isNotNull())
        .select(
            *ENROLLMENT_KEY,
            mismatch_type.alias("finding"),
            document["letter"].alias("document_letter"),
            stored["letter"].alias("stored_letter"),
            document["credits"].alias("document_credits"),
            stored["credits"].alias("stored_credits"),
        )
    )
