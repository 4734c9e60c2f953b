"""Jobs that merge staged records into the warehouse, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse import ingest
from gradehouse.analysis import batches
from gradehouse.analysis.rankings import gpa_ranking
from gradehouse.analysis.transcripts import enrollment_listing
from gradehouse.operators import merge
from gradehouse.operators.skew import lookup_table
from gradehouse.operators.validation import (
    filter_accepted_records,
    summarize_document_validation,
    grade_records,
    get_loadable_records,
)
from gradehouse.schemas import ENROLLMENT_KEY, MEASURES
from gradehouse.sources.snapshots import open_store
from gradehouse.sources.tables import read_table
from gradehouse.warehouse import Warehouse


def load_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    replace_grades: bool = False
) -> DataFrame:
    """Merge the staged records into the warehouse, publish it, and return its enrollments."""
    warehouse = ingest.load_records(
        open_store(spark, target).draft(),
        Warehouse.read(spark, data_dir),
        _read_records(spark, data_dir),
        replace_grades=replace_grades,
    )
    return enrollment_listing(warehouse)


def load_records_replacing_grades(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load records, overwriting existing grades with corrections, and return the final grades."""
    enrollments = load_records(spark, data_dir, target, replace_grades=True)
    return enrollments.drop("student_name", "course_name")


def build_warehouse_from_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and publish a new warehouse from decoded transcripts, and return its enrollments."""
    draft = open_store(spark, target).draft()
    draft.drop_all()
    documents = read_table(spark, data_dir, "source_documents")
    warehouse = ingest.load_documents(draft, Warehouse.empty(spark), documents)
    enrollments = enrollment_listing(
        warehouse, "entry_year", "credits", "semester", "academic_year"
    )
    return enrollments.withColumnRenamed("credits", "course_credits")


def repair_stale_grades(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update stale grades to match their corrected measures, publish, and return the changes."""
    return ingest.repair_grades(
        open_store(spark, target).draft(), Warehouse.read(spark, data_dir)
    )


def migrate_legacy_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill legacy students and enrollments, and return each enrollment with its origin."""
    draft = open_store(spark, target).draft()
    warehouse = Warehouse.from_snapshot(draft, Warehouse.read(spark, data_dir))
    students = read_table(spark, data_dir, "backfill_student")
    enrollments = read_table(spark, data_dir, "backfill_enrollment")
    merged_warehouse = ingest.migrate(draft, warehouse, students, enrollments)
    max_key = warehouse.fact_enrollment.agg(F.max("enrollment_pk")).scalar()
    origin = F.when(F.col("enrollment_pk") <= max_key, "stored").otherwise("migrated")
    return enrollment_listing(merged_warehouse, "enrollment_pk").select(
        *ENROLLMENT_KEY,
        origin.alias("origin"),
        "student_name",
        "grade_letter",
        *MEASURES
    )


def merge_duplicate_students(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish deduplicated students, and map each former ID to its canonical ID, GPA and rank."""
    draft = open_store(spark, target).draft()
    snapshot = ingest.merge_students(draft, Warehouse.read(spark, data_dir))
    ranking = gpa_ranking(Warehouse.from_snapshot(snapshot))
    canonical_ranking = ranking.select(
        F.col("student_id").alias("kept_id"), "gpa", "position"
    )
    id_mapping = snapshot.read(ingest.MERGED_STUDENTS)
    return id_mapping.join(canonical_ranking, "kept_id", "left").select(
        *id_mapping.columns, "gpa", "position"
    )


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return the enrollments it would insert or update."""
    return batches.build_change_feed(
        _read_records(spark, data_dir), Warehouse.read(spark, data_dir)
    )


def resolve_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing surrogate keys and compute the measures for each staged record."""
    return batches.resolve_records(
        _read_records(spark, data_dir), Warehouse.read(spark, data_dir)
    )


def reject_invalid_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate each document and write its records to ``loadable`` or ``quarantine``."""
    records = _read_records(spark, data_dir)
    graded_df = grade_records(records, read_table(spark, data_dir, "dim_grade"))
    draft = open_store(spark, target).draft()
    validation_df = draft.write("verdicts", summarize_document_validation(graded_df))
    rejected_df = lookup_table(
        validation_df.filter(~F.col("accepted")).select("doc_id")
    )
    draft.write_all(
        {
            "loadable": filter_accepted_records(records, rejected_df),
            "quarantine": records.join(rejected_df, "doc_id", "left_semi"),
        }
    )
    return draft.publish().read("verdicts")


def upsert_students(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert students with the latest name and entry year, preserving keys and study programs."""
    return _upsert_dimension(spark, data_dir, target, "dim_student")


def upsert_courses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert courses with the latest name and credits, preserving keys and course types."""
    return _upsert_dimension(spark, data_dir, target, "dim_course")


def upsert_terms(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert terms, parsing each new term name into semester and academic year."""
    changes_df = _upsert_dimension(spark, data_dir, target, "dim_term")
    return changes_df.withColumn("is_new", F.col("stored_sk").isNull()).drop("change")


def assign_enrollment_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up or generate a stable key for each staged enrollment, persisting it in ``target``."""
    draft = open_store(spark, target).draft()
    warehouse = Warehouse.read(spark, data_dir)
    return ingest.assign_enrollment_keys(
        draft, warehouse, _read_records(spark, data_dir)
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_records")


def _upsert_dimension(
    spark: SparkSession, data_dir: str, target: str | None, name: str
) -> DataFrame:
    """Upsert and publish one dimension, and return a row-level diff against the input table."""
    initial_df = read_table(spark, data_dir, name)
    accepted_df = get_loadable_records(
        _read_records(spark, data_dir), read_table(spark, data_dir, "dim_grade")
    )
    draft = open_store(spark, target).draft()
    merge.DIMENSION_UPSERTS[name].write(
        draft, name, merge.dimension_rows(name, accepted_df), initial_df
    )
    return merge.dimension_changes(initial_df, draft.publish().read(name))
