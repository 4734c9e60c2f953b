"""Jobs that update the stored warehouse. Each update publishes one new snapshot version.

A load builds on the store's current warehouse. The first load into a store builds on an
``initial`` warehouse instead, which can be stored anywhere and is never modified.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.analysis.audits import find_grade_repairs
from gradehouse.analysis.batches import resolve_enrollment_keys, find_key_conflicts
from gradehouse.analysis.failures import course_failure_rates
from gradehouse.analysis.people import deduplicate_students
from gradehouse.analysis.rankings import gpa_ranking
from gradehouse.analysis.transcripts import top_student_transcript
from gradehouse.concurrency import map_concurrently
from gradehouse.functions.dates import utc_quarter
from gradehouse.functions.layout import NRP_LAYOUT, Layout
from gradehouse.operators.extraction import extract_records
from gradehouse.operators.merge import REJECTED_DOCUMENTS, grade_scale_of, merge_records
from gradehouse.operators.migration import (
    split_legacy_enrollments,
    split_legacy_students,
)
from gradehouse.operators.validation import (
    LENGTH_LIMITED_COLUMNS,
    document_status,
    grade_records,
)
from gradehouse.sources.database import Database
from gradehouse.sources.decoders import Decoder, decode_any, decode_files
from gradehouse.sources.folders import read_folder
from gradehouse.sources.scratch import scratch_folder
from gradehouse.sources.snapshots import Draft, Snapshot, SnapshotStore, open_store
from gradehouse.warehouse import STANDARD_SCALE, GradeScale, Warehouse

# Auxiliary tables that a run stores alongside the warehouse.
DECODED_DOCUMENTS = "decoded_documents"
STAGED_RECORDS = "staged_records"
DOCUMENT_STATUS = "document_status"
GRADE_REPAIRS = "grade_repairs"
ENROLLMENT_KEYS = "enrollment_keys"
BATCH_KEYS = "batch_keys"
QUARANTINED_STUDENTS = "quarantined_students"
QUARANTINED_ENROLLMENTS = "quarantined_enrollments"
MERGED_STUDENTS = "merged_students"


@dataclass(frozen=True)
class Reports:
    """The three standard warehouse reports."""

    gpa_ranking: DataFrame
    failure_rates: DataFrame
    top_transcript: DataFrame

    def combined(self) -> DataFrame:
        """Union the reports, keyed by ``report`` and ``position``; unused columns are null."""

        def standardize(
            report: str, df: DataFrame, name_col: str, value_col: str
        ) -> DataFrame:
            return df.withColumns(
                {
                    "report": F.lit(report),
                    "name": F.col(name_col),
                    "value": F.col(value_col).cast("double"),
                }
            )

        combined_df = standardize("gpa", self.gpa_ranking, "student_name", "gpa")
        for report_df in (
            standardize("failure", self.failure_rates, "course_name", "failure_rate"),
            standardize(
                "transcript", self.top_transcript, "course_name", "weighted_points"
            ),
        ):
            combined_df = combined_df.unionByName(report_df, allowMissingColumns=True)
        detail_cols = [
            "student_id",
            "name",
            "term_name",
            "credits",
            "grade_letter",
            "value",
        ]
        return combined_df.select("report", "position", *detail_cols)


def build_standard_reports(warehouse: Warehouse) -> Reports:
    """Build the GPA ranking, the course failure rates and the top student's transcript."""
    builders = {
        "gpa_ranking": gpa_ranking,
        "failure_rates": course_failure_rates,
        "top_transcript": top_student_transcript,
    }
    return Reports(**map_concurrently(lambda _, builder: builder(warehouse), builders))


def ingest_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    initial: Warehouse | None = None,
    *,
    decoder: Decoder = decode_any,
    layout: Layout = NRP_LAYOUT,
    replace_grades: bool = False,
) -> Reports:
    """Load a folder of transcripts into the store at ``target`` and return the standard reports.

    Unreadable and invalid files are skipped entirely, and ``document_status`` records each file's
    outcome. The load is idempotent: a rerun, even after an interruption, gives the same warehouse.
    """
    draft = SnapshotStore(spark, target).draft()
    documents = draft.write(
        DECODED_DOCUMENTS, decode_files(read_folder(spark, folder), decoder)
    )
    initial = initial or Warehouse.empty(spark)
    merged = load_documents(
        draft, initial, documents, layout=layout, replace_grades=replace_grades
    )
    return build_standard_reports(merged)


def load_documents(
    draft: Draft,
    initial: Warehouse,
    documents: DataFrame,
    *,
    layout: Layout = NRP_LAYOUT,
    replace_grades: bool = False,
) -> Warehouse:
    """Extract and merge decoded transcripts, then publish the warehouse and document statuses."""
    records = draft.write(STAGED_RECORDS, extract_records(documents, layout))
    statuses = document_status(
        documents, grade_records(records, grade_scale_of(draft, initial))
    )
    steps = {
        "status": lambda: draft.write(DOCUMENT_STATUS, statuses),
        "merge": lambda: merge_records(
            draft, initial, records, replace_grades=replace_grades
        ),
    }
    map_concurrently(lambda _, step: step(), steps)
    return Warehouse.from_snapshot(draft.publish())


def load_records(
    draft: Draft,
    initial: Warehouse,
    records: DataFrame,
    *,
    replace_grades: bool = False,
) -> Warehouse:
    """Merge course records, then publish the warehouse and the list of rejected documents."""
    merge_records(draft, initial, records, replace_grades=replace_grades)
    return Warehouse.from_snapshot(draft.publish())


def load_into_database(database: Database, records: DataFrame) -> DataFrame:
    """Merge course records into a database's warehouse and return the rejected documents.

    The merge runs on a copy in the scratch folder. Only changed rows are upserted, in a single
    transaction. A document is rejected if an id or term exceeds its column's length limit.
    """
    spark = records.sparkSession
    staging_store = open_store(spark)
    before = publish_warehouse(staging_store, database.read_warehouse(spark))
    draft = staging_store.draft()
    merge_records(
        draft,
        before,
        records,
        limited=[*LENGTH_LIMITED_COLUMNS, *schemas.ENROLLMENT_KEY],
    )
    changes = (draft.read(name).subtract(df) for name, df in before.tables().items())
    database.upsert(Warehouse(*changes))
    return draft.read(REJECTED_DOCUMENTS)


def load_by_quarter(
    store: SnapshotStore, initial: Warehouse, records: DataFrame
) -> Warehouse:
    """Load records in batches by the UTC quarter of ``received_at``, oldest first.

    The list of loaded batches is committed atomically with their data, so a rerun after a crash at
    any point loads exactly the missing batches.

    Raises:
        ValueError: If a loaded quarter's row count has changed. Skipping it would hide the change.
    """
    counts = count_records_by_quarter(records)
    loaded_counts = store.current().notes.get("finished_batches", {})
    for quarter in counts.keys() & loaded_counts.keys():
        if (n_rows := counts[quarter]) != loaded_counts[quarter]:
            raise ValueError(
                f"{quarter} was loaded with {loaded_counts[quarter]} rows but has {n_rows}"
            )

    if pending := sorted(counts.keys() - loaded_counts.keys()):
        staging_path = scratch_folder(store.spark, "quarters")
        with_quarter = records.withColumn("quarter", utc_quarter(F.col("received_at")))
        with_quarter.filter(F.col("quarter").isin(pending)).write.partitionBy(
            "quarter"
        ).parquet(staging_path)
        for quarter in pending:
            batch = store.spark.read.schema(records.schema).parquet(
                f"{staging_path}/quarter={quarter}"
            )
            draft = store.draft()
            merge_records(draft, initial, batch)
            loaded_counts[quarter] = counts[quarter]
            draft.publish(finished_batches=loaded_counts)
    return Warehouse.from_snapshot(store.current(), initial)


def count_records_by_quarter(records: DataFrame) -> dict[str, int]:
    """Count the records received in each UTC quarter."""
    return dict(records.groupBy(utc_quarter(F.col("received_at"))).count().collect())


def assign_enrollment_keys(
    draft: Draft, warehouse: Warehouse, records: DataFrame
) -> DataFrame:
    """Assign surrogate keys to a batch and record new ones in append-only ``enrollment_keys``.

    Raises:
        ValueError: If the warehouse conflicts with a previously assigned key.
    """
    natural_key = schemas.ENROLLMENT_KEY
    schema = schemas.struct_of(
        **dict.fromkeys(natural_key, schemas.TEXT), enrollment_pk=schemas.LONG
    )
    assigned = draft.read_or_empty(ENROLLMENT_KEYS, schema)
    if ENROLLMENT_KEYS in draft.tables and (
        conflict := find_key_conflicts(warehouse, assigned).first()
    ):
        raise ValueError(f"The warehouse contradicts the earlier assignment {conflict}")
    batch_keys = draft.write(
        BATCH_KEYS, resolve_enrollment_keys(records, warehouse, assigned)
    )
    draft.append(
        ENROLLMENT_KEYS,
        batch_keys.join(assigned, natural_key, "left_anti").select(schema.names),
    )
    return draft.publish().read(BATCH_KEYS)


def migrate(
    draft: Draft, initial: Warehouse, students: DataFrame, enrollments: DataFrame
) -> Warehouse:
    """Migrate legacy students and enrollments, publishing a quarantine table for each."""
    warehouse = Warehouse.from_snapshot(draft, initial)
    student_split = split_legacy_students(warehouse, students, enrollments)
    enrollment_split = split_legacy_enrollments(
        warehouse, students, student_split.added, enrollments
    )
    changed = {
        "dim_student": warehouse.dim_student.unionByName(student_split.added),
        "fact_enrollment": warehouse.fact_enrollment.unionByName(
            enrollment_split.added
        ),
        QUARANTINED_STUDENTS: student_split.quarantine,
        QUARANTINED_ENROLLMENTS: enrollment_split.quarantine,
    }
    return Warehouse.from_snapshot(_publish_changed(draft, warehouse, changed))


def merge_students(draft: Draft, initial: Warehouse) -> Snapshot:
    """Deduplicate students and publish the warehouse along with ``merged_students``."""
    merged, merge_log = deduplicate_students(Warehouse.from_snapshot(draft, initial))
    changed = {
        "dim_student": merged.dim_student,
        "fact_enrollment": merged.fact_enrollment,
    }
    return _publish_changed(draft, merged, {**changed, MERGED_STUDENTS: merge_log})


def repair_grades(draft: Draft, initial: Warehouse) -> DataFrame:
    """Update corrected enrollments to the grade implied by their measures and return the changes.

    Until repaired, a failure corrected to a pass is excluded from the GPA and still counts as a
    failure. The changes are published with the warehouse as ``grade_repairs``.
    """
    warehouse = Warehouse.from_snapshot(draft, initial)
    repairs = draft.write(GRADE_REPAIRS, find_grade_repairs(warehouse))
    implied_grades = repairs.select(
        "enrollment_pk", F.col("grade_sk").alias("implied_sk")
    )
    facts = (
        warehouse.fact_enrollment.join(implied_grades, "enrollment_pk", "left")
        .withColumn("grade_sk", F.coalesce("implied_sk", "grade_sk"))
        .drop("implied_sk")
    )
    return _publish_changed(draft, warehouse, {"fact_enrollment": facts}).read(
        GRADE_REPAIRS
    )


def publish_warehouse(store: SnapshotStore, warehouse: Warehouse) -> Warehouse:
    """Publish the five warehouse tables as the next version and read them back."""
    return Warehouse.from_snapshot(store.publish(warehouse.tables()))


def reset_warehouse(
    store: SnapshotStore, scale: GradeScale = STANDARD_SCALE
) -> Snapshot:
    """Drop all tables and recreate the five warehouse tables, seeding only the grade scale.

    The new tables are published first. The store's previous contents, including streaming progress,
    are then archived to ``_replaced``, so an accidental reset loses no data.

    Raises:
        ValueError: If the folder contains ``NAME.parquet`` tables, which the store does not manage.
    """
    if unmanaged := [name for name in store.names() if name.endswith(".parquet")]:
        raise ValueError(
            f"{store.root} holds tables that no store wrote, such as {min(unmanaged)}"
        )
    draft = store.draft()
    draft.drop_all()
    draft.write_all(Warehouse.empty(store.spark, scale).tables())
    snapshot = draft.publish()
    if snapshot.version > 1:
        store.archive_history()
    return snapshot


def _publish_changed(
    draft: Draft, base: Warehouse, changed: Mapping[str, DataFrame]
) -> Snapshot:
    """Publish the changed tables, plus any ``base`` tables that are not yet in the store."""
    missing = {
        name: df for name, df in base.tables().items() if name not in draft.tables
    }
    draft.write_all({**missing, **changed})
    return draft.publish()
