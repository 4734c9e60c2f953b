"""Streaming jobs for enrollments and staged course records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from gradehouse.analysis.failures import count_failures, rates_by_course_name
from gradehouse.functions.text import fold
from gradehouse.operators.skew import reduce_groups
from gradehouse.operators.upsert import append_rows, replace_rows, read_matching_rows
from gradehouse.schemas import ENROLLMENT_KEY, INT, LONG, RECORD_KEY, TEXT, struct_of
from gradehouse.sources.scratch import scratch_table
from gradehouse.sources.snapshots import Draft, SnapshotStore
from gradehouse.streaming.runner import start_foreach_batch
from gradehouse.warehouse import Warehouse

COURSE_COUNTS = "course_counts"
FAILURE_RATES = "failure_rates"
GRADE_CONFLICTS = "grade_conflicts"
GRADE_REPORTS = "grade_reports"

FAILURE_RATES_SCHEMA = struct_of(
    course_name=TEXT, n_graded=LONG, n_failed=LONG, failure_rate=DoubleType()
)
GRADE_CONFLICTS_SCHEMA = struct_of(
    **dict.fromkeys(ENROLLMENT_KEY, TEXT),
    n_records=LONG,
    n_letters=INT,
    **dict.fromkeys(
        ["first_doc_id", "first_letter", "last_doc_id", "last_letter"], TEXT
    ),
)


def maintain_failure_rates(
    enrollments: DataFrame,
    store: SnapshotStore,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``failure_rates`` per course name, using the course and grade dimensions.

    The streaming state is two counts per course key. Course names are joined after aggregation, so
    a popular course does not skew the join.
    """

    def process_batch(updated_counts: DataFrame, draft: Draft) -> None:
        replace_rows(draft, COURSE_COUNTS, updated_counts, ["course_sk"])
        draft.write(
            FAILURE_RATES, rates_by_course_name(draft.read(COURSE_COUNTS), warehouse)
        )

    graded = warehouse.describe(
        enrollments.filter(F.col("course_sk").isNotNull()), "grade"
    )
    return start_foreach_batch(
        count_failures(graded, "course_sk"), store, process_batch, interval
    )


def watch_grade_conflicts(
    records: DataFrame, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert enrollments reported with conflicting letter grades into ``grade_conflicts``.

    Grades are compared ignoring case and accents. Duplicates can arrive arbitrarily late, so all
    records are stored in ``grade_reports``, partitioned by student, rather than in memory. Each
    micro-batch rechecks only the enrollments it contains.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        existing = read_matching_rows(draft, GRADE_REPORTS, batch_df, ENROLLMENT_KEY)
        conflicts = reduce_groups(
            batch_df.unionByName(existing), "student_id", _find_conflicts
        )
        replace_rows(draft, GRADE_CONFLICTS, scratch_table(conflicts), ENROLLMENT_KEY)
        append_rows(
            draft,
            GRADE_REPORTS,
            batch_df.join(existing, RECORD_KEY, "left_anti"),
            "student_id",
        )

    reports = records.select(*RECORD_KEY, *ENROLLMENT_KEY, "grade_letter")
    return start_foreach_batch(reports, store, process_batch, interval)


def _find_conflicts(reports: DataFrame) -> DataFrame:
    report = F.struct(*RECORD_KEY, "grade_letter")
    return (
        reports.distinct()
        .groupBy(*ENROLLMENT_KEY, fold("grade_letter").alias("letter"))
        .agg(
            F.count("*").alias("n"),
            F.min(report).alias("first"),
            F.max(report).alias("last"),
        )
        .groupBy(*ENROLLMENT_KEY)
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").cast("int").alias("n_letters"),
            F.min("first")["doc_id"].alias("first_doc_id"),
            F.min("first")["grade_letter"].alias("first_letter"),
            F.max("last")["doc_id"].alias("last_doc_id"),
            F.max("last")["grade_letter"].alias("last_letter"),
        )
        .filter(F.col("n_letters") > 1)
    )
