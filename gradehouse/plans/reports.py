"""Rankings, failure rates and transcripts from the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from gradehouse import ingest
from gradehouse.analysis import failures, rankings, transcripts
from gradehouse.sources.snapshots import open_store
from gradehouse.sources.tables import read_table
from gradehouse.warehouse import Warehouse


def gpa_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by credit-weighted GPA over their passed courses."""
    return rankings.gpa_ranking(Warehouse.read(spark, data_dir))


def gpa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the GPA ranking as numbered lines of text."""
    return rankings.gpa_report(gpa_ranking(spark, data_dir))


def gpa_rank_movement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged records and return the change in each student's GPA and rank."""
    before = Warehouse.read(spark, data_dir)
    records = read_table(spark, data_dir, "course_records")
    after = ingest.load_records(open_store(spark, target).draft(), before, records)
    return rankings.compute_rank_changes(before, after)


def gpa_under_other_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by GPA under each alternative grade scale."""
    scales = read_table(spark, data_dir, "grade_scales")
    return rankings.rank_by_grade_scales(Warehouse.read(spark, data_dir), scales)


def best_attempt_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's GPA from their best attempt per course, plus the standard GPA."""
    return rankings.compute_best_attempt_gpa(Warehouse.read(spark, data_dir))


def cohort_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by GPA within their study program and entry year."""
    return rankings.rank_within_cohorts(Warehouse.read(spark, data_dir))


def approx_gpa_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate GPA percentiles per entry year and overall."""
    return rankings.estimate_gpa_percentiles(Warehouse.read(spark, data_dir))


def course_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank course names by failure rate, the share of graded enrollments with an E."""
    return failures.course_failure_rates(Warehouse.read(spark, data_dir))


def student_failure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of students with at least one E for each course name."""
    return failures.student_failure_share(Warehouse.read(spark, data_dir))


def student_transcript(
    spark: SparkSession, data_dir: str, student_id: str = "0417193200"
) -> DataFrame:
    """Return a student's transcript in term order."""
    return transcripts.student_transcript(Warehouse.read(spark, data_dir), student_id)


def top_student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcript of the student ranked first by GPA."""
    return transcripts.top_student_transcript(Warehouse.read(spark, data_dir))


def requested_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcripts for all queued requests."""
    requests = read_table(spark, data_dir, "transcript_requests")
    return transcripts.requested_transcripts(Warehouse.read(spark, data_dir), requests)


def enrollment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table for analysts."""
    return transcripts.enrollment_details(Warehouse.read(spark, data_dir))
