"""SCD Type 2 history of course names and credits. A regular load keeps only the latest values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.functions.logic import all_of
from gradehouse.operators.skew import SLICE, lookup_table, slice_groups
from gradehouse.schemas import RECORD_KEY
from gradehouse.sources.scratch import materialize

TRACKED_ATTRIBUTES = ["course_name", "credits"]


def build_course_history(records: DataFrame) -> DataFrame:
    """Return the numbered versions of each course, with their start and end positions.

    A version is a run of consecutive records with equal attributes; duplicate records count once.
    Courses with too many records for one task are split into slices. Runs are detected within each
    slice and then merged across slice boundaries.
    """
    course_records = records.select("course_id", *RECORD_KEY, *TRACKED_ATTRIBUTES)
    runs = materialize(
        _find_runs_per_slice(slice_groups(course_records, ["course_id"], RECORD_KEY))
    )
    version = F.col("versions_before") + F.col("run")
    return (
        runs.join(lookup_table(_link_runs_across_slices(runs)), ["course_id", SLICE])
        .groupBy("course_id", version.alias("version"), "values")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min(F.struct(*RECORD_KEY)).alias("start"),
            F.max(F.coalesce("next_doc_id", "doc_id_after_slice")).alias("to_doc_id"),
        )
        .select(
            "course_id",
            "version",
            "values.*",
            "n_records",
            F.col("start.doc_id").alias("from_doc_id"),
            F.col("start.row_no").alias("from_row_no"),
            "to_doc_id",
        )
    )


def _find_runs_per_slice(records: DataFrame) -> DataFrame:
    """Return the first record of each run in each slice, with the run number and length.

    Run lengths are differences between consecutive start positions, so only the run starts and the
    last record of each slice are needed.
    """
    slice_window = Window.partitionBy("course_id", SLICE)
    ordered_window = slice_window.orderBy(*RECORD_KEY)
    is_unchanged = all_of(
        F.lag(name).over(ordered_window).eqNullSafe(F.col(name))
        for name in TRACKED_ATTRIBUTES
    )
    boundary_records = records.withColumns(
        {
            "place": F.dense_rank().over(ordered_window),
            "starts_run": ~is_unchanged,
            "ends_slice": F.lead("row_no").over(ordered_window).isNull(),
        }
    ).filter(F.col("starts_run") | F.col("ends_slice"))

    ordered_window = slice_window.orderBy("place", "ends_slice")
    starts_run = F.col("starts_run")
    position = F.col("place")
    next_start = F.coalesce(
        F.lead(position + (~starts_run).cast("int")).over(ordered_window), position + 1
    )
    return boundary_records.select(
        "course_id",
        SLICE,
        *RECORD_KEY,
        starts_run,
        F.struct(*TRACKED_ATTRIBUTES).alias("values"),
        F.count_if(starts_run).over(ordered_window).alias("run"),
        (next_start - position).alias("n_records"),
        F.lead(F.when(starts_run, F.col("doc_id")))
        .over(ordered_window)
        .alias("next_doc_id"),
    ).filter(starts_run)


def _link_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Compute each slice's version offset and the ``doc_id`` that ends its last run.

    ``doc_id_after_slice`` is null unless the next slice starts with a new version.
    """
    slices = runs.groupBy("course_id", SLICE).agg(
        F.max("run").alias("n_runs"),
        F.min("doc_id").alias("first_doc_id"),
        F.min_by("values", "run").alias("opening"),
        F.max_by("values", "run").alias("closing"),
    )
    course_window = Window.partitionBy("course_id").orderBy(SLICE)
    continues_run = F.lag("closing").over(course_window).eqNullSafe(F.col("opening"))
    n_new_versions = F.col("n_runs") - F.col("continues").cast("long")
    new_version_doc_id = F.when(~F.col("continues"), F.col("first_doc_id"))
    return slices.withColumn("continues", continues_run).select(
        "course_id",
        SLICE,
        (F.sum(n_new_versions).over(course_window) - F.col("n_runs")).alias(
            "versions_before"
        ),
        F.lead(new_version_doc_id).over(course_window).alias("doc_id_after_slice"),
    )
