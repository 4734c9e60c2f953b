"""Grade lookup and document validation for warehouse loads.

Documents are loaded atomically: one record that violates the warehouse's column constraints
rejects the whole document, even if a later record would have overwritten it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.functions.layout import Layout
from gradehouse.functions.logic import any_of
from gradehouse.functions.measures import credits_earned, weighted_points
from gradehouse.functions.text import fold, exceeds_length
from gradehouse.operators.extraction import evaluate_once, extract_records_by_document
from gradehouse.operators.skew import broadcast_if_small, lookup_table

# Grade points are below ten, so weighted points cannot overflow with this many credits or fewer.
MAX_SAFE_CREDITS = 100

# String columns whose length is validated by default.
LENGTH_LIMITED_COLUMNS = ("student_name", "course_name")


def grade_records(records: DataFrame, dim_grade: DataFrame) -> DataFrame:
    """Look up each record's letter grade, ignoring case and accents, and compute its measures.

    Adds ``grade_sk``, ``scale_letter``, ``grade_points``, ``is_passing`` and the three measures.
    Records with an unknown letter are kept as not passing, with a null grade key and zero points.
    """
    grade_scale = broadcast_if_small(dim_grade).withColumnRenamed(
        "grade_letter", "scale_letter"
    )
    points = F.coalesce("grade_points", F.lit(0).cast(schemas.GRADE_POINTS))
    is_passing = F.coalesce("is_passing", F.lit(False))
    credits = F.col("credits")
    return records.join(
        grade_scale, fold("grade_letter") == fold("scale_letter"), "left"
    ).withColumns(
        {
            "grade_points": points,
            "is_passing": is_passing,
            "credits_taken": credits,
            "credits_earned": credits_earned(credits, is_passing),
            "weighted_points": weighted_points(credits, points),
        }
    )


def summarize_document_validation(graded_df: DataFrame) -> DataFrame:
    """Return each document's acceptance flag and distinct record count per validation error."""
    error_flags = _validation_error_flags()
    flags_df = graded_df.select(
        *schemas.RECORD_KEY, *(flag.alias(name) for name, flag in error_flags.items())
    )
    return (
        flags_df.distinct()
        .groupBy("doc_id")
        .agg(
            (~F.bool_or(any_of(map(F.col, error_flags)))).alias("accepted"),
            F.count("*").alias("n_records"),
            *(F.count_if(name).alias(f"n_{name}") for name in error_flags),
        )
    )


def find_rejected_documents(
    graded_df: DataFrame, limited: Sequence[str] = LENGTH_LIMITED_COLUMNS
) -> DataFrame:
    """Return rejected documents with a flag per error type. Only invalid records are shuffled."""
    error_flags = _validation_error_flags(limited=limited)
    document_flags = [F.bool_or(flag).alias(name) for name, flag in error_flags.items()]
    return (
        graded_df.filter(may_be_invalid(limited) & any_of(error_flags.values()))
        .groupBy("doc_id")
        .agg(*document_flags)
    )


def may_be_invalid(limited: Sequence[str] = LENGTH_LIMITED_COLUMNS) -> Column:
    """Return a pre-filter for potentially invalid records.

    It does not depend on the grade, so nearly all records can skip the grade lookup.
    """
    conditions = {
        **_validation_error_flags(limited=limited),
        "points_overflow": F.col("credits") > MAX_SAFE_CREDITS,
    }
    return any_of(conditions.values())


def filter_accepted_records(graded_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Exclude the records of documents in ``rejected_df``, which should be materialized."""
    return graded_df.join(rejected_df.select("doc_id"), "doc_id", "left_anti")


def get_loadable_records(records: DataFrame, dim_grade: DataFrame) -> DataFrame:
    """Return the graded records of all documents that pass validation."""
    graded_df = grade_records(records, dim_grade)
    return filter_accepted_records(
        graded_df, lookup_table(find_rejected_documents(graded_df).select("doc_id"))
    )


def extract_validated_records(
    documents: DataFrame, dim_grade: DataFrame, layout: Layout
) -> DataFrame:
    """Extract, validate and grade records from batch or streaming documents.

    Validation needs no shuffle. ``faults`` holds the same flags as ``find_rejected_documents``, and
    is null for accepted documents.
    """
    validated_df = _validate_documents(documents, dim_grade, layout)
    return grade_records(validated_df.select("faults", F.inline("records")), dim_grade)


def expected_status(
    documents: DataFrame, dim_grade: DataFrame, layout: Layout
) -> DataFrame:
    """Compute ``document_status`` directly from batch or streaming documents, without a shuffle."""
    n_records = F.size("records").cast("long").alias("n_records")
    status = _status_column(n_records, F.col("faults").isNotNull())
    validated_df = _validate_documents(documents, dim_grade, layout)
    return validated_df.select(
        *documents.drop("pages", "error").columns, status, n_records
    )


def document_status(documents: DataFrame, graded_df: DataFrame) -> DataFrame:
    """Return the ingestion status of each document, given all their materialized, graded records.

    ``status`` is ``extract_error``, ``no_data``, ``load_error`` or ``loaded``. The ``status`` and
    ``n_records`` columns replace ``pages`` and ``error``.
    """
    stats_df = graded_df.groupBy("doc_id").agg(
        F.count("*").alias("n_records"), F.bool_or(_is_invalid()).alias("faulty")
    )
    n_records = F.coalesce("n_records", F.lit(0)).alias("n_records")
    return documents.join(stats_df, "doc_id", "left").select(
        *documents.drop("pages", "error").columns,
        _status_column(n_records, F.col("faulty")),
        n_records,
    )


def _status_column(n_records: Column, is_invalid: Column) -> Column:
    return (
        F.when(F.col("error").isNotNull(), "extract_error")
        .when(n_records == 0, "no_data")
        .when(is_invalid, "load_error")
        .otherwise("loaded")
        .alias("status")
    )


def _validate_documents(
    documents: DataFrame, dim_grade: DataFrame, layout: Layout
) -> DataFrame:
    """Add ``records`` and ``faults`` columns, inlining the small grade scale as a map literal."""
    grade_scale = dim_grade.select(fold("grade_letter"), "grade_points").collect()
    points_by_letter = F.create_map(
        *(F.lit(value) for grade in grade_scale for value in grade)
    )

    def validate_record(record: Column) -> Column:
        points = (
            F.try_element_at(points_by_letter, fold(record["grade_letter"]))
            if grade_scale
            else F.lit(None)
        )
        points_to_check = F.coalesce(
            F.when(record["credits"] > MAX_SAFE_CREDITS, points), F.lit(0)
        )
        weighted = weighted_points(record["credits"], points_to_check)
        error_flags = _validation_error_flags(
            lambda name: weighted if name == "weighted_points" else record[name]
        )
        return F.struct(*(flag.alias(name) for name, flag in error_flags.items()))

    extracted_df = extract_records_by_document(documents, layout)
    validated_df = evaluate_once(
        extracted_df, tests=F.transform("records", validate_record)
    )
    document_flags = {
        name: F.array_contains(F.col("tests")[name], True)
        for name in _validation_error_flags()
    }
    errors = F.when(
        any_of(document_flags.values()),
        F.struct(*(flag.alias(name) for name, flag in document_flags.items())),
    )
    return evaluate_once(validated_df, faults=errors)


def _validation_error_flags(
    get_field: Callable[[str], Column] = F.col,
    limited: Sequence[str] = LENGTH_LIMITED_COLUMNS,
) -> dict[str, Column]:
    has_credits = get_field("credits").isNotNull()
    return {
        **{
            f"long_{name}": exceeds_length(get_field(name), schemas.MAX_LENGTHS[name])
            for name in limited
        },
        "null_credits": ~has_credits,
        "points_overflow": has_credits & get_field("weighted_points").isNull(),
    }


def _is_invalid() -> Column:
    return any_of(_validation_error_flags().values())
