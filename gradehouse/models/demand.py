"""Forecast enrollment counts per course."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.skew import lookup_table
from gradehouse.sources.scratch import materialize
from gradehouse.warehouse import Warehouse

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DECAY = 0.7


def forecast_enrollments(warehouse: Warehouse, year: int) -> DataFrame:
    """Forecast enrollments in ``year`` for each course taught in the previous year.

    A course has a fairly stable enrollment rate within each audience (the students in one program
    and year of study). Rates are estimated from the years the course ran and applied to the cohorts
    that make up each audience in ``year``. Actual counts for both years are returned for
    comparison; ``n_actual`` is not used in the forecast.
    """
    academic_year = F.col("academic_year")
    enrollments = warehouse.enrollments("term").filter(academic_year <= year)
    counts = materialize(
        warehouse.describe(enrollments, "student", how="left")
        .groupBy(
            "course_sk",
            "academic_year",
            "study_program",
            (academic_year.cast("long") - F.col("entry_year")).alias("study_year"),
        )
        .count()
    )
    courses = (
        counts.groupBy("course_sk")
        .agg(
            F.sum(F.when(academic_year == year - 1, F.col("count"))).alias(
                "n_previous"
            ),
            F.sum(F.when(academic_year == year, F.col("count")).otherwise(0)).alias(
                "n_actual"
            ),
            F.collect_set(F.when(academic_year < year, academic_year)).alias(
                "years_taught"
            ),
        )
        .filter(F.col("n_previous") > 0)
    )
    courses = lookup_table(courses)
    forecasts = _forecast_by_audience(
        warehouse, counts.filter(academic_year < year), courses, year
    )
    return warehouse.describe(forecasts.join(courses, "course_sk"), "course").select(
        "course_id", "n_previous", "n_actual", "forecast"
    )


def _forecast_by_audience(
    warehouse: Warehouse, history: DataFrame, courses: DataFrame, year: int
) -> DataFrame:
    group_cols = ["course_sk", "study_program", "study_year"]
    academic_year = F.col("academic_year")
    weight = F.pow(F.lit(YEARLY_DECAY), year - academic_year)
    weighted_counts = history.groupBy(*group_cols).agg(
        F.sum(F.col("count") * weight).alias("drawn")
    )

    cohort_key = F.struct(
        "study_program", F.col("entry_year").cast("long").alias("entry_year")
    )
    cohort_sizes = warehouse.dim_student.groupBy(cohort_key.alias("cohort")).agg(
        F.count("*").alias("size")
    )
    # Add one to each cohort size so rates stay defined for enrollments with no matching student.
    smoothed_size = F.coalesce("size", F.lit(0)) + 1
    audience_sizes = (
        weighted_counts.join(courses.select("course_sk", "years_taught"), "course_sk")
        .withColumn("academic_year", F.explode(F.array_append("years_taught", year)))
        .withColumn("entry_year", academic_year - F.col("study_year"))
        .join(lookup_table(cohort_sizes), cohort_key == F.col("cohort"), "left")
        .groupBy(*group_cols, "drawn")
        .agg(
            F.sum(F.when(academic_year < year, smoothed_size * weight)).alias(
                "past_size"
            ),
            F.sum(F.when(academic_year == year, smoothed_size)).alias("coming_size"),
        )
    )
    expected_count = F.try_divide("drawn", "past_size") * F.col("coming_size")
    return audience_sizes.groupBy("course_sk").agg(
        F.sum(expected_count).alias("forecast")
    )
