"""Score students by dropout risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.functions.terms import SECOND_SEMESTER
from gradehouse.models.logistic import sigmoid, fit_logistic_regression
from gradehouse.sources.scratch import materialize
from gradehouse.warehouse import Warehouse

FEATURES = ["mean_points", "overall_mean_points", "failed_share", "in_second_semester"]

# Each mean includes one pseudo-observation of this value, so it is defined even without grades.
NEUTRAL_POINTS = 2.5


def predict_dropout(
    warehouse: Warehouse, year: int, program_years: int = 4
) -> DataFrame:
    """Predict the ``risk`` that each student active in ``year`` is inactive the following year.

    Students in or past their final program year are expected to graduate and are excluded. The
    model is trained on retention after each earlier year. The returned ``dropped_out`` column is
    the actual outcome and does not affect the predictions.
    """
    student_years = materialize(
        warehouse.describe(_build_student_year_features(warehouse), "student")
        .filter(F.col("entry_year") > F.col("academic_year") - (program_years - 1))
        .filter(F.col("academic_year") <= year)
        .select("student_id", "academic_year", "dropped_out", *FEATURES)
    )
    is_current = F.col("academic_year") == year
    model = fit_logistic_regression(
        student_years.filter(~is_current), FEATURES, "dropped_out"
    )
    risk = sigmoid(model.log_odds()).alias("risk")
    return student_years.filter(is_current).select("student_id", "dropped_out", risk)


def _build_student_year_features(warehouse: Warehouse) -> DataFrame:
    """Build point-in-time features, with one row per student and active year."""
    totals = (
        warehouse.describe(warehouse.enrollments("grade", how="left"), "term")
        .dropna(subset=["student_sk", "academic_year"])
        .groupBy("student_sk", "academic_year")
        .agg(
            F.count("grade_points").alias("n_graded"),
            F.coalesce(F.sum("grade_points").cast("double"), F.lit(0.0)).alias(
                "points"
            ),
            F.count_if(~F.col("is_passing")).alias("n_failed"),
            (F.count_if(F.col("semester") == SECOND_SEMESTER) > 0).alias(
                "in_second_semester"
            ),
        )
    )

    def smoothed_mean(points: Column, n_graded: Column) -> Column:
        return (points + NEUTRAL_POINTS) / (n_graded + 1)

    student_window = Window.partitionBy("student_sk").orderBy("academic_year")
    next_active_year = F.lead("academic_year").over(student_window)
    running_totals = [
        F.sum(name).over(student_window) for name in ("points", "n_graded")
    ]
    return totals.withColumns(
        {
            "mean_points": smoothed_mean(F.col("points"), F.col("n_graded")),
            "overall_mean_points": smoothed_mean(*running_totals),
            "failed_share": F.col("n_failed") / (F.col("n_graded") + 1),
            "dropped_out": ~next_active_year.eqNullSafe(F.col("academic_year") + 1),
        }
    )
