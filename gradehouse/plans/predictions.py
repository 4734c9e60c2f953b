"""Jobs that fit models on the warehouse. Predictions for a year use only earlier years."""

from pyspark.sql import DataFrame, SparkSession

from gradehouse.models import clusters, demand, dropout, effects, grades, programs
from gradehouse.warehouse import Warehouse

# Default academic year to predict.
PREDICTED_YEAR = 2023


def difficulty_adjusted_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student ability and course difficulty, each controlling for the other."""
    return effects.difficulty_adjusted_grades(Warehouse.read(spark, data_dir))


def predict_grade_points(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Predict grade points for each enrollment from ``year`` onward."""
    return grades.predict_grade_points(Warehouse.read(spark, data_dir), year)


def predict_course_failure(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Predict failure risk for each enrollment from ``year`` onward, as an early warning."""
    return grades.predict_course_failure(Warehouse.read(spark, data_dir), year)


def predict_student_dropout(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Predict each continuing student's risk of not re-enrolling in ``year``."""
    return dropout.predict_dropout(Warehouse.read(spark, data_dir), year - 1)


def forecast_course_enrollment(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Forecast each course's enrollment count for ``year``."""
    return demand.forecast_enrollments(Warehouse.read(spark, data_dir), year)


def infer_study_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each student's study program from their courses."""
    return programs.infer_study_programs(Warehouse.read(spark, data_dir))


def cluster_student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into five clusters by grade distribution."""
    return clusters.cluster_students(Warehouse.read(spark, data_dir))
