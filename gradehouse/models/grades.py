"""Predict enrollment outcomes from the results of earlier academic years."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gradehouse.functions.measures import is_failure
from gradehouse.models.effects import EffectsModel, fit_effects
from gradehouse.models.logistic import sigmoid, fit_logistic_regression
from gradehouse.warehouse import Warehouse

# L2 penalty: a student or course stays close to the mean until it has about this many results.
PENALTY = 2.0

# Solver tolerance for the effects, in grade points. This is well below the prediction error.
TOLERANCE = 0.05


def predict_grade_points(
    warehouse: Warehouse, year: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return predicted and actual grade points for each enrollment from ``year`` onwards.

    The model is trained on earlier years. Unseen students and courses are treated as average.
    """
    model, holdout = _fit_before_year(warehouse, year, tolerance)
    points = F.col("grade_points").cast("double")
    scale_stats = warehouse.dim_grade.agg(F.min(points), F.avg(points), F.max(points))
    min_points, avg_points, max_points = scale_stats.first()
    raw_prediction = _predicted_offset() + (
        avg_points if model.mean is None else model.mean
    )
    clipped_prediction = F.least(
        F.greatest(raw_prediction, F.lit(min_points)), F.lit(max_points)
    )
    return holdout.select(
        *("enrollment_pk", "student_id", "course_id", "grade_points"),
        clipped_prediction.alias("predicted_points"),
    )


def predict_course_failure(
    warehouse: Warehouse, year: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Predict failure ``risk`` for each enrollment from ``year`` onwards, training on earlier years.

    Logistic regression maps the student and course effects to a probability. It is fitted on
    leave-one-out effects, since the effects for a future enrollment cannot include its own result.
    """
    model, holdout = _fit_before_year(warehouse, year, tolerance)
    weights = [
        F.col(f"{dimension}_results") + PENALTY for dimension in ("student", "course")
    ]
    residual = F.col("excess") - _predicted_offset()
    observation = Observation()
    training_data = _with_effects(model.results, model).observe(
        observation, F.coalesce(F.avg(residual * residual), F.lit(0.0)).alias("noise")
    )
    leave_one_out = _predicted_offset() - residual * sum(
        1 / (weight - 1) for weight in weights
    )
    classifier = fit_logistic_regression(
        training_data.withColumn("advantage", leave_one_out), ["advantage"], "failed"
    )

    # Effects with few results are uncertain, so shrink the log odds towards zero (MacKay, 1992).
    mse = observation.get["noise"]
    variance = (
        classifier.slopes["advantage"] ** 2
        * mse
        * sum(1 / weight for weight in weights)
    )
    risk = sigmoid(classifier.log_odds() / F.sqrt(1 + math.pi / 8 * variance))
    return holdout.withColumn("advantage", _predicted_offset()).select(
        "enrollment_pk", "failed", risk.alias("risk")
    )


def _fit_before_year(
    warehouse: Warehouse, year: int, tolerance: float
) -> tuple[EffectsModel, DataFrame]:
    """Return a model fitted on years before ``year`` and the remaining enrollments with effects."""
    enrollments = warehouse.enrollments(
        "grade", "term", "course", "student"
    ).withColumns(
        {"points": F.col("grade_points").cast("double"), "failed": is_failure()}
    )
    is_training = F.col("academic_year") < year
    training_data = enrollments.filter(is_training).select(
        "student_sk", "course_sk", "points", "failed"
    )
    model = fit_effects(training_data, PENALTY, tolerance)
    return model, _with_effects(enrollments.filter(~is_training), model)


def _with_effects(df: DataFrame, model: EffectsModel) -> DataFrame:
    return (
        df.join(model.students, "student_sk", "left")
        .join(model.courses, "course_sk", "left")
        .fillna(
            0, ["student_effect", "student_results", "course_effect", "course_results"]
        )
    )


def _predicted_offset() -> Column:
    """Return the predicted offset from the global mean, in grade points."""
    return F.col("student_effect") + F.col("course_effect")
