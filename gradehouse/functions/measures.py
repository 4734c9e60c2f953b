"""Enrollment measures and the ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradehouse import schemas

# Failure rates count this letter regardless of the grade scale's ``is_passing`` flag.
FAILING_LETTER = "E"

# Decimal places for GPAs and rates.
GPA_PLACES = 6
RATE_PLACES = 4


def credits_earned(credits: Column, is_passing: Column) -> Column:
    """Return the full credits for a passing grade, otherwise 0."""
    return F.when(is_passing, credits).otherwise(0)


def weighted_points(credits: Column, grade_points: Column) -> Column:
    """Multiply grade points by credits; null if the product overflows the warehouse column."""
    return (grade_points * credits).try_cast(schemas.WEIGHTED_POINTS)


def is_failure(failing_letter: str = FAILING_LETTER) -> Column:
    """Check whether the row's ``grade_letter`` counts as a failure."""
    return F.col("grade_letter") == failing_letter


def sum_passed(measure: str) -> Column:
    """Sum a measure over the rows with a passing grade."""
    return F.sum(F.when(F.col("is_passing"), F.col(measure)))


def gpa(points: Column, credits: Column) -> Column:
    """Divide total weighted points by total credits; null if there are no credits."""
    return _rounded_ratio(points, credits, GPA_PLACES)


def rate(count: Column, total: Column) -> Column:
    """Return the ratio of ``count`` to ``total``; null if ``total`` is 0."""
    return _rounded_ratio(count, total, RATE_PLACES)


def _rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    # Decimal division avoids floating-point error, so ties reliably round half up.
    quotient = F.try_divide(numerator.cast("decimal(20,2)"), denominator)
    return F.round(quotient, places).cast("double")
