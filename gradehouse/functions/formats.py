"""Number formatting for text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradehouse.functions.text import joined


def format_two_decimals(value: Column) -> Column:
    """Format a double to two decimals with half-even rounding and no thousands separator."""
    return F.call_function("format_number", value, F.lit("0.00"))


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage, e.g. 0.0125 as ``1.25%``."""
    return joined(format_two_decimals(ratio * 100), "%")


def format_ranking_line(position: Column, name: Column, gpa: Column) -> Column:
    """Format a ranking entry as ``1. Name: 3.85``, using ``nan`` for a null GPA."""
    formatted_gpa = F.coalesce(format_two_decimals(gpa), F.lit("nan"))
    return joined(position.cast("string"), ". ", name, ": ", formatted_gpa)
