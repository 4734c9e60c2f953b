"""Formatting, parsing and chronological ordering of terms such as ``Gasal 2023/2024``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradehouse.functions.text import joined

# The two semesters of an academic year. Alphabetical order matches chronological order.
FIRST_SEMESTER = "Gasal"
SECOND_SEMESTER = "Genap"


def term_label(year: Column, semester: Column) -> Column:
    """Build a term label for the academic year starting in ``year``, which is used verbatim."""
    return joined(semester, " ", year, "/", (year.try_cast("int") + 1).cast("string"))


def semester_of(label: Column) -> Column:
    """Extract the semester name from a term label."""
    return F.substring_index(label, " ", 1)


def academic_year_of(label: Column) -> Column:
    """Extract the start year from a term label; null if it cannot be parsed."""
    return F.substring_index(
        F.split_part(label, F.lit(" "), F.lit(2)), "/", 1
    ).try_cast("int")


def term_ordinal() -> Column:
    """Compute a consecutive term number from ``academic_year`` and ``semester``.

    The result is null for non-calendar terms, such as one used for transfer credits.
    """
    semester = F.col("semester")
    semester_offset = F.when(semester == FIRST_SEMESTER, 0).when(
        semester == SECOND_SEMESTER, 1
    )
    return F.col("academic_year").cast("long") * 2 + semester_offset
