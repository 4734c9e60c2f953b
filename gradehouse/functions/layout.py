"""Transcript layouts: regex patterns for parsing headers, course codes and terms."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradehouse.functions.terms import FIRST_SEMESTER, SECOND_SEMESTER, term_label
from gradehouse.functions.text import Text, joined, strip

# A student id contains only the last two digits of the entry year.
ENTRY_CENTURY = 2000


@dataclass(frozen=True)
class Layout:
    """Regex patterns and field extractors for one transcript layout.

    Patterns are Java regular expressions, matched with Unicode whitespace and word boundaries.
    Customize a layout with ``dataclasses.replace``. A pattern may also be a column of the documents
    DataFrame, which allows per-document layouts.

    Attributes:
        header: Captures the student id and then the rest of the line, which starts with the name.
        name_end: Matches the optional delimiter after the name on that line.
        course_code: Matches the entire first cell of a course row.
        term: Captures a year and then a semester code in a history cell.
        semester_codes: The codes for the first and second semesters.
        credit_total: Captures the credit total declared in the transcript.
        entry_digits: Captures the two-digit entry year in the student id.
    """

    header: Text
    name_end: Text
    course_code: Text
    term: Text
    semester_codes: tuple[Text, Text]
    credit_total: Text
    entry_digits: Text = r"^[0-9]{4}([0-9]{2})"

    def student_id(self, text: Column) -> Column:
        """Extract the student id from the first header; null if there is no header."""
        return F.nullif(_extract_group(text, self.header, 1), F.lit(""))

    def student_ids(self, text: Column) -> Column:
        """Extract the distinct student ids from all headers."""
        return F.array_distinct(
            F.regexp_extract_all(text, _with_unicode_flag(self.header), 1)
        )

    def student_name(self, text: Column) -> Column:
        """Extract the student name from the first header; empty if there is no header."""
        line = _extract_group(text, self.header, 2)
        return strip(F.get(F.split(line, _with_unicode_flag(self.name_end), 2), 0))

    def entry_year(self, student_id: Column) -> Column:
        """Derive the entry year from a student id."""
        return ENTRY_CENTURY + _extract_group(
            student_id, self.entry_digits, 1
        ).try_cast("int")

    def declared_credits(self, text: Column) -> Column:
        """Extract the first credit total; null if it is missing or overflows a long."""
        return _extract_group(text, self.credit_total, 1).try_cast("long")

    def is_course_code(self, cell: Column) -> Column:
        """Check whether the entire cell matches the course code pattern."""
        return F.rlike(
            cell, _with_unicode_flag(joined(r"\A(?:", self.course_code, r")\z"))
        )

    def term_year(self, history: Column) -> Column:
        """Extract the raw year of the first term in a history cell; empty if there is no term."""
        return _extract_group(history, self.term, 1)

    def semester(self, history: Column) -> Column:
        """Extract the semester of the first term in a history cell; null if there is no term."""
        first, second = self.semester_codes
        name_by_code = F.create_map(
            *map(F.lit, (first, FIRST_SEMESTER, second, SECOND_SEMESTER))
        )
        return F.try_element_at(name_by_code, _extract_group(history, self.term, 2))

    def term_name(self, history: Column) -> Column:
        """Build the label of the first term in a history cell; null if there is no term."""
        return term_label(self.term_year(history), self.semester(history))

    def attempts(self, history: Column) -> Column:
        """Extract every term in a history cell, each with its optional ``/<grade>`` suffix."""
        return F.regexp_extract_all(history, _with_unicode_flag(self._attempt), 0)

    def attempt_grade(self, attempt: Column) -> Column:
        """Extract the grade from an element of ``attempts``; null if it has no grade."""
        return F.nullif(_extract_group(attempt, self._attempt, 3), F.lit(""))

    @property
    def _attempt(self) -> Column:
        return joined("(?:", self.term, ")(?:/([A-Za-z]+))?")


def _with_unicode_flag(pattern: Text) -> Column:
    return joined("(?U)", pattern)


def _extract_group(text: Column, pattern: Text, group: int) -> Column:
    return F.call_function(
        "regexp_extract", text, _with_unicode_flag(pattern), F.lit(group)
    )


# Default layout: "NRP / Nama : <id> / <name> SKS Tempuh 144", KU1001 and 2023/Gs.
NRP_LAYOUT = Layout(
    header=r"NRP\s*/\s*Nama\s*[:\s]*([0-9]{10})\s*/\s*([^\n]+)",
    name_end=r"\bSKS Tempuh\b",
    course_code=r"[A-Z]{2}[0-9]{4,6}",
    term=r"([0-9]{4})/(Gs|Gn)",
    semester_codes=("Gs", "Gn"),
    credit_total=r"SKS Tempuh[\s:]*([0-9]+)",
)

# Alternative layout: "NIM : <id> - <name> Total SKS 144", KU-1001 and 2023-1.
NIM_LAYOUT = Layout(
    header=r"NIM\s*:\s*([0-9]{10})\s*-\s*([^\n]+)",
    name_end=r"\bTotal SKS\b",
    course_code=r"[A-Z]{2}-[0-9]{4,6}",
    term=r"([0-9]{4})-([12])",
    semester_codes=("1", "2"),
    credit_total=r"Total SKS[\s:]*([0-9]+)",
)

LAYOUTS = {"nrp": NRP_LAYOUT, "nim": NIM_LAYOUT}
