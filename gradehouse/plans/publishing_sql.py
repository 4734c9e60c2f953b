"""DuckDB SQL equivalents of the publishing jobs."""

from pyspark.sql.types import StructField

from gradehouse.plans.common_sql import OUTER_STAR_JOIN, STAR_JOIN, STORED_ENROLLMENTS
from gradehouse.plans.reports_sql import (
    COURSE_FAILURE_RATES,
    GPA_REPORT,
    TOP_STUDENT_TRANSCRIPT,
    transcripts_sql,
)
from gradehouse.schemas import WAREHOUSE_TABLES


def _control_total_sql(table: str, field: StructField) -> str:
    name = field.name
    exprs_by_type = {"string": f"length({name})", "boolean": f"{name}::INT"}
    numeric_expr = exprs_by_type.get(field.dataType.typeName(), name)
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct,
               coalesce(sum({numeric_expr}), 0)::DECIMAL(38, 2) AS total
        FROM {table}
    """


PUBLISH_WAREHOUSE_SNAPSHOT = "UNION ALL".join(
    _control_total_sql(table, field)
    for table, schema in WAREHOUSE_TABLES.items()
    for field in schema
)

PUBLISH_WAREHOUSE_TO_DATABASE = f"""
    SELECT enrollment_pk, student_id, student_name, study_program,
           course_id, course_name, term_name,
           grade_letter, credits_taken, credits_earned, weighted_points
    FROM {OUTER_STAR_JOIN}
"""

QUERY_WAREHOUSE_WITH_PARAMETERS = f"""
    SELECT student_id, student_name, entry_year, grade_letter, credits_taken, weighted_points
    FROM ({STORED_ENROLLMENTS}) WHERE course_id = 'KU1001' AND term_name = 'Gasal 2023/2024'
"""

EXPORT_TRANSCRIPTS = f"""
    SELECT entry_year, lines.*
    FROM ({transcripts_sql(STAR_JOIN)}) lines JOIN dim_student USING (student_id)
"""

WRITE_COMPLETE_REPORTS = f"""
    SELECT 'gpa' AS report, position, [line] AS cells FROM ({GPA_REPORT})
    UNION ALL SELECT 'failure', position, [course_name, failure_text] FROM ({COURSE_FAILURE_RATES})
    UNION ALL SELECT 'transcript', position, [
        student_id, student_name, term_name, course_name, credits::VARCHAR, grade_letter,
        weighted_points::VARCHAR
    ] FROM ({TOP_STUDENT_TRANSCRIPT})
"""
