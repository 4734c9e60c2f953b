"""SQL fragments shared by the DuckDB reference queries."""


def ratio(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build SQL for a quotient rounded half up.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend = f"CAST(({numerator}) * 100 AS HUGEINT)"
    divisor = f"(CAST({denominator} AS HUGEINT) * 100)"
    factor = 10**decimal_places
    return f"CAST((2 * {dividend} * {factor} + {divisor}) // nullif(2 * {divisor}, 0) AS DOUBLE) / {factor}"


def normalize_text(expr: str) -> str:
    """Build SQL that lowercases a string expression and strips its accents."""
    return f"lower(strip_accents({expr}))"


def graded_records_sql(records: str, grade_scale: str = "dim_grade") -> str:
    """Build a query that adds the grade, measures and ``faulty`` validation flag to each record."""
    return f"""
        SELECT r.*, g.grade_sk, g.grade_letter AS scale_letter,
               coalesce(g.grade_points, 0.00) AS points, coalesce(g.is_passing, false) AS passes,
               credits AS credits_taken, if(passes, credits, 0) AS credits_earned,
               try_cast(points * credits AS DECIMAL(5, 2)) AS weighted_points,
               length(student_name) > 255 OR length(course_name) > 255
                   OR weighted_points IS NULL AS faulty
        FROM {records} r
        LEFT JOIN {grade_scale} g ON {normalize_text("r.grade_letter")} = {normalize_text("g.grade_letter")}
    """


def accepted_records_sql(records: str, grade_scale: str = "dim_grade") -> str:
    """Build a query for the graded records of documents that have no invalid records."""
    return f"FROM ({graded_records_sql(records, grade_scale)}) QUALIFY NOT bool_or(faulty) OVER (PARTITION BY doc_id)"


GPA = ratio("sum(weighted_points)", "sum(credits_taken)", 6)
PASSED_GPA = ratio(
    "sum(weighted_points) FILTER (is_passing)",
    "sum(credits_taken) FILTER (is_passing)",
    6,
)
FAILED_COUNT = "count(*) FILTER (grade_letter = 'E')"
TERM_NUMBER = (
    "2 * academic_year + CASE semester WHEN 'Gasal' THEN 0 WHEN 'Genap' THEN 1 END"
)

STAR_JOIN = """
    fact_enrollment JOIN dim_student USING (student_sk) JOIN dim_course USING (course_sk)
    JOIN dim_term USING (term_sk) JOIN dim_grade USING (grade_sk)
"""
OUTER_STAR_JOIN = STAR_JOIN.replace("JOIN", "LEFT JOIN")
STORED_ENROLLMENTS = f"""
    FROM {OUTER_STAR_JOIN}
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND term_name IS NOT NULL
"""
