"""DuckDB SQL equivalents of the report jobs."""

from gradehouse.plans.common_sql import (
    FAILED_COUNT,
    GPA,
    OUTER_STAR_JOIN,
    PASSED_GPA,
    STAR_JOIN,
    accepted_records_sql,
    normalize_text,
    ratio,
)
from gradehouse.plans.loading_sql import merged_facts_sql

TRANSCRIPT_LINE_COLUMNS = (
    "student_name, term_name, course_name, credits, grade_letter, weighted_points"
)


def gpa_ranking_sql(enrollments: str) -> str:
    """Build SQL that ranks students by GPA from denormalized enrollments."""
    return f"""
        SELECT row_number() OVER (ORDER BY gpa DESC NULLS LAST, student_id) AS position, *
        FROM (
            SELECT student_id, student_name, {GPA} AS gpa FROM {enrollments}
            WHERE student_id IS NOT NULL
              AND grade_letter IN (SELECT grade_letter FROM dim_grade WHERE is_passing)
            GROUP BY student_id, student_name
        )
    """


def failure_counts_sql(enrollments: str) -> str:
    """Build SQL for failure counts and rates per course name from denormalized enrollments."""
    return f"""
        SELECT min(course_name) AS course_name, count(*) AS n_graded, {FAILED_COUNT} AS n_failed,
               {ratio(FAILED_COUNT, "count(*)", 4)} AS failure_rate
        FROM {enrollments} WHERE course_id IS NOT NULL AND grade_letter IS NOT NULL
        GROUP BY {normalize_text("course_name")}
    """


def failure_rates_sql(enrollments: str) -> str:
    """Build SQL that ranks course names by failure rate from denormalized enrollments."""
    return f"""
        SELECT row_number() OVER (ORDER BY failure_rate DESC, course_name) AS position, course_name,
               failure_rate, printf('%.2f%%', failure_rate * 100) AS failure_text
        FROM ({failure_counts_sql(enrollments)})
    """


def transcripts_sql(enrollments: str) -> str:
    """Build SQL for numbered transcript lines from enrollments joined to all four dimensions."""
    return f"""
        SELECT row_number() OVER (
                   PARTITION BY student_id
                   ORDER BY academic_year NULLS FIRST, semester NULLS FIRST, course_id, term_name
               ) AS position, student_id, {TRANSCRIPT_LINE_COLUMNS}
        FROM {enrollments}
    """


GPA_RANKING = gpa_ranking_sql(OUTER_STAR_JOIN)

GPA_REPORT = f"""
    SELECT position,
           position || '. ' || student_name || ': ' || coalesce(printf('%.2f', gpa), 'nan') AS line
    FROM ({GPA_RANKING})
"""

GPA_RANK_MOVEMENT = f"""
    SELECT student_id, later.student_name, earlier.gpa AS old_gpa, later.gpa AS new_gpa,
           earlier.position AS old_position, later.position AS new_position,
           old_position - new_position AS places_gained
    FROM ({GPA_RANKING}) earlier
    FULL JOIN ({gpa_ranking_sql(f"({merged_facts_sql(accepted_records_sql('course_records'))})")}) later
    USING (student_id)
"""

GPA_UNDER_OTHER_SCALES = f"""
    SELECT *, row_number() OVER (PARTITION BY scale_name ORDER BY gpa DESC NULLS LAST, student_id)
               AS position
    FROM (
        SELECT scale_name, student_id, sum(credits_taken)::BIGINT AS credits,
               {ratio("sum(scale.grade_points * credits_taken)", "sum(credits_taken)", 6)} AS gpa
        FROM fact_enrollment JOIN dim_student USING (student_sk) JOIN dim_grade USING (grade_sk)
        JOIN grade_scales scale USING (grade_letter)
        WHERE scale.is_passing GROUP BY scale_name, student_id
    )
"""

BEST_ATTEMPT_GPA = f"""
    SELECT student_id, count(*) FILTER (is_best) AS n_courses,
           {PASSED_GPA.replace("is_passing", "is_best")} AS best_gpa, {PASSED_GPA} AS standard_gpa
    FROM (
        SELECT *, course_sk IS NOT NULL AND 1 = row_number() OVER (
                   PARTITION BY student_sk, course_sk
                   ORDER BY grade_points DESC, credits_taken DESC, weighted_points DESC
               ) AS is_best
        FROM fact_enrollment JOIN dim_student USING (student_sk) JOIN dim_grade USING (grade_sk)
    )
    GROUP BY student_id HAVING n_courses > 0
"""

COHORT_STANDING = f"""
    SELECT student_id, study_program, entry_year, gpa, count(*) OVER cohort AS cohort_size,
           rank() OVER (cohort ORDER BY gpa DESC) AS cohort_rank,
           cume_dist() OVER (cohort ORDER BY gpa) AS percentile,
           median(gpa) OVER cohort AS cohort_median
    FROM ({GPA_RANKING}) JOIN dim_student USING (student_id) WHERE gpa IS NOT NULL
    WINDOW cohort AS (PARTITION BY study_program, entry_year)
"""

COURSE_FAILURE_RATES = failure_rates_sql(OUTER_STAR_JOIN)

STUDENT_FAILURE_SHARE = f"""
    SELECT *, {ratio("n_failed_students", "n_students", 4)} AS failure_share
    FROM (
        SELECT min(course_name) AS course_name, count(DISTINCT student_sk) AS n_students,
               count(DISTINCT student_sk) FILTER (grade_letter = 'E') AS n_failed_students
        FROM fact_enrollment JOIN dim_course USING (course_sk) JOIN dim_grade USING (grade_sk)
        WHERE student_sk IS NOT NULL GROUP BY {normalize_text("course_name")}
    )
"""

STUDENT_TRANSCRIPT = f"{transcripts_sql(STAR_JOIN)} WHERE student_id = '0417193200'"

TOP_STUDENT_TRANSCRIPT = f"""
    {transcripts_sql(STAR_JOIN)}
    WHERE student_id = (SELECT student_id FROM ({GPA_RANKING}) WHERE position = 1)
"""

REQUESTED_TRANSCRIPTS = f"""
    SELECT request_id, lines.position IS NOT NULL AS found, coalesce(lines.position, 0) AS position,
           student_id, {TRANSCRIPT_LINE_COLUMNS}
    FROM (SELECT DISTINCT request_id, student_id FROM transcript_requests)
    LEFT JOIN ({transcripts_sql(STAR_JOIN)}) lines USING (student_id)
"""

ENROLLMENT_DETAILS = f"""
    SELECT enrollment_pk, student_id, student_name, entry_year, study_program, course_id,
           course_name, course_type, credits AS course_credits, term_name, academic_year, semester,
           grade_letter, grade_points, is_passing, credits_taken, credits_earned, weighted_points
    FROM {STAR_JOIN}
"""
