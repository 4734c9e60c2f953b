"""DuckDB SQL equivalents of the trend jobs."""

from gradehouse.plans.common_sql import (
    FAILED_COUNT,
    GPA,
    OUTER_STAR_JOIN,
    TERM_NUMBER,
    ratio,
)

_GRADED_ENROLLMENTS = (
    "fact_enrollment JOIN dim_grade USING (grade_sk) JOIN dim_term USING (term_sk)"
)
_HAS_YEAR_AND_SEMESTER = "academic_year IS NOT NULL AND semester IS NOT NULL"

TERM_GPA_TREND = f"""
    SELECT student_id, academic_year, semester, taken::BIGINT AS credits_taken,
           (sum(earned) OVER so_far)::BIGINT AS cumulative_earned,
           {ratio("points", "credits", 6)} AS term_gpa,
           lag({ratio("points", "credits", 6)}) OVER so_far AS previous_term_gpa,
           {ratio("sum(points) OVER so_far", "sum(credits) OVER so_far", 6)} AS cumulative_gpa
    FROM (
        SELECT student_id, academic_year, semester, sum(credits_taken) AS taken,
               sum(credits_earned) AS earned, sum(weighted_points) FILTER (is_passing) AS points,
               sum(credits_taken) FILTER (is_passing) AS credits
        FROM {_GRADED_ENROLLMENTS} JOIN dim_student USING (student_sk) WHERE {_HAS_YEAR_AND_SEMESTER} GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY student_id ORDER BY academic_year, semester)
"""

LOW_GPA_STREAKS = f"""
    WITH terms AS (
        SELECT student_id, academic_year, semester, {TERM_NUMBER} AS number,
               sum(weighted_points) AS weighted_points, sum(credits_taken) AS credits_taken
        FROM {_GRADED_ENROLLMENTS} JOIN dim_student USING (student_sk) WHERE number IS NOT NULL GROUP BY ALL
    ), low AS (
        SELECT *, number - row_number() OVER (PARTITION BY student_id ORDER BY number) AS streak
        FROM terms WHERE credits_taken > 0 AND weighted_points < 2 * credits_taken
    )
    SELECT student_id,
           min(academic_year) AS first_year, arg_min(semester, number) AS first_semester,
           max(academic_year) AS last_year, arg_max(semester, number) AS last_semester,
           count(*)::INT AS n_terms, {GPA} AS average
    FROM low GROUP BY student_id, streak HAVING count(*) >= 2
"""

CREDIT_PROGRESS = """
    WITH open_failures AS (
        SELECT student_sk, course_sk FROM fact_enrollment JOIN dim_course USING (course_sk)
        JOIN dim_grade USING (grade_sk) GROUP BY ALL HAVING NOT bool_or(is_passing)
    ), credits AS (
        SELECT student_sk, student_id, coalesce(sum(f.credits_taken), 0)::BIGINT AS credits_taken,
               coalesce(sum(f.credits_earned), 0)::BIGINT AS credits_earned,
               sum(if(course_type = 'Wajib', f.credits_earned, 0))::BIGINT AS required_earned,
               sum(if(course_type = 'Pilihan', f.credits_earned, 0))::BIGINT AS elective_earned
        FROM dim_student LEFT JOIN fact_enrollment f USING (student_sk)
        LEFT JOIN dim_course USING (course_sk) GROUP BY ALL
    )
    SELECT * EXCLUDE (student_sk),
           credits_earned - required_earned - elective_earned AS other_earned,
           (SELECT count(*) FROM open_failures WHERE student_sk = credits.student_sk)
               AS n_open_failures
    FROM credits
"""

COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT student_sk, entry_year, {TERM_NUMBER} - 2 * entry_year + 1 AS study_semester
        FROM fact_enrollment JOIN dim_student USING (student_sk) JOIN dim_term USING (term_sk)
        WHERE study_semester IS NOT NULL
    )
    SELECT entry_year, study_semester, count(*) AS n_active,
           count(*) FILTER (study_semester = latest) AS n_last_seen, cohort_size,
           count(*) / cohort_size AS retention
    FROM (SELECT *, max(study_semester) OVER (PARTITION BY student_sk) AS latest FROM active)
    JOIN (SELECT entry_year, count(*) AS cohort_size FROM dim_student GROUP BY 1) USING (entry_year)
    GROUP BY entry_year, study_semester, cohort_size
"""

COURSE_FAILURE_TREND = f"""
    SELECT *, lag(failure_rate) OVER recent AS previous_rate,
           {ratio("sum(n_failed) OVER recent", "sum(n_graded) OVER recent", 4)} AS rolling_rate
    FROM (
        SELECT course_id, academic_year, semester, count(*) AS n_graded, {FAILED_COUNT} AS n_failed,
               {ratio(FAILED_COUNT, "count(*)", 4)} AS failure_rate
        FROM {_GRADED_ENROLLMENTS} JOIN dim_course USING (course_sk) WHERE {_HAS_YEAR_AND_SEMESTER} GROUP BY ALL
    )
    WINDOW recent AS (PARTITION BY course_id ORDER BY academic_year, semester ROWS 2 PRECEDING)
"""

RETAKE_OUTCOMES = f"""
    WITH attempts AS (
        SELECT *, {TERM_NUMBER} AS number FROM {_GRADED_ENROLLMENTS} JOIN dim_course USING (course_sk)
        WHERE number IS NOT NULL AND student_sk IS NOT NULL
    ), failures AS (
        SELECT failure.course_id, later.number - failure.number AS waited, later.is_passing
        FROM attempts failure LEFT JOIN attempts later
          ON later.student_sk = failure.student_sk AND later.course_sk = failure.course_sk
         AND later.number > failure.number
        WHERE failure.grade_letter = 'E'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY failure.enrollment_pk ORDER BY later.number, later.enrollment_pk
        )
    )
    SELECT course_id, count(*) AS n_failures, count(waited) AS n_retaken,
           count(*) FILTER (is_passing) AS n_passed_retake, avg(waited) AS mean_terms_waited
    FROM failures GROUP BY course_id
"""

COURSES_FAILED_TOGETHER = """
    WITH taken AS (
        SELECT student_sk, course_id, bool_or(grade_letter = 'E') AS failed
        FROM fact_enrollment JOIN dim_course USING (course_sk) JOIN dim_grade USING (grade_sk)
        GROUP BY ALL
    )
    SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS n_took_both,
           count(*) FILTER (a.failed) AS n_failed_a, count(*) FILTER (b.failed) AS n_failed_b,
           count(*) FILTER (a.failed AND b.failed) AS n_failed_both,
           n_failed_both * n_took_both / (n_failed_a * n_failed_b) AS lift
    FROM taken a JOIN taken b ON a.student_sk = b.student_sk AND a.course_id < b.course_id
    GROUP BY 1, 2 HAVING n_failed_both >= 3
"""

GRADE_DISTRIBUTION_CUBE = f"""
    SELECT grouping(study_program, course_type, academic_year)::INT AS rolled_up, study_program,
           course_type, academic_year, count(*) AS n_enrollments,
           count(DISTINCT student_sk) AS n_students,
           count(*) FILTER (grade_letter = 'A') AS n_a,
           count(*) FILTER (grade_letter = 'AB') AS n_ab,
           count(*) FILTER (grade_letter = 'B') AS n_b,
           count(*) FILTER (grade_letter = 'BC') AS n_bc,
           count(*) FILTER (grade_letter = 'C') AS n_c, count(*) FILTER (grade_letter = 'D') AS n_d,
           {FAILED_COUNT} AS n_e, count(*) FILTER (grade_letter IS NULL) AS n_ungraded
    FROM {OUTER_STAR_JOIN} GROUP BY CUBE (study_program, course_type, academic_year) HAVING count(*) > 0
"""
