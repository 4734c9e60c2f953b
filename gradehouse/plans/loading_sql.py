"""DuckDB SQL equivalents of the loading jobs.

Surrogate keys for new rows are arbitrary, so the queries ending in ``_WITHOUT_KEYS`` omit them.
"""

from gradehouse.plans.audits_sql import DUPLICATE_STUDENT_CANDIDATES, STALE_GRADE_AUDIT
from gradehouse.plans.common_sql import (
    GPA,
    OUTER_STAR_JOIN,
    STORED_ENROLLMENTS,
    accepted_records_sql,
    normalize_text,
    graded_records_sql,
)
from gradehouse.plans.documents_sql import EXTRACT_RECORDS

ENROLLMENT_KEY = "student_id, course_id, term_name"
MEASURES = "credits_taken, credits_earned, weighted_points"
HAS_COMPLETE_KEY = (
    "student_id IS NOT NULL AND course_id IS NOT NULL AND term_name IS NOT NULL"
)

STANDARD_SCALE = """(
    FROM (VALUES (1, 'A', 4.00, true), (2, 'AB', 3.50, true), (3, 'B', 3.00, true),
                 (4, 'BC', 2.50, true), (5, 'C', 2.00, true), (6, 'D', 1.00, true),
                 (7, 'E', 0.00, false)) AS grades(grade_sk, grade_letter, grade_points, is_passing)
)"""


def _net_changes_ctes(
    records_query: str, order_by: str = "doc_id, row_no", grade_agg: str = "first"
) -> str:
    """Build CTEs for the net changes from upserting accepted records in order."""

    def last_values_sql(*columns: str) -> str:
        return ", ".join(
            f"last({column} ORDER BY {order_by}) AS {column}" for column in columns
        )

    return f"""
        writes AS MATERIALIZED ({records_query}),
        students AS (
            SELECT student_id, {last_values_sql("student_name", "entry_year")} FROM writes GROUP BY 1
        ),
        courses AS (SELECT course_id, {last_values_sql("course_name", "credits")} FROM writes GROUP BY 1),
        results AS (
            SELECT {ENROLLMENT_KEY}, {grade_agg}(scale_letter ORDER BY {order_by}) AS grade_letter,
                   {last_values_sql(*MEASURES.split(", "))}
            FROM writes GROUP BY ALL
        )
    """


def merged_facts_sql(
    records_query: str, order_by: str = "doc_id, row_no", replacing: bool = False
) -> str:
    """Build SQL for all enrollments after upserting accepted records. Natural keys may be null."""
    keep_stored_grade = (
        "fresh.credits_taken IS NULL" if replacing else "enrollment_pk IS NOT NULL"
    )
    return f"""
        WITH {_net_changes_ctes(records_query, order_by, "last" if replacing else "first")}
        SELECT {ENROLLMENT_KEY},
               coalesce(students.student_name, held.student_name) AS student_name,
               coalesce(courses.course_name, held.course_name) AS course_name,
               if({keep_stored_grade}, held.grade_letter, fresh.grade_letter) AS grade_letter,
               coalesce(fresh.credits_taken, held.credits_taken) AS credits_taken,
               coalesce(fresh.credits_earned, held.credits_earned) AS credits_earned,
               coalesce(fresh.weighted_points, held.weighted_points) AS weighted_points,
               coalesce(courses.credits, held.credits) AS credits
        FROM (FROM {OUTER_STAR_JOIN}) held FULL JOIN results fresh USING ({ENROLLMENT_KEY})
        LEFT JOIN students USING (student_id) LEFT JOIN courses USING (course_id)
    """


def complete_enrollments_sql(facts_query: str) -> str:
    """Build SQL for the merged enrollments with a non-null student, course and term."""
    return f"SELECT * EXCLUDE (credits) FROM ({facts_query}) WHERE {HAS_COMPLETE_KEY}"


_STAGED = accepted_records_sql("course_records")

LOAD_RECORDS = complete_enrollments_sql(merged_facts_sql(_STAGED))

LOAD_RECORDS_REPLACING_GRADES = f"""
    SELECT {ENROLLMENT_KEY}, grade_letter, {MEASURES}
    FROM ({complete_enrollments_sql(merged_facts_sql(_STAGED, replacing=True))})
"""

BUILD_WAREHOUSE_FROM_DOCUMENTS = f"""
    WITH {_net_changes_ctes(accepted_records_sql(f"({EXTRACT_RECORDS})", STANDARD_SCALE))}
    SELECT {ENROLLMENT_KEY}, student_name, course_name, grade_letter, {MEASURES}, entry_year,
           credits AS course_credits, term_name[1:5] AS semester,
           term_name[7:10]::INT AS academic_year
    FROM results JOIN students USING (student_id) JOIN courses USING (course_id)
"""

REPAIR_STALE_GRADES = f"""
    SELECT enrollment_pk, stored_letter, implied_letter, grade_sk
    FROM ({STALE_GRADE_AUDIT}) JOIN dim_grade ON grade_letter = implied_letter
"""

LOAD_CHANGE_FEED = f"""
    SELECT {ENROLLMENT_KEY}, if(enrollment_pk IS NULL, 'insert', 'update') AS change,
           loaded.grade_letter,
           held.credits_taken AS old_credits_taken, held.credits_earned AS old_credits_earned,
           held.weighted_points AS old_weighted_points,
           loaded.credits_taken, loaded.credits_earned, loaded.weighted_points
    FROM ({LOAD_RECORDS}) loaded LEFT JOIN ({STORED_ENROLLMENTS}) held USING ({ENROLLMENT_KEY})
    WHERE loaded.credits_taken IS DISTINCT FROM held.credits_taken
       OR loaded.credits_earned <> held.credits_earned
       OR loaded.weighted_points <> held.weighted_points
"""

RESOLVE_RECORDS = f"""
    SELECT DISTINCT doc_id, row_no, student_sk, course_sk, term_sk, grade_sk,
           points AS grade_points,
           passes AS is_passing, credits_earned, weighted_points
    FROM ({graded_records_sql("course_records")})
    LEFT JOIN dim_student USING (student_id) LEFT JOIN dim_course USING (course_id)
    LEFT JOIN dim_term USING (term_name)
"""

REJECT_INVALID_DOCUMENTS = f"""
    SELECT doc_id, NOT bool_or(faulty) AS accepted, count(*) AS n_records,
           count(*) FILTER (length(student_name) > 255) AS n_long_student_name,
           count(*) FILTER (length(course_name) > 255) AS n_long_course_name,
           count(*) FILTER (credits IS NULL) AS n_null_credits,
           count(*) FILTER (points * credits > 999.99) AS n_points_overflow
    FROM ({graded_records_sql("(SELECT DISTINCT * FROM course_records)")}) GROUP BY doc_id
"""


def _upsert_dimension_sql(entity: str, updated_col: str, preserved_col: str) -> str:
    name_col = f"{entity}_name"
    return f"""
        WITH {_net_changes_ctes(_STAGED)}
        SELECT {entity}_id, {entity}_sk AS stored_sk, coalesce(fresh.{name_col}, held.{name_col}) AS {name_col},
               coalesce(fresh.{updated_col}, held.{updated_col}) AS {updated_col}, {preserved_col},
               CASE WHEN {entity}_sk IS NULL THEN 'inserted'
                    WHEN fresh.{name_col} IS NULL THEN 'unchanged'
                    WHEN fresh.{name_col} = held.{name_col} AND fresh.{updated_col} = held.{updated_col}
                    THEN 'unchanged' ELSE 'updated' END AS change
        FROM dim_{entity} held FULL JOIN {entity}s fresh USING ({entity}_id)
    """


UPSERT_STUDENTS_WITHOUT_KEYS = _upsert_dimension_sql(
    "student", "entry_year", "study_program"
)

UPSERT_COURSES_WITHOUT_KEYS = _upsert_dimension_sql("course", "credits", "course_type")

UPSERT_TERMS_WITHOUT_KEYS = f"""
    SELECT term_name, term_sk AS stored_sk, coalesce(label_year, academic_year) AS academic_year,
           if(term_sk IS NULL, term_name[1:5], semester) AS semester, term_sk IS NULL AS is_new
    FROM dim_term
    FULL JOIN (SELECT DISTINCT term_name, term_name[7:10]::INT AS label_year FROM ({_STAGED}))
    USING (term_name)
"""

ASSIGN_ENROLLMENT_KEYS_WITHOUT_KEYS = f"""
    SELECT DISTINCT {ENROLLMENT_KEY}, enrollment_pk AS stored_pk
    FROM course_records LEFT JOIN ({STORED_ENROLLMENTS}) USING ({ENROLLMENT_KEY})
"""

MIGRATE_LEGACY_RECORDS = f"""
    WITH offered AS (
        FROM backfill_student
        WHERE length(student_id) <= 20 AND length(student_name) <= 255
          AND coalesce(length(study_program), 0) <= 100
    ), names AS (
        SELECT student_id, student_name FROM dim_student
        UNION ALL SELECT student_id, min(student_name)
        FROM offered ANTI JOIN dim_student USING (student_id) GROUP BY 1
    ), meanings AS (
        SELECT student_sk, student_id FROM dim_student
        UNION ALL SELECT student_sk, min(student_id)
        FROM offered ANTI JOIN dim_student USING (student_sk)
        GROUP BY 1 HAVING count(DISTINCT student_id) = 1
    ), usable AS (
        SELECT DISTINCT {ENROLLMENT_KEY}, student_name, grade_letter, {MEASURES}
        FROM backfill_enrollment JOIN meanings USING (student_sk) JOIN names USING (student_id)
        JOIN dim_course USING (course_sk) JOIN dim_term USING (term_sk)
        LEFT JOIN dim_grade USING (grade_sk)
        WHERE (grade_sk IS NULL OR grade_letter IS NOT NULL) AND credits_taken IS NOT NULL
          AND credits_earned IS NOT NULL AND weighted_points IS NOT NULL
    ), held AS ({STORED_ENROLLMENTS})
    SELECT {ENROLLMENT_KEY}, 'stored' AS origin, student_name, grade_letter, {MEASURES} FROM held
    UNION ALL SELECT {ENROLLMENT_KEY}, 'migrated', student_name, grade_letter, {MEASURES}
    FROM usable ANTI JOIN held USING ({ENROLLMENT_KEY})
    QUALIFY count(*) OVER (PARTITION BY {ENROLLMENT_KEY}) = 1
"""

MERGE_DUPLICATE_STUDENTS = f"""
    WITH RECURSIVE pairs AS (
        SELECT student_a, student_b FROM ({DUPLICATE_STUDENT_CANDIDATES})
        JOIN dim_student a ON a.student_id = student_a
        JOIN dim_student b ON b.student_id = student_b
        WHERE {normalize_text("a.student_name")} = {normalize_text("b.student_name")}
    ), links AS (FROM pairs UNION SELECT student_b, student_a FROM pairs),
    reached AS (
        SELECT student_id, student_id AS other FROM dim_student
        UNION SELECT student_id, student_b FROM reached JOIN links ON other = student_a
    ), people AS (SELECT student_id, min(other) AS kept_id FROM reached GROUP BY 1),
    judged AS (
        SELECT *, course_sk IS NULL OR term_sk IS NULL OR 1 = row_number() OVER (
            PARTITION BY kept_id, course_sk, term_sk ORDER BY grade_sk IS NULL, student_id
        ) AS stays
        FROM fact_enrollment JOIN dim_student USING (student_sk) JOIN people USING (student_id)
    ), ranking AS (
        SELECT kept_id, {GPA} AS gpa,
               row_number() OVER (ORDER BY gpa DESC NULLS LAST, kept_id) AS position
        FROM judged JOIN dim_grade USING (grade_sk) WHERE stays AND is_passing GROUP BY kept_id
    )
    SELECT student_id, kept_id, count(*) FILTER (stays) AS n_kept,
           count(*) FILTER (NOT stays) AS n_dropped, gpa, position
    FROM people LEFT JOIN judged USING (student_id, kept_id) LEFT JOIN ranking USING (kept_id)
    GROUP BY ALL
"""
