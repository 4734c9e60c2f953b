"""DuckDB reference queries for the data quality jobs."""

from gradehouse.plans.common_sql import (
    STORED_ENROLLMENTS,
    normalize_text,
    graded_records_sql,
)

_NOT_NULL_COLUMNS = {
    "dim_student": "student_sk student_id student_name",
    "dim_course": "course_sk course_id course_name credits",
    "dim_term": "term_sk term_name",
    "dim_grade": "grade_sk grade_letter grade_points is_passing",
    "fact_enrollment": "enrollment_pk credits_taken credits_earned weighted_points",
}
_MAX_LENGTHS = {
    "dim_student": {"student_id": 20, "student_name": 255, "study_program": 100},
    "dim_course": {"course_id": 20, "course_name": 255, "course_type": 50},
    "dim_term": {"term_name": 50, "semester": 10},
    "dim_grade": {"grade_letter": 5},
}
_DIMENSIONS = ("student", "course", "term", "grade")
_GRAIN = "student_sk || '/' || course_sk || '/' || term_sk"
_WITH_BACKFILL = {
    "dim_student": "(FROM dim_student UNION ALL FROM backfill_student)",
    "fact_enrollment": f"""(
        SELECT *, {_GRAIN} AS grain FROM (FROM fact_enrollment UNION ALL FROM backfill_enrollment)
    )""",
}


def _is_orphan(dimension: str) -> str:
    key = f"{dimension}_sk"
    table = _WITH_BACKFILL.get(f"dim_{dimension}", f"dim_{dimension}")
    dimension_keys = f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL"
    return f"({key} IS NOT NULL AND {key} NOT IN ({dimension_keys}))"


def _build_violation_queries() -> list[str]:
    checks = []
    for table, column_names in _NOT_NULL_COLUMNS.items():
        columns = column_names.split()
        unique_keys = [
            columns[0],
            "grain" if table == "fact_enrollment" else columns[1],
        ]
        checks += [
            (table, "not_null", name, f"count(*) - count({name})") for name in columns
        ]
        for key in unique_keys:
            checks.append(
                (table, "unique", key, f"count({key}) - count(DISTINCT {key})")
            )
        for name, max_length in _MAX_LENGTHS.get(table, {}).items():
            checks.append(
                (
                    table,
                    "length",
                    name,
                    f"count(*) FILTER (length({name}) > {max_length})",
                )
            )
    for name in _DIMENSIONS:
        orphan_count = f"count(*) FILTER {_is_orphan(name)}"
        checks.append(("fact_enrollment", "foreign_key", f"{name}_sk", orphan_count))
    return [f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
               {count_expr} AS n_violations
        FROM {_WITH_BACKFILL.get(table, table)}
        """ for table, rule, column, count_expr in checks]


CHECK_CONSTRAINTS = "UNION ALL".join(_build_violation_queries())

QUARANTINE_BACKFILL_ENROLLMENTS = f"""
    SELECT *, CASE
        WHEN enrollment_pk IS NULL OR credits_taken IS NULL OR credits_earned IS NULL
          OR weighted_points IS NULL THEN 'missing_value'
        WHEN {" OR ".join(map(_is_orphan, _DIMENSIONS))} THEN 'orphan'
        WHEN enrollment_pk IN (SELECT enrollment_pk FROM fact_enrollment)
          OR count(*) OVER (PARTITION BY enrollment_pk) > 1 THEN 'duplicate_key'
        WHEN {_GRAIN} IN (SELECT {_GRAIN} FROM fact_enrollment)
          OR count({_GRAIN}) OVER (PARTITION BY {_GRAIN}) > 1 THEN 'duplicate_grain'
        ELSE 'clean' END AS verdict
    FROM (SELECT DISTINCT * FROM backfill_enrollment)
"""

STALE_GRADE_AUDIT = """
    SELECT enrollment_pk, own.grade_letter AS stored_letter,
           (SELECT if(count(*) = 1, min(other.grade_letter), NULL) FROM dim_grade other
            WHERE other.grade_points * credits_taken = weighted_points
              AND if(other.is_passing, credits_taken, 0) = credits_earned) AS implied_letter,
           credits_taken, credits_earned, weighted_points,
           coalesce(own.grade_points * credits_taken, 0)::DECIMAL(14, 2) AS expected_points
    FROM fact_enrollment LEFT JOIN dim_grade own USING (grade_sk)
    WHERE weighted_points <> expected_points
       OR credits_earned <> if(own.is_passing, credits_taken, 0)
"""

CREDIT_MISMATCH_AUDIT = """
    SELECT course_id, credits, count(*) AS n_enrollments,
           count(*) FILTER (credits_taken <> credits) AS n_mismatched,
           count(DISTINCT student_sk) FILTER (credits_taken <> credits) AS n_students,
           list_sort(list(DISTINCT credits_taken) FILTER (credits_taken <> credits))
               AS other_credits
    FROM fact_enrollment JOIN dim_course USING (course_sk)
    GROUP BY course_id, credits HAVING n_mismatched > 0
"""

DUPLICATE_STUDENT_CANDIDATES = """
    WITH results AS (
        SELECT *, count(*) OVER (PARTITION BY student_id) AS size
        FROM (
            SELECT DISTINCT student_id, course_sk, term_sk, grade_sk
            FROM fact_enrollment JOIN dim_student USING (student_sk)
            WHERE course_sk IS NOT NULL AND term_sk IS NOT NULL AND grade_sk IS NOT NULL
        )
        QUALIFY size >= 10
    )
    SELECT a.student_id AS student_a, b.student_id AS student_b, count(*) AS n_shared,
           n_shared / (a.size + b.size - n_shared) AS similarity
    FROM results a JOIN results b USING (course_sk, term_sk, grade_sk)
    WHERE a.student_id < b.student_id
    GROUP BY a.student_id, b.student_id, a.size, b.size
    HAVING 5 * n_shared >= 4 * (a.size + b.size - n_shared)
"""

COURSE_EQUIVALENCE_GROUPS = f"""
    WITH RECURSIVE named AS (
        SELECT course_id, {normalize_text("course_name")} AS name FROM dim_course
        UNION SELECT course_id, {normalize_text("course_name")} FROM course_records
    ), links AS (
        SELECT DISTINCT a.course_id AS here, b.course_id AS there
        FROM named a JOIN named b USING (name) WHERE name <> ''
    ), reach AS (
        SELECT course_id, course_id AS reached FROM named
        UNION SELECT course_id, there FROM reach JOIN links ON reached = here
    )
    SELECT course_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
    FROM reach GROUP BY course_id
"""

UNKNOWN_GRADE_REPORT = f"""
    SELECT grade_letter, term_name, count(*) AS n_records, count(DISTINCT doc_id) AS n_documents,
           count(DISTINCT student_id) AS n_students, coalesce(sum(credits), 0)::BIGINT AS credits
    FROM ({graded_records_sql("(SELECT DISTINCT * FROM course_records)")})
    WHERE grade_sk IS NULL GROUP BY grade_letter, term_name
"""

COURSE_ATTRIBUTE_HISTORY = """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY doc_id, row_no) AS place,
               rank() OVER (PARTITION BY course_id, course_name, credits ORDER BY doc_id, row_no)
                   AS place_among_equals
        FROM (SELECT DISTINCT * FROM course_records)
    ), runs AS (
        SELECT course_id, course_name, credits, count(*) AS n_records, min(place) AS start,
               arg_min(doc_id, place) AS from_doc_id, arg_min(row_no, place) AS from_row_no
        FROM placed GROUP BY course_id, course_name, credits, place - place_among_equals
    )
    SELECT course_id, row_number() OVER in_order AS version, course_name, credits, n_records,
           from_doc_id, from_row_no, lead(from_doc_id) OVER in_order AS to_doc_id
    FROM runs WINDOW in_order AS (PARTITION BY course_id ORDER BY start)
"""

RECONCILE_LATEST_TRANSCRIPTS = f"""
    WITH printed AS (
        FROM ({graded_records_sql("course_records")})
        QUALIFY doc_id = max(doc_id) OVER (PARTITION BY student_id) AND 1 = row_number() OVER (
            PARTITION BY student_id, doc_id, course_id, term_name ORDER BY row_no DESC
        )
    ), held AS (
        FROM ({STORED_ENROLLMENTS}) WHERE student_id IN (SELECT student_id FROM course_records)
    )
    SELECT student_id, course_id, term_name,
           CASE WHEN enrollment_pk IS NULL THEN 'not_stored'
                WHEN doc_id IS NULL THEN 'not_in_document'
                WHEN scale_letter IS DISTINCT FROM held.grade_letter
                  OR printed.credits IS DISTINCT FROM held.credits_taken THEN 'different'
           END AS finding,
           scale_letter AS document_letter, held.grade_letter AS stored_letter,
           printed.credits AS document_credits, held.credits_taken AS stored_credits
    FROM printed FULL JOIN held USING (student_id, course_id, term_name) WHERE finding IS NOT NULL
"""

SUPERSEDED_DOCUMENTS = """
    SELECT doc_id, count(*) AS n_enrollments, count(*) FILTER (doc_id = earliest) AS n_first,
           count(*) FILTER (doc_id = latest) AS n_last, n_last = 0 AS superseded
    FROM (
        SELECT doc_id, min(doc_id) OVER enrollment AS earliest,
               max(doc_id) OVER enrollment AS latest
        FROM (SELECT DISTINCT doc_id, student_id, course_id, term_name FROM course_records)
        WINDOW enrollment AS (PARTITION BY student_id, course_id, term_name)
    )
    GROUP BY doc_id
"""
