"""DuckDB SQL for the output of the streaming jobs after all input has been processed."""

from gradehouse.plans.common_sql import (
    GPA,
    OUTER_STAR_JOIN,
    PASSED_GPA,
    accepted_records_sql,
    normalize_text,
)
from gradehouse.plans.documents_sql import (
    DECODED_FILES,
    EXTRACT_RECORDS,
    INGEST_STATUS,
    records_sql,
)
from gradehouse.plans.loading_sql import complete_enrollments_sql, merged_facts_sql
from gradehouse.plans.reports_sql import failure_counts_sql

_ACCEPTED = accepted_records_sql(f"({EXTRACT_RECORDS})")

STREAM_STAGE_FILES = f"""
    WITH decoded AS MATERIALIZED ({DECODED_FILES})
    SELECT records.*, received_at FROM ({records_sql("decoded")}) records JOIN decoded USING (doc_id)
"""

STREAM_INGEST_DOCUMENTS = complete_enrollments_sql(merged_facts_sql(_ACCEPTED))

STREAM_STUDENT_GPA = f"""
    WITH writes AS MATERIALIZED ({_ACCEPTED}), results AS (
        SELECT student_id, first(passes ORDER BY doc_id, row_no) AS passed,
               last(credits_taken ORDER BY doc_id, row_no) AS credits_taken,
               last(weighted_points ORDER BY doc_id, row_no) AS weighted_points
        FROM writes GROUP BY student_id, course_id, term_name
    ), students AS (
        SELECT student_id, last(student_name ORDER BY doc_id, row_no) AS student_name
        FROM writes GROUP BY student_id
    )
    SELECT student_id, student_name, count(*) AS n_passed, sum(credits_taken)::BIGINT AS credits,
           {GPA} AS gpa
    FROM results JOIN students USING (student_id) WHERE passed GROUP BY student_id, student_name
"""

STREAM_INGEST_MONITOR = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, status, count(*) AS n_documents,
           sum(n_records)::BIGINT AS n_records
    FROM ({INGEST_STATUS}) JOIN source_documents USING (doc_id) GROUP BY ALL
"""

STREAM_COURSE_FAILURE_RATES = failure_counts_sql(OUTER_STAR_JOIN)

STREAM_GRADE_CORRECTIONS = f"""
    SELECT student_id, course_id, term_name, count(*) AS n_records,
           count(DISTINCT {normalize_text("grade_letter")})::INT AS n_letters,
           min(doc_id) AS first_doc_id, first(grade_letter ORDER BY doc_id, row_no) AS first_letter,
           max(doc_id) AS last_doc_id, last(grade_letter ORDER BY doc_id, row_no) AS last_letter
    FROM (SELECT DISTINCT * FROM course_records)
    GROUP BY student_id, course_id, term_name HAVING n_letters > 1
"""

STREAM_TRANSCRIPT_REQUESTS = f"""
    WITH standings AS (
        SELECT student_id, student_name, coalesce(sum(credits_earned), 0)::BIGINT AS credits_earned,
               {PASSED_GPA} AS gpa
        FROM dim_student LEFT JOIN fact_enrollment USING (student_sk)
        LEFT JOIN dim_grade USING (grade_sk) GROUP BY student_id, student_name
    )
    SELECT DISTINCT request_id, student_id, requested_at, student_name IS NOT NULL AS known,
           student_name, credits_earned, gpa
    FROM transcript_requests LEFT JOIN standings USING (student_id)
"""

STREAM_OUTDATED_REQUESTS = """
    SELECT request_id, doc_id, student_id, requested_at, min(received_at) AS received_at,
           count(*) AS n_records
    FROM (SELECT DISTINCT * FROM transcript_requests)
    JOIN (SELECT DISTINCT * FROM course_records) records USING (student_id)
    WHERE records.received_at > requested_at
      AND records.received_at <= requested_at + INTERVAL 720 HOUR
    GROUP BY request_id, doc_id, student_id, requested_at
"""
