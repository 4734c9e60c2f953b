"""DuckDB reference queries for the document jobs."""

from gradehouse.plans.common_sql import graded_records_sql

# DuckDB's \s and \b are ASCII-only, so define Unicode whitespace and word boundaries explicitly.
SPACE = r"\s\pZ\x0b\x1c-\x1f\x85"
NOT_WORD = r"[^\pL\pM\pN_]"

NRP_HEADER = rf"NRP[{SPACE}]*/[{SPACE}]*Nama[{SPACE}:]*([0-9]{{10}})[{SPACE}]*/[{SPACE}]*([^\n]+)"
NIM_HEADER = rf"NIM[{SPACE}]*:[{SPACE}]*([0-9]{{10}})[{SPACE}]*-[{SPACE}]*([^\n]+)"

TEXT = "coalesce(array_to_string([coalesce(page.text, '') FOR page IN pages], ''), '')"

DECODED_FILES = """
    SELECT file_path AS doc_id, received_at,
           try(from_json(decode(content), '[{"text": "TEXT", "tables": [[["TEXT"]]]}]')) AS pages,
           if(pages IS NULL, 'unreadable', NULL) AS error
    FROM transcript_files
    WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.pdf')
"""


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def _term_name(year: str, is_first_semester: str) -> str:
    return f"if({is_first_semester}, 'Gasal ', 'Genap ') || {year} || '/' || (try_cast({year} AS INT) + 1)"


def _table_rows_sql(documents: str) -> str:
    cleaned_cell = _strip_whitespace("replace(coalesce(cell, ''), chr(10), ' ')")
    return f"""
        WITH each_page AS (
            SELECT doc_id, unnest(pages) AS page, generate_subscripts(pages, 1) AS page_no
            FROM {documents} WHERE error IS NULL
        ), each_table AS (
            SELECT doc_id, page_no, unnest(page.tables) AS lines,
                   generate_subscripts(page.tables, 1) AS table_no
            FROM each_page
        ), each_row AS (
            SELECT doc_id, page_no, table_no, unnest(lines) AS line,
                   generate_subscripts(lines, 1) AS line_no
            FROM each_table
        )
        SELECT doc_id,
               (row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no, line_no))::INT
                   AS row_no,
               page_no::INT AS page_no, table_no::INT AS table_no,
               [{cleaned_cell} FOR cell IN coalesce(line, [])] AS cells
        FROM each_row
    """


def _headers_sql(
    documents: str, header: str = NRP_HEADER, name_end: str = "SKS Tempuh"
) -> str:
    raw_name = f"regexp_extract(text, '{header}', 2)"
    name = (
        rf"regexp_replace({raw_name}, '(^|{NOT_WORD}){name_end}($|{NOT_WORD}.*)', '\1')"
    )
    return f"""
        SELECT doc_id, nullif(regexp_extract(text, '{header}', 1), '') AS student_id,
               if(student_id IS NULL, NULL, {_strip_whitespace(name)}) AS student_name,
               2000 + student_id[5:6]::INT AS entry_year,
               coalesce(student_name <> '', false) AS usable,
               len(list_distinct(regexp_extract_all(text, '{header}', 1)))::INT AS n_ids
        FROM (SELECT doc_id, {TEXT} AS text FROM {documents} WHERE error IS NULL)
    """


def _validated_rows_sql(
    documents: str = "source_documents",
    code: str = "[A-Z]{2}[0-9]{4,6}",
    term: str = "([0-9]{4})/(Gs|Gn)",
    **header: str,
) -> str:
    year, semester = (
        f"regexp_extract(cells[4], '{term}', {group})" for group in (1, 2)
    )
    return rf"""
        SELECT doc_id, row_no, student_id, student_name, entry_year, cells[1] AS course_id,
               cells[2] AS course_name, try_cast(cells[3] AS INT) AS credits,
               cells[5] AS grade_letter,
               {_term_name(year, f"{semester} IN ('Gs', '1')")} AS term_name,
               CASE WHEN len(cells) < 5 THEN 'too_few_cells'
                    WHEN NOT regexp_full_match(cells[1], '{code}') THEN 'bad_code'
                    WHEN NOT regexp_full_match(cells[3], '[0-9]+') THEN 'bad_credits'
                    WHEN NOT regexp_full_match(cells[5], '\pL+') THEN 'bad_grade'
                    WHEN NOT regexp_matches(cells[4], '{term}') THEN 'no_term'
                    WHEN NOT usable THEN 'no_student' END AS reason,
               cells
        FROM ({_table_rows_sql(documents)}) JOIN ({_headers_sql(documents, **header)}) USING (doc_id)
    """


def records_sql(documents: str, **layout: str) -> str:
    """Build a query that extracts course records from a table of decoded documents."""
    rows_query = _validated_rows_sql(documents, **layout)
    return f"SELECT * EXCLUDE (reason, cells) FROM ({rows_query}) WHERE reason IS NULL"


DOCUMENT_TEXT = f"""
    SELECT doc_id, {TEXT} AS text, coalesce(len(pages), 0)::INT AS n_pages,
           coalesce(len([1 FOR page IN pages IF coalesce(page.text, '') = '']), 0)::INT
               AS n_blank_pages
    FROM source_documents WHERE error IS NULL
"""

TABLE_ROWS = _table_rows_sql("source_documents")

STUDENT_HEADERS = _headers_sql("source_documents")

EXTRACT_RECORDS = records_sql("source_documents")

EXTRACT_RECORDS_CUSTOM_LAYOUT = records_sql(
    "source_documents",
    header=NIM_HEADER,
    name_end="Total SKS",
    code="[A-Z]{2}-[0-9]{4,6}",
    term="([0-9]{4})-([12])",
)

EXTRACT_RECORDS_MIXED_LAYOUTS = f"""
    SELECT *, 'nrp' AS layout FROM ({EXTRACT_RECORDS})
    UNION ALL
    SELECT *, 'nim' FROM ({EXTRACT_RECORDS_CUSTOM_LAYOUT})
    WHERE doc_id IN (SELECT doc_id FROM ({STUDENT_HEADERS}) WHERE student_id IS NULL)
"""

DROPPED_COURSE_ROWS = f"""
    SELECT doc_id, row_no, reason, cells FROM ({_validated_rows_sql()}) WHERE reason IS NOT NULL
"""

LISTED_ATTEMPTS = f"""
    WITH listed AS (
        SELECT *, regexp_extract_all(cells[4], '[0-9]{{4}}/(Gs|Gn)(/[A-Za-z]+)?') AS attempts
        FROM ({_validated_rows_sql()}) WHERE reason IS NULL
    )
    SELECT doc_id, row_no, place::INT AS attempt_no, len(attempts)::INT AS n_attempts, student_id,
           course_id, {_term_name("attempt[1:4]", "attempt[6:7] = 'Gs'")} AS term_name,
           nullif(attempt[9:], '') AS attempt_grade, grade_letter
    FROM (
        SELECT *, unnest(attempts) AS attempt, generate_subscripts(attempts, 1) AS place FROM listed
    )
"""

RECONCILE_DECLARED_CREDITS = f"""
    SELECT doc_id, n_records, extracted_credits,
           try_cast(regexp_extract({TEXT}, 'SKS Tempuh[{SPACE}:]*([0-9]+)', 1) AS BIGINT)
               AS declared_credits,
           CASE sign(extracted_credits - declared_credits)
               WHEN 0 THEN 'match' WHEN -1 THEN 'short' WHEN 1 THEN 'over' ELSE 'undeclared'
           END AS status
    FROM source_documents JOIN (
        SELECT doc_id, count(*) AS n_records, coalesce(sum(credits), 0)::BIGINT AS extracted_credits
        FROM ({EXTRACT_RECORDS}) GROUP BY doc_id
    ) USING (doc_id)
"""

INGEST_STATUS = f"""
    SELECT doc_id,
           CASE WHEN error IS NOT NULL THEN 'extract_error' WHEN count(row_no) = 0 THEN 'no_data'
                WHEN bool_or(faulty) THEN 'load_error' ELSE 'loaded' END AS status,
           count(row_no) AS n_records
    FROM source_documents LEFT JOIN ({graded_records_sql(f"({EXTRACT_RECORDS})")}) USING (doc_id)
    GROUP BY doc_id, error
"""
