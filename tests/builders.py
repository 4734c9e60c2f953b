"""Test data builders and helpers. All names, IDs and grades in the tests are synthetic."""

import contextlib
import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gradehouse import schemas
from gradehouse.operators.skew import MAX_GROUP_ROWS_SETTING
from gradehouse.sources.partitions import PARTITION_ROWS_SETTING
from gradehouse.sources.tables import local_table
from gradehouse.warehouse import STANDARD_SCALE, Warehouse

# Force small tables through the large-table code paths: split groups, partial rewrites, shuffle
# joins and multiple tasks. The time zone is changed because results must not depend on it.
LARGE_SCALE_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "16",
    PARTITION_ROWS_SETTING: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Jakarta",
}

NEW_YEAR = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)

GRADES = [(grade_sk, *grade) for grade_sk, grade in enumerate(STANDARD_SCALE, start=1)]
GRADE_BY_LETTER = {grade[1]: grade for grade in GRADES}

# A term's key is its academic year followed by the semester number (1 or 2).
TERMS = [
    (year * 10 + semester_no, f"{semester} {year}/{year + 1}", year, semester)
    for year in range(2020, 2024)
    for semester_no, semester in enumerate(("Gasal", "Genap"), start=1)
]


def make_record(
    doc_id,
    row_no,
    grade="A",
    *,
    student="5026231001",
    name="Sari",
    course="IF1001",
    title="Logika",
    credits=3,
    term="Gasal 2023/2024",
    at=NEW_YEAR,
):
    """Build a ``course_records`` row."""
    entry_year = 2000 + int(student[4:6])
    return (
        doc_id,
        row_no,
        student,
        name,
        entry_year,
        course,
        title,
        credits,
        grade,
        term,
        at,
    )


def make_page(text, *rows):
    """Build a page with one table."""
    return {"text": text, "tables": [list(rows)]}


def make_transcript(doc_id, *rows, student="5026231001", name="Sari", at=NEW_YEAR):
    """Build a ``source_documents`` row with one page."""
    return (doc_id, [make_page(f"NRP / Nama : {student} / {name}", *rows)], None, at)


def make_fact(key, student_sk, course_sk, term_sk, letter, credits=3):
    """Build a ``fact_enrollment`` row with measures derived from ``letter``, which may be None."""
    grade_sk, _, points, is_passing = GRADE_BY_LETTER.get(
        letter, (None, None, Decimal(0), False)
    )
    return (
        key,
        student_sk,
        course_sk,
        term_sk,
        grade_sk,
        credits,
        credits if is_passing else 0,
        points * credits,
    )


def table(spark, name, rows):
    return local_table(spark, rows, schemas.TABLES[name])


def make_warehouse(spark, enrollments):
    """Build a warehouse from ``(student_sk, course_sk, term_sk, letter)`` tuples."""
    facts = [
        make_fact(key, *enrollment)
        for key, enrollment in enumerate(enrollments, start=1)
    ]
    student_sks, course_sks = ({row[i] for row in facts} - {None} for i in (1, 2))
    rows = {
        "dim_student": [
            (key, f"S{key:03d}", f"Student {key}", 2020, None) for key in student_sks
        ],
        "dim_course": [
            (key, f"C{key:03d}", f"Course {key}", 3, None) for key in course_sks
        ],
        "dim_term": TERMS,
        "dim_grade": GRADES,
        "fact_enrollment": facts,
    }
    return Warehouse(**{name: table(spark, name, rows[name]) for name in rows})


def write_tables(data_dir, tables):
    """Append each table's rows as one Parquet file under ``data_dir``."""
    for name, rows in tables.items():
        schema = to_arrow_schema(schemas.TABLES[name])
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_cases_concurrently(request, test_name, param_name, run_case):
    """Call ``run_case`` in a thread pool for each selected value of a test parameter.

    Query planning dominates small jobs, so running them concurrently is much faster. Returns the
    completed futures, keyed by parameter value.
    """
    items = (item for item in request.session.items if item.originalname == test_name)
    values = [item.callspec.params[param_name] for item in items]
    with ThreadPoolExecutor(4) as pool:
        return {value: pool.submit(run_case, value) for value in values}


@contextlib.contextmanager
def session_settings(spark, settings):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def executed_plans(spark):
    """Capture the physical plan of every action in the block, including checkpoints."""

    def get_latest_executions(count):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max((e.executionId() for e in get_latest_executions(1)), default=-1)
    plans = []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield plans
    new_executions = (
        e for e in get_latest_executions(200) if e.executionId() > baseline_id
    )
    plans += filter(None, (e.physicalPlanDescription() for e in new_executions))
