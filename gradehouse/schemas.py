"""Explicit schemas for every table the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()
GRADE_POINTS = DecimalType(3, 2)
WEIGHTED_POINTS = DecimalType(5, 2)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAGES = ArrayType(struct_of(text=TEXT, tables=ArrayType(ArrayType(ArrayType(TEXT)))))

FILES = struct_of(doc_id=TEXT, content=BinaryType())
DOCUMENTS = struct_of(doc_id=TEXT, pages=PAGES, error=TEXT)
RECORDS = struct_of(
    doc_id=TEXT,
    row_no=INT,
    student_id=TEXT,
    student_name=TEXT,
    entry_year=INT,
    course_id=TEXT,
    course_name=TEXT,
    credits=INT,
    grade_letter=TEXT,
    term_name=TEXT,
)

DIM_STUDENT = struct_of(
    student_sk=LONG,
    student_id=TEXT,
    student_name=TEXT,
    entry_year=INT,
    study_program=TEXT,
)
DIM_COURSE = struct_of(
    course_sk=LONG, course_id=TEXT, course_name=TEXT, credits=INT, course_type=TEXT
)
DIM_TERM = struct_of(term_sk=LONG, term_name=TEXT, academic_year=INT, semester=TEXT)
DIM_GRADE = struct_of(
    grade_sk=LONG,
    grade_letter=TEXT,
    grade_points=GRADE_POINTS,
    is_passing=BooleanType(),
)
FACT_ENROLLMENT = struct_of(
    enrollment_pk=LONG,
    student_sk=LONG,
    course_sk=LONG,
    term_sk=LONG,
    grade_sk=LONG,
    credits_taken=INT,
    credits_earned=INT,
    weighted_points=WEIGHTED_POINTS,
)

WAREHOUSE_TABLES = {
    "dim_student": DIM_STUDENT,
    "dim_course": DIM_COURSE,
    "dim_term": DIM_TERM,
    "dim_grade": DIM_GRADE,
    "fact_enrollment": FACT_ENROLLMENT,
}

_RECEIVED_AT = StructField("received_at", TIME)

TABLES = {
    **WAREHOUSE_TABLES,
    "transcript_files": struct_of(
        file_path=TEXT, content=BinaryType(), received_at=TIME
    ),
    "source_documents": StructType([*DOCUMENTS, _RECEIVED_AT]),
    "course_records": StructType([*RECORDS, _RECEIVED_AT]),
    "backfill_student": DIM_STUDENT,
    "backfill_enrollment": FACT_ENROLLMENT,
    "grade_scales": struct_of(
        scale_name=TEXT,
        grade_letter=TEXT,
        grade_points=GRADE_POINTS,
        is_passing=BooleanType(),
    ),
    "transcript_requests": struct_of(
        request_id=LONG, student_id=TEXT, requested_at=TIME
    ),
}

# Composite key that identifies a record and defines the load order.
RECORD_KEY = ["doc_id", "row_no"]

# The enrollment grain, expressed as natural keys and as surrogate keys.
ENROLLMENT_KEY = ["student_id", "course_id", "term_name"]
GRAIN = ["student_sk", "course_sk", "term_sk"]

MEASURES = ["credits_taken", "credits_earned", "weighted_points"]

# Maximum length of each warehouse string column, in code points.
MAX_LENGTHS = {
    "student_id": 20,
    "student_name": 255,
    "study_program": 100,
    "course_id": 20,
    "course_name": 255,
    "course_type": 50,
    "term_name": 50,
    "semester": 10,
    "grade_letter": 5,
}

# The fact table's foreign keys and the dimension each one references.
FOREIGN_KEYS = {
    "student_sk": "dim_student",
    "course_sk": "dim_course",
    "term_sk": "dim_term",
    "grade_sk": "dim_grade",
}
