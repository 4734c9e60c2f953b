"""Extract course records from decoded transcripts without shuffles or Python UDFs.

Input documents have ``doc_id``, ``pages`` and ``error`` columns. Documents with a non-null error,
even an empty string, are skipped. All functions except ``reconcile_declared_credits`` also support
streaming DataFrames.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.functions.layout import NRP_LAYOUT, Layout
from gradehouse.functions.terms import term_label
from gradehouse.functions.text import clean_cell, clean_cells

# The leading cells of a course row. Extra cells are ignored.
COURSE_COLUMNS = ("course_id", "course_name", "credits_text", "history", "grade_letter")


def extract_document_text(documents: DataFrame) -> DataFrame:
    """Return each document's text as used for header parsing, with page and blank-page counts."""
    page_texts = F.coalesce("pages.text", F.array())
    blank_pages = F.filter(page_texts, lambda text: text.isNull() | (text == ""))
    return _filter_decoded(documents).select(
        "doc_id",
        full_text().alias("text"),
        F.size(page_texts).alias("n_pages"),
        F.size(blank_pages).alias("n_blank_pages"),
    )


def extract_student_headers(
    documents: DataFrame, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Parse the student from each document's first header and count the students in all headers."""
    return _with_header(documents, layout).select(
        "doc_id",
        "student_id",
        F.when(F.col("student_id").isNotNull(), F.col("student_name")).alias(
            "student_name"
        ),
        "entry_year",
        _has_valid_header().alias("usable"),
        F.size(layout.student_ids(full_text())).alias("n_ids"),
    )


def extract_table_rows(documents: DataFrame) -> DataFrame:
    """Return every table row with cleaned cells, numbered from 1 in reading order."""

    def index_tables(tables: Column, page_idx: Column) -> Column:
        return F.transform(
            tables,
            lambda rows, idx: F.struct(
                (page_idx + 1).alias("page_no"),
                (idx + 1).alias("table_no"),
                rows.alias("rows"),
            ),
        )

    def get_row_locations(table: Column) -> Column:
        return F.array_repeat(table.dropFields("rows"), F.array_size(table["rows"]))

    tables = _flatten(F.transform("pages.tables", index_tables))
    locations = _flatten(F.transform(tables, get_row_locations))
    rows = F.arrays_zip(locations.alias("place"), all_rows().alias("cells"))
    return (
        _filter_decoded(documents)
        .select("doc_id", F.posexplode(rows).alias("index", "row"))
        .select(
            "doc_id",
            (F.col("index") + 1).alias("row_no"),
            "row.place.*",
            clean_cells(F.col("row.cells")).alias("cells"),
        )
    )


def extract_records(
    documents: DataFrame, layout: Layout = NRP_LAYOUT, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one typed record per valid course row, passing through the ``carry`` columns.

    If a history cell lists several attempts, the first attempt's term is used. Credits that
    overflow an integer become null, which causes the load to reject the document.
    """
    return _extract_course_rows(documents, layout).select(
        *schemas.RECORDS.names, *carry
    )


def extract_records_by_document(
    documents: DataFrame, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Replace each document's ``pages`` with a ``records`` array of its ``extract_records`` rows.

    This allows document-level validation without a shuffle or streaming state.
    """

    def clean_row(cells: Column, index: Column) -> Column:
        cleaned = (
            clean_cell(F.get(cells, i)).alias(name)
            for i, name in enumerate(COURSE_COLUMNS)
        )
        history = clean_cell(F.get(cells, COURSE_COLUMNS.index("history")))
        extra = {"index": index, "cells": cells, "semester": layout.semester(history)}
        return F.struct(
            "doc_id",
            *_header_columns(layout),
            *cleaned,
            *(extra[n].alias(n) for n in extra),
        )

    def build_record(row: Column) -> Column:
        parsed = _parse_row_fields(row.getField, layout)
        fields = (
            parsed.get(name, row[name]).alias(name) for name in schemas.RECORDS.names
        )
        return F.when(parsed["reason"].isNull(), F.struct(*fields))

    records = F.array_compact(
        F.transform(F.transform(all_rows(), clean_row), build_record)
    )
    valid_records = F.when(F.col("error").isNull() & _has_valid_header(), records)
    with_header = evaluate_once(documents, **_header_columns(layout))
    with_records = evaluate_once(
        with_header, records=F.coalesce(valid_records, F.array())
    )
    return with_records.select(*documents.drop("pages").columns, "records")


def extract_mixed_layouts(
    documents: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Extract records using the first layout matching each header, and add a ``layout`` column."""
    layout_dfs = []
    for name, layout in layouts.items():
        layout_dfs.append(
            extract_records(documents, layout).withColumn("layout", F.lit(name))
        )
        documents = documents.filter(layout.student_id(full_text()).isNull())
    return functools.reduce(DataFrame.union, layout_dfs)


def find_dropped_rows(documents: DataFrame, layout: Layout = NRP_LAYOUT) -> DataFrame:
    """Return the table rows that fail validation, each with its first failure reason."""
    rows = _validate_rows(_with_header(documents, layout), layout)
    return rows.filter(F.col("reason").isNotNull()).select(
        *schemas.RECORD_KEY, "reason", clean_cells(F.col("cells")).alias("cells")
    )


def extract_attempts(documents: DataFrame, layout: Layout = NRP_LAYOUT) -> DataFrame:
    """Explode each record's history cell into one row per attempt, numbered in printed order."""
    records = evaluate_once(
        _extract_course_rows(documents, layout),
        attempts=layout.attempts(F.col("history")),
    ).withColumn("n_attempts", F.size("attempts"))
    attempt = F.col("attempt")
    return records.select(
        "*", F.posexplode("attempts").alias("place", "attempt")
    ).select(
        *schemas.RECORD_KEY,
        (F.col("place") + 1).alias("attempt_no"),
        "n_attempts",
        "student_id",
        "course_id",
        layout.term_name(attempt).alias("term_name"),
        layout.attempt_grade(attempt).alias("attempt_grade"),
        "grade_letter",
    )


def reconcile_declared_credits(
    documents: DataFrame, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Compare the credits extracted from each document with the total printed on it."""
    with_declared = evaluate_once(
        documents, declared_credits=layout.declared_credits(full_text())
    )
    totals = (
        extract_records(with_declared, layout, carry=["declared_credits"])
        .groupBy("doc_id", "declared_credits")
        .agg(
            F.count("*").alias("n_records"),
            F.sum(F.coalesce("credits", F.lit(0))).alias("extracted_credits"),
        )
    )
    extracted = F.col("extracted_credits")
    declared = F.col("declared_credits")
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(extracted == declared, "match")
        .when(extracted < declared, "short")
        .otherwise("over")
    )
    return totals.select(
        "doc_id", "n_records", extracted, declared, status.alias("status")
    )


def full_text() -> Column:
    """Concatenate a document's page texts with no separator, so a line may span two pages."""
    return F.coalesce(F.array_join("pages.text", ""), F.lit(""))


def all_tables() -> Column:
    """Return the tables from all of a document's pages as one array."""
    return _flatten(F.col("pages.tables"))


def all_rows() -> Column:
    """Return all of a document's table rows in reading order, including null rows."""
    return _flatten(all_tables())


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it, and re-evaluates it
    for each row produced by a later explode. Generator output is never inlined this way.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def _flatten(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))


def _filter_decoded(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("error").isNull())


def _header_columns(layout: Layout) -> dict[str, Column]:
    student_id = layout.student_id(full_text())
    return {
        "student_id": student_id,
        "student_name": layout.student_name(full_text()),
        "entry_year": layout.entry_year(student_id),
    }


def _with_header(documents: DataFrame, layout: Layout) -> DataFrame:
    return evaluate_once(_filter_decoded(documents), **_header_columns(layout))


def _has_valid_header() -> Column:
    return F.col("entry_year").isNotNull() & (F.col("student_name") != "")


def _validate_rows(documents: DataFrame, layout: Layout) -> DataFrame:
    """Parse every table row as a course row and add a rejection ``reason`` (null if valid)."""
    # Exploding a plain column keeps per-row processing within codegen.
    with_rows = documents.withColumn("rows", all_rows()).drop("pages")
    rows = with_rows.select("*", F.posexplode_outer("rows").alias("index", "cells"))
    rows = evaluate_once(
        rows.filter(F.col("index").isNotNull()),
        **{
            name: clean_cell(F.get("cells", i)) for i, name in enumerate(COURSE_COLUMNS)
        },
    )
    rows = evaluate_once(rows, semester=layout.semester(F.col("history")))
    return rows.withColumns(_parse_row_fields(F.col, layout))


def _parse_row_fields(
    get_field: Callable[[str], Column], layout: Layout
) -> dict[str, Column]:
    """Derive a table row's record fields and rejection reason.

    ``get_field`` must resolve ``index``, ``cells``, the cleaned course cells and ``semester``.
    """
    n_cells = F.coalesce(F.array_size(get_field("cells")), F.lit(0))
    reason = (
        F.when(n_cells < len(COURSE_COLUMNS), "too_few_cells")
        .when(~layout.is_course_code(get_field("course_id")), "bad_code")
        .when(~get_field("credits_text").rlike(r"\A[0-9]+\z"), "bad_credits")
        .when(~get_field("grade_letter").rlike(r"\A\p{L}+\z"), "bad_grade")
        .when(get_field("semester").isNull(), "no_term")
        .when(~_has_valid_header(), "no_student")
    )
    return {
        "row_no": get_field("index") + 1,
        "credits": get_field("credits_text").try_cast("int"),
        "term_name": term_label(
            layout.term_year(get_field("history")), get_field("semester")
        ),
        "reason": reason,
    }


def _extract_course_rows(documents: DataFrame, layout: Layout) -> DataFrame:
    valid_documents = _with_header(documents, layout).filter(_has_valid_header())
    return _validate_rows(valid_documents, layout).filter(F.col("reason").isNull())
