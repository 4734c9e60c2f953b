"""Tests for approximate aggregates, co-failed course pairs and layout discovery."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gradehouse import NIM_LAYOUT, Layout, Warehouse
from gradehouse.analysis.cofailures import find_cofailed_courses
from gradehouse.analysis.distributions import student_headcounts
from gradehouse.analysis.layouts import discover_layouts
from gradehouse.analysis.rankings import compute_student_gpas
from gradehouse.operators.extraction import extract_records
from gradehouse.plans import documents, reports
from gradehouse.sources.tables import read_table
from tests.builders import (
    NEW_YEAR,
    make_page,
    collect_sorted,
    table,
    make_transcript,
    make_warehouse,
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_percentile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cohorts = defaultdict(list)
    for row in (
        compute_student_gpas(Warehouse.read(spark, data_dir))
        .dropna(subset="gpa")
        .collect()
    ):
        for cohort in ("all", str(row.entry_year or "unknown")):
            cohorts[cohort].append(row.gpa)

    percentiles = collect_sorted(reports.approx_gpa_percentiles(spark, data_dir))

    expected = itertools.product(sorted(cohorts), (10, 25, 50, 75, 90, 99))
    assert [row[:2] for row in percentiles] == list(expected)
    for cohort, percent, size, gpa in percentiles:
        assert size == len(cohorts[cohort])
        assert gpa in cohorts[cohort]
        assert (
            100 * sum(other <= gpa for other in cohorts[cohort]) >= (percent - 1) * size
        )
        assert (
            100 * sum(other < gpa for other in cohorts[cohort]) <= (percent + 1) * size
        )


def test_headcount_ignores_duplicates_and_row_order(spark):
    constant_columns = {
        "course_id": F.lit("KU1001"),
        "term_name": F.lit("Gasal 2023/2024"),
    }
    records = spark.range(5000, numPartitions=1).select(F.col("id").cast("string"))
    records = records.toDF("student_id").withColumns(constant_columns)

    baseline, with_duplicates = map(
        student_headcounts, (records, records.union(records).repartition(3))
    )

    assert collect_sorted(baseline, "n_students") == collect_sorted(
        with_duplicates, "n_students"
    )


def test_headcount_is_zero_for_empty_input(spark):
    assert collect_sorted(student_headcounts(table(spark, "course_records", []))) == [
        ("all", "all", 0, 0)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_counts_students_failing_all_courses_without_pair_explosion(spark):
    results = [
        (student, course, 20211, "E") for student in (1, 2) for course in range(3000)
    ]
    results += [(3, 7, 20211, "E"), (3, 7, 20212, "A"), (3, 8, 20211, "E")]
    results += [
        (4, 7, 20211, "E"),
        (4, 8, 20211, "B"),
        (5, 7, 20211, "A"),
        (5, 8, 20211, "A"),
    ]

    pairs = find_cofailed_courses(make_warehouse(spark, results))

    assert collect_sorted(pairs) == [("C007", "C008", 5, 4, 3, 3, 1.25)]


def layout_from_proposal(proposal):
    return Layout(
        header=proposal.header_pattern,
        name_end=proposal.name_end_pattern,
        course_code=proposal.code_pattern,
        term=proposal.term_pattern,
        semester_codes=(proposal.first_semester_code, proposal.second_semester_code),
        credit_total="",
    )


def test_proposed_patterns_parse_unseen_layout(spark):
    rows = [["Kode", "Judul", "Kredit", "Masa", "Nilai"], None]
    rows += [
        ["MAT.101", "Aljabar", "3", "2021.I", "A"],
        ["MAT.102", "Graf", "2", "2021.II", "B"],
    ]
    names = ["Ayu Lestari", "Bima Lestari", "Citra"]
    header = "Rekap\nNo. Induk (lama) = 1234210{} | {} Jumlah Kredit: 5"
    unseen_docs = [
        (f"new{n}", [make_page(header.format(n, name), *rows)], None, NEW_YEAR)
        for n, name in enumerate(names)
    ]
    other_docs = [
        ("blank", None, None, NEW_YEAR),
        ("failed", None, "unreadable", NEW_YEAR),
    ]
    other_docs.append(
        make_transcript("usual", ["IF1001", "Logika", "3", "2023/Gs", "A"])
    )
    source_docs = table(spark, "source_documents", unseen_docs + other_docs)

    blank, proposal = discover_layouts(source_docs).orderBy("n_documents").collect()

    assert (blank.example_doc_id, blank.header_pattern, blank.n_readable) == (
        "blank",
        None,
        0,
    )
    assert (proposal.n_documents, proposal.n_readable, proposal.n_records) == (3, 3, 6)
    records = extract_records(source_docs, layout_from_proposal(proposal))
    assert collect_sorted(records, "student_name", "course_id", "term_name") == [
        (name, *result)
        for name in names
        for result in (("MAT.101", "Gasal 2021/2022"), ("MAT.102", "Genap 2021/2022"))
    ]


def test_top_proposal_matches_handwritten_layout(spark, sample_dir):
    proposals = documents.discover_transcript_layouts(spark, sample_dir)
    proposal = proposals.orderBy(F.desc("n_readable")).first()
    extracted = documents.extract_records(
        spark, sample_dir, layout_from_proposal(proposal)
    )
    expected = documents.extract_records_custom_layout(spark, sample_dir)
    # The proposal's only extra records have course codes of unusual length, which it reports as rare.
    actual = extracted.filter(NIM_LAYOUT.is_course_code(F.col("course_id")))
    assert collect_sorted(actual) == collect_sorted(expected)


def test_proposal_keeps_rare_codes_and_reports_unparsed_rows(spark):
    def propose_layout(rows):
        header = "Induk: 1234210{} | {} Jumlah Kredit Yang Sudah Lulus Semua 5"
        pages = [
            make_page(header.format(n, ["Ayu", "Bima"][n]), *rows[n::2])
            for n in range(2)
        ]
        source_docs = [
            (f"{n}.pdf", [page], None, NEW_YEAR) for n, page in enumerate(pages)
        ]
        return discover_layouts(table(spark, "source_documents", source_docs)).first()

    codes = ["MA.1001"] * 995 + ["MA.10001"] * 5
    rows = [
        [code, "Graf", "3", f"2021.{1 + n % 2}", "A"] for n, code in enumerate(codes)
    ]
    proposal = propose_layout(rows + [["MA.1001", "Graf", "3", "2021.3", "A"]] * 3)

    assert (proposal.n_records, proposal.n_unread_rows) == (1000, 3)
    assert proposal.code_lengths == [(2, 4, 998), (2, 5, 5)]
    assert proposal.semester_codes == [("1", 500), ("2", 500), ("3", 3)]
    assert proposal.name_end_pattern.startswith(r"\bJumlah")
