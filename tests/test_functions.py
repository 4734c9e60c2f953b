import datetime
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gradehouse import NIM_LAYOUT, NRP_LAYOUT, schemas
from gradehouse.functions import dates, formats, measures, terms, text
from gradehouse.sources.tables import local_table
from tests.builders import NEW_YEAR


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input to its expected value."""

    def assert_cases(column_func, cases, data_type=schemas.TEXT):
        input_df = local_table(
            spark, [(value,) for value in cases], schemas.struct_of(value=data_type)
        )
        results = [
            row[0] for row in input_df.select(column_func(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parses_id_name_and_entry_year_from_header(check):
    def parse_header(page):
        student_id = NRP_LAYOUT.student_id(page)
        name = NRP_LAYOUT.student_name(page)
        return F.struct(student_id, name, NRP_LAYOUT.entry_year(student_id))

    check(
        parse_header,
        {
            "NRP / Nama : 5026231001 / Sari Ayu SKS Tempuh 12": (
                "5026231001",
                "Sari Ayu",
                2023,
            ),
            "NRP/Nama0026991001/Sari\nStatus Aktif": ("0026991001", "Sari", 2099),
            "NRP / Nama 5026231001 /\nStatus Aktif": (
                "5026231001",
                "Status Aktif",
                2023,
            ),
            "NRP / Nama 5026231001 / SKS Tempuh 12": ("5026231001", "", 2023),
            "NRP/Nama 5026231001/Sari\nNRP/Nama 5026221002/Dewi": (
                "5026231001",
                "Sari",
                2023,
            ),
            "NRP\u00a0/\u2003Nama 5026231001 / Sari\r\n": ("5026231001", "Sari", 2023),
            "NRP / Nama 5026231001 / JoséSKS Tempuh 1": (
                "5026231001",
                "JoséSKS Tempuh 1",
                2023,
            ),
            "NRP / Nama 502623100 / Sari": (None, "", None),
        },
    )


def test_course_code_requires_full_match(check):
    valid = dict.fromkeys(["IF1001", "IF123456"], True)
    invalid_codes = ["IF123", "IF1234567", "if1001", "INF1001", "IF1001\n", "IF-1001"]
    invalid = dict.fromkeys(invalid_codes, False)
    check(NRP_LAYOUT.is_course_code, valid | invalid)
    alternation_layout = replace(NRP_LAYOUT, course_code="A1|B2")
    check(
        alternation_layout.is_course_code,
        {"A1": True, "B2": True, "A1x": False, "xB2": False},
    )


def test_term_name_uses_first_listed_term(check):
    check(
        NRP_LAYOUT.term_name,
        {
            "2023/Gs": "Gasal 2023/2024",
            "2023/Gn/B": "Genap 2023/2024",
            "2022/Gn/E 2023/Gs/A": "Genap 2022/2023",
            "9999/Gs": "Gasal 9999/10000",
            "2023/GS": None,
            "": None,
        },
    )
    check(NIM_LAYOUT.term_name, {"2023-2/A": "Genap 2023/2024", "2023-3": None})


def test_term_label_splits_into_semester_and_year(check):
    check(terms.semester_of, {"Genap 2023/2024": "Genap"})
    check(terms.academic_year_of, {"Genap 2023/2024": 2023, "Alih Kredit": None})


def test_clean_cell_replaces_newlines_and_trims_whitespace(check):
    cases = {
        None: "",
        " Basis\nData\t": "Basis Data",
        "a \nb": "a  b",
        "\u00a0x\u3000": "x",
    }
    check(text.clean_cell, cases)


def test_fold_normalizes_case_and_accents_but_preserves_whitespace(check):
    cases = {
        "ÀB": "ab",
        "E\u0301tika": "etika",
        "Ж": "ж",
        "ΟΔΌΣ": "οδοσ",
        "οδός": "οδοσ",
        "İ": "i",
    }
    check(text.fold, cases | {" a\u00a0 b": " a\u00a0 b", None: None})


def test_weighted_points_are_null_on_overflow(check):
    grade_points = F.lit(4).cast(schemas.GRADE_POINTS)
    cases = {3: 12, 249: 996, 250: None, 2_000_000_000: None, None: None}
    check(
        lambda credits: measures.weighted_points(credits, grade_points),
        cases,
        schemas.INT,
    )


def test_ratios_round_half_up(check):
    expected_rates = {32: 0.0313, 3: 0.3333, 0: None}
    check(lambda total: measures.rate(F.lit(1), total), expected_rates, schemas.LONG)
    check(
        lambda credits: measures.gpa(F.lit(401), credits),
        {128: 3.132813, 0: None},
        schemas.LONG,
    )


def test_format_two_decimals_matches_python_float_rounding(check):
    cases = {number: f"{number / 1000:.2f}" for number in [*range(4001), 1_234_567]}
    check(
        lambda number: formats.format_two_decimals(number / 1000), cases, schemas.LONG
    )


def test_formats_percentages_and_ranking_lines(check):
    check(
        lambda n: formats.format_percent(n / 10_000),
        {125: "1.25%", 10_000: "100.00%"},
        schemas.LONG,
    )
    lines = {3125: "1200. Sari: 3.12", None: "1200. Sari: nan"}
    check(
        lambda n: formats.format_ranking_line(F.lit(1200), F.lit("Sari"), n / 1000),
        lines,
        schemas.LONG,
    )


@pytest.mark.usefixtures("as_if_large")
def test_dates_and_quarters_use_utc(check):
    before_new_year = NEW_YEAR - datetime.timedelta(microseconds=1)
    check(
        dates.utc_date,
        {ts: ts.date() for ts in (before_new_year, NEW_YEAR)},
        schemas.TIME,
    )
    check(
        dates.utc_quarter,
        {before_new_year: "2024-Q4", NEW_YEAR: "2025-Q1"},
        schemas.TIME,
    )


def test_fold_supports_full_unicode_and_strips_only_accents(spark):
    equivalent_pairs = [
        ("Ａ", "ａ"),
        ("Ꞓ", "ꞓ"),
        ("Kalkulus Ⅱ", "kalkulus ⅱ"),
        ("𐐀", "𐐨"),
        ("É", "e\u0301"),
    ]
    distinct_pairs = [
        ("ดุ", "ดู"),
        ("한", "하"),
        ("a b", "a\u00a0b"),
        ("a\u2000b", "a\u2002b"),
        ("≠", "="),
    ]
    comparisons = [
        text.fold(F.lit(left)) == text.fold(F.lit(right))
        for left, right in equivalent_pairs + distinct_pairs
    ]
    assert list(spark.range(1).select(*comparisons).first()) == [True] * 5 + [False] * 5
