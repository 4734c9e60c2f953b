"""End-to-end tests that ingest eight synthetic transcripts and check the three reports."""

import json
from decimal import Decimal

import pytest

from gradehouse import SnapshotStore, Warehouse
from gradehouse.__main__ import main
from gradehouse.analysis.rankings import gpa_report
from gradehouse.ingest import DOCUMENT_STATUS, ingest_folder
from tests.builders import make_page, collect_sorted

TRANSCRIPTS = {
    "d1.pdf": [
        make_page(
            "NRP / Nama : 5026231001 / Sari Utami SKS Tempuh 11\nStatus Aktif",
            ["Kode", "Nama Mata Kuliah", "SKS", "Historis", "Nilai"],
            ["IF1001", "Pemrograman\nDasar", "3", "2023/Gs/A", "A"],
            ["MA1001", "Matematika", "3", "2023/Gs/E", "E"],
        ),
        make_page(
            None,
            ["MA1001", "Matematika", "3", "2023/Gn/B", "B", "extra"],
            ["IF1002", "Basis Data", "2", "2023/Gn/D 2024/Gs/C", "C"],
            ["IF1009", "Skripsi", "6", "2024/Gs", None],
            ["Total", "11"],
        ),
    ],
    "d2.pdf": [
        make_page(
            "NRP/Nama 5026221002 / Dewi Anggraini",
            ["IF1001", "Pemrograman Dasar", "4", "2022/Gs", "ab"],
            ["MA2001", "matematika", "2", "2022/Gn", "D"],
            ["IF1003", "Magang", "3", "2023/Gs", "T"],
            ["IF1002", "Basis Data", "2", "2023/Gs", "E"],
        )
    ],
    "d3.pdf": [
        make_page(
            "NRP / Nama 5026221002 / Dewi A. Putri",
            ["IF1002", "Basis Data", "2", "2023/Gs", "A"],
            ["IF1003", "Magang", "3", "2023/Gs", "B"],
        )
    ],
    "d4.pdf": [
        make_page(
            "NRP / Nama 5026241003 / Rudi",
            ["MA1001", "Matematika", "3", "2024/Gs", "E"],
        )
    ],
    "d5.pdf": [
        make_page(
            "NRP / Nama 5026241004 / Tono Wijaya",
            ["UG1001", "Orientasi", "0", "2024/Gs", "A"],
        ),
        {"text": None, "tables": None},
    ],
    "d6.pdf": [
        make_page("Lampiran", ["IF1001", "Pemrograman Dasar", "3", "2023/Gs", "A"])
    ],
    "d7.pdf": [
        make_page(
            "NRP / Nama 5026241005 / Lina Marlina",
            ["IF1001", "Nama Lain", "3", "2025/Gs", "A"],
            ["IF1004", "Proyek", "250", "2025/Gs", "A"],
        )
    ],
    "d8.pdf": "not a list of pages",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("drop")
    for name, pages in TRANSCRIPTS.items():
        (landing_dir / name).write_text(json.dumps(pages))
    return str(landing_dir)


@pytest.fixture(scope="module")
def target(spark, tmp_path_factory):
    return SnapshotStore(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="module", autouse=True)
def reports(spark, folder, target):
    return ingest_folder(spark, folder, target.root)


def test_records_status_for_every_file(target):
    assert collect_sorted(target.snapshot(1).read(DOCUMENT_STATUS)) == [
        ("d1.pdf", "loaded", 4),
        ("d2.pdf", "loaded", 4),
        ("d3.pdf", "loaded", 2),
        ("d4.pdf", "loaded", 1),
        ("d5.pdf", "loaded", 1),
        ("d6.pdf", "no_data", 0),
        ("d7.pdf", "load_error", 2),
        ("d8.pdf", "extract_error", 0),
    ]


def test_rejected_document_leaves_dimensions_unchanged(spark, target):
    counts = [
        table.count() for table in Warehouse.read(spark, target.root).tables().values()
    ]
    assert counts == [4, 6, 5, 7, 10]


def test_gpa_ranking_counts_only_passing_grades(reports):
    assert collect_sorted(reports.gpa_ranking, "position", "gpa") == [
        (1, 3.125),
        (2, 2.666667),
        (3, None),
    ]
    assert [row.line for row in gpa_report(reports.gpa_ranking).collect()] == [
        "1. Sari Utami: 3.12",
        "2. Dewi A. Putri: 2.67",
        "3. Tono Wijaya: nan",
    ]


def test_failure_rates_group_by_course_name(reports):
    assert collect_sorted(reports.failure_rates) == [
        (1, "Basis Data", 0.5, "50.00%"),
        (2, "Matematika", 0.5, "50.00%"),
        (3, "Orientasi", 0.0, "0.00%"),
        (4, "Pemrograman Dasar", 0.0, "0.00%"),
    ]


def test_transcript_shows_current_credits_and_points_as_loaded(reports):
    assert collect_sorted(
        reports.top_transcript.drop("student_id", "student_name")
    ) == [
        (1, "Gasal 2023/2024", "Pemrograman Dasar", 4, "A", Decimal(12)),
        (2, "Gasal 2023/2024", "Matematika", 3, "E", Decimal(0)),
        (3, "Genap 2023/2024", "Basis Data", 2, "C", Decimal(4)),
        (4, "Genap 2023/2024", "Matematika", 3, "B", Decimal(9)),
    ]


def test_cli_runs_jobs_against_snapshot_store(spark, target, tmp_path, capsys):
    main(["transcript", target.root, "5026241003"])
    assert "Matematika" in capsys.readouterr().out

    main(["run", "gpa_report", target.root, "--output", str(tmp_path / "report")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "report")))[0] == (
        1,
        "1. Sari Utami: 3.12",
    )


def test_ingest_is_idempotent(folder, target):
    main(["ingest", folder, target.root])
    assert target.latest_version() == 2
    for name, table in Warehouse.from_snapshot(target.current()).tables().items():
        assert collect_sorted(table) == collect_sorted(target.snapshot(1).read(name))


def test_empty_folder_produces_empty_reports(spark, tmp_path, store):
    (tmp_path / "drop").mkdir()
    assert ingest_folder(spark, str(tmp_path / "drop"), store.root).combined().isEmpty()
