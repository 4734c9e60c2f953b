"""A small synthetic dataset covering the edge cases that each table's schema allows.

The data is skewed: one student, course, document and requested ID each account for about a third
of their table. It includes null keys, very large keys, zero credits, terms with the same calendar
position, names that differ only in case, accents or whitespace, duplicate rows, and deliberately
corrupted documents.
"""

import datetime
import json
import random

from tests.builders import GRADES, NEW_YEAR, TERMS, make_fact, make_record

STUDENT_IDS = ["0417193200", *(f"00{i:02d}2{i % 3}0001" for i in range(29))]
COURSE_IDS = ["KU1001", *(f"IF{2000 + i}" for i in range(39))]
NAMES = ["Sari", "sari", 'Dewi "D", S.T.', "Jose\u0301", "Ｚed", "\U0001d4b5ed"]
TITLES = [
    "Etika",
    "ETIKA",
    "Étika",
    "E\u0301tika",
    "Tata Kota",
    "Tata\u00a0Kota",
    "",
    "\U0001d4b5",
]
LETTERS = ["A", "AB", "B", "BC", "C", "D", "E", "E", "E"]
RAW_LETTERS = [*LETTERS, "ab", "ÀB", "é", "T", "t", "Ж", "DIBATALKAN"]
IRREGULAR_TERMS = [
    (1, "Alih Kredit", None, None),
    (2, "Pendek 2021/2022", 2021, "Pendek"),
    (3, "Susulan 2021/2022", 2021, "Gasal"),
    (4, "Genap 2019/2020", None, "Genap"),
]


def make_edge_case_tables():
    rng = random.Random(7)
    students = [
        (
            2**40 + 3 * i,
            student_id,
            rng.choice(NAMES),
            rng.choice([2020, 2020, 2021, None]),
            program,
        )
        for i, student_id in enumerate(STUDENT_IDS[:25])
        for program in rng.choices(["Niaga", "Niaga", "niaga", None])
    ]
    courses = [
        (5 * i, course_id, _random_title(rng), rng.choice([0, 2, 3]), course_type)
        for i, course_id in enumerate(COURSE_IDS[:35])
        for course_type in rng.choices(["Wajib", "Pilihan", "wajib", None])
    ]
    facts = _make_facts(rng, [row[0] for row in students], [row[0] for row in courses])
    documents = [
        _make_document(rng, f"{rng.choice('dD')}{i:03d}.pdf") for i in range(90)
    ]
    return {
        "dim_student": students,
        "dim_course": courses,
        "dim_term": TERMS + IRREGULAR_TERMS,
        "dim_grade": GRADES,
        "fact_enrollment": facts,
        "course_records": _make_records(rng),
        "source_documents": documents[:60],
        "transcript_files": _make_files(documents[60:]),
        "transcript_requests": _make_requests(rng),
        "backfill_student": [
            students[0],
            (9, "x" * 21, None, None, "y" * 101),
            (None,) * 5,
        ]
        * 2,
        "backfill_enrollment": _make_backfill(rng, facts),
        "grade_scales": [
            *(("no_d", letter, points, points > 1) for _, letter, points, _ in GRADES),
            *(
                ("few", letter, points + 1, True)
                for _, letter, points, _ in GRADES[::2]
            ),
        ],
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _random_title(rng):
    return rng.choice(TITLES) if rng.random() < 0.5 else f"Topik {rng.randrange(300)}"


def _random_timestamp(rng):
    """Return a timestamp at or next to a boundary: midnight, quarter end or a 720-hour gap."""
    return NEW_YEAR + datetime.timedelta(
        hours=rng.choice([-720, 0, 720]), microseconds=rng.choice([-1, 0, 1])
    )


def _make_facts(rng, student_sks, course_sks):
    term_sks = [term[0] for term in TERMS + IRREGULAR_TERMS]
    grades = {
        (
            _skewed_choice(rng, student_sks[:18]),
            _skewed_choice(rng, course_sks[:30]),
            rng.choice(term_sks),
        ): letter
        for letter in rng.choices([*LETTERS, None], k=700)
    }
    source_grades = [
        (key, letter) for key, letter in grades.items() if key[0] == student_sks[1]
    ]
    for duplicate_sk, n_skipped in zip(student_sks[18:22], (0, 0, 2, 9), strict=True):
        grades |= {
            (duplicate_sk, *key[1:]): letter
            for key, letter in source_grades[n_skipped:]
        }

    rows = [(*key, letter, rng.choice([0, 2, 3, 3])) for key, letter in grades.items()]
    rows += [(student_sks[22], 0, 1, "E"), (student_sks[23], 0, 1, "A", 0)]
    rows += [
        (None, None, None, "A"),
        (student_sks[2], None, 1, "B"),
        (None, 5, 20211, "E"),
    ] * 2
    facts = [make_fact(2**33 + 2 * i, *row) for i, row in enumerate(rows)]
    return [row[:5] + _maybe_edge_case(rng, row, *facts)[5:] for row in facts]


def _make_records(rng):
    terms = [term[1] for term in TERMS[:4]] + ["Genap 2019/2020", "Gasal 2203/2204"]
    titles = {course_id: _random_title(rng) for course_id in COURSE_IDS}
    rows = []
    for i in range(50):
        doc_id = f"{rng.choice('rR')}{i:03d}.pdf"
        student_id = _skewed_choice(rng, STUDENT_IDS)
        name = rng.choice(NAMES)
        timestamp = _random_timestamp(rng)
        for row_no in range(1, 600 if i == 0 else 25, 2):
            course_id = _skewed_choice(rng, COURSE_IDS)
            details = {
                "title": _maybe_edge_case(
                    rng, titles[course_id], f"Topik {rng.randrange(300)}"
                ),
                "credits": _maybe_edge_case(rng, 3, 0, 249),
                "term": rng.choice(terms),
                "at": _maybe_edge_case(rng, timestamp, _random_timestamp(rng)),
            }
            letter = rng.choice(RAW_LETTERS)
            student = {"student": student_id, "name": name}
            rows.append(
                make_record(
                    doc_id, row_no, letter, course=course_id, **student, **details
                )
            )
    boundary_cases = [
        {"name": "\U0001d4b5" * 255},
        {"name": "n" * 256},
        {"title": "t" * 256},
        {"credits": None},
        {"credits": 250},
        {"credits": 2_000_000_000, "grade": "T"},
    ]
    for i, overrides in enumerate(boundary_cases):
        rows.append(make_record(f"z{i}.pdf", 1, **overrides))
        rows.append(make_record(f"z{i}.pdf", 2, course=f"ZZ100{i}"))
    return rows + rng.sample(rows, 60)


def _make_document(rng, doc_id):
    is_standard_layout = rng.random() < 0.8
    student_id = _skewed_choice(rng, STUDENT_IDS)
    name = _maybe_edge_case(rng, rng.choice(NAMES), "", "n" * 300)
    total_credits = _maybe_edge_case(rng, rng.randrange(12, 24, 3), "9" * 30, "")
    header = (
        f"NRP\u00a0/ Nama :\n{student_id} / {name}\u2003SKS Tempuh : {total_credits}\n"
        if is_standard_layout
        else f"NIM : {student_id} - {name} Total SKS {total_credits}\n"
    )
    header = _maybe_edge_case(
        rng, header, "Lampiran", header + "NRP/Nama9999999999/Lain", header.lower()
    )

    def make_row():
        course_id = _skewed_choice(rng, COURSE_IDS)
        year = rng.choice(["2020", "2021", "0099"])
        if is_standard_layout:
            history = rng.choice([f"{year}/Gs", f"{year}/Gn/E 2024/Gs/ab"])
        else:
            course_id = f"{course_id[:2]}-{course_id[2:]}"
            history = f"{year}-2"
        cells = [
            _maybe_edge_case(rng, course_id, "if1001", "IF123", None),
            _maybe_edge_case(rng, _random_title(rng), "\tBasis \nData\u2003", None),
            _maybe_edge_case(rng, "3", "3.0", " 03\n", "٣", "9" * 12, "250"),
            _maybe_edge_case(rng, history, "2023/GS", ""),
            _maybe_edge_case(rng, rng.choice(RAW_LETTERS), "B+", "", "A\u0301"),
        ]
        return _maybe_edge_case(rng, cells, None, [], cells[:4], [*cells, "extra"])

    def make_tables():
        rows = [make_row() for _ in range(rng.randrange(8))]
        return _maybe_edge_case(rng, [rows], None, [None, [], rows])

    split_at = rng.randrange(len(header))
    pages = [
        {"text": text, "tables": make_tables()}
        for text in (header[:split_at], None, header[split_at:])
    ]
    pages = _maybe_edge_case(rng, pages, None, [], [None, *pages])
    return (
        doc_id,
        pages,
        _maybe_edge_case(rng, None, "", "unreadable"),
        _random_timestamp(rng),
    )


def _make_files(documents):
    files = {doc_id: json.dumps(pages).encode() for doc_id, pages, _, _ in documents}
    valid_content = max(files.values(), key=len)
    paths = [
        "_a.pdf",
        ".b.pdf",
        "c d%20+#:.pdf",
        "é.pdf",
        "e.PDF",
        "f.pdf.bak",
        "old.pdf/g.pdf",
    ]
    files |= dict.fromkeys(paths, valid_content)
    malformed = [
        b"",
        valid_content[:-3],
        b"\xff\xd8",
        b'{"text": "x"}',
        b"[]",
        b"[null, {}]",
    ]
    files |= {f"broken{i}.pdf": content for i, content in enumerate(malformed)}
    return [(path, content, NEW_YEAR) for path, content in files.items()]


def _make_requests(rng):
    ids = [*STUDENT_IDS, None, None, "", " 0417193200", "' OR '1'='1"]
    rows = [(i, _skewed_choice(rng, ids), _random_timestamp(rng)) for i in range(90)]
    return rows + rows[:9]


def _make_backfill(rng, facts):
    rows = []
    for i, row in enumerate(rng.sample(facts, 120)):
        key = _skewed_choice(rng, [7, row[0], *[i + 10] * 8])
        backfill_row = (key, *row[1:3], 20232, *row[4:])
        rows.append(
            tuple(_maybe_edge_case(rng, value, None, 9) for value in backfill_row)
        )
    return rows + rows[:9]
