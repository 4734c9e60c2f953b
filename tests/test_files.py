"""Tests for listing, reading and decoding files. All corrupt file contents are synthetic."""

import contextlib
import hashlib
import json
import sys
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from gradehouse import schemas
from gradehouse.plans.documents import (
    decode_folder,
    decode_pdf_transcripts,
    scan_folder,
)
from gradehouse.sources import folders
from gradehouse.sources.decoders import decode_any, decode_files, decode_json
from gradehouse.sources.folders import read_folder
from gradehouse.sources.tables import local_table
from tests.builders import NEW_YEAR, collect_sorted, write_tables


def make_files_df(spark, contents):
    rows = [(f"{i:02d}.pdf", content) for i, content in enumerate(contents)]
    return local_table(spark, rows, schemas.FILES)


def test_scan_includes_only_top_level_files_with_lowercase_pdf_extension(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FILES_PER_PAGE", 2)
    included = {
        "a.pdf": b"x",
        "nil.pdf": b"",
        "_b.pdf": b"y",
        ".c.pdf": b"y",
        "d e%20:[1].pdf": b"z",
    }
    excluded = dict.fromkeys(["f.PDF", "g.pdf.bak", "h.txt", "old.pdf/i.pdf"], b"x")
    (tmp_path / "old.pdf").mkdir()
    for name, content in (included | excluded).items():
        (tmp_path / name).write_bytes(content)

    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in included.items()
    ]
    assert collect_sorted(scan_folder(spark, str(tmp_path))) == sorted(expected)
    assert collect_sorted(scan_folder(spark, f"file:{tmp_path}")) == sorted(expected)
    assert collect_sorted(folders.list_remote(spark, str(tmp_path))) == sorted(
        row[:2] for row in expected
    )


def test_list_mounted_fetches_file_sizes_across_partitions(spark, tmp_path):
    sizes = {f"{i:02d}.pdf": i for i in range(40)}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)

    listing = folders.list_mounted(spark, str(tmp_path))

    assert collect_sorted(listing) == list(sizes.items())
    assert (
        len(set(collect_sorted(listing.selectExpr("spark_partition_id() AS task")))) > 1
    )


def test_missing_folder_fails_job(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_folder(spark, str(tmp_path / "nowhere"))


def test_null_entries_are_counted_as_empty(spark, tmp_path, store):
    pages = [
        {"text": "a\n", "tables": [[["x", None], None, []], None]},
        None,
        {"text": "b"},
    ]
    (tmp_path / "full.pdf").write_text(json.dumps(pages))
    (tmp_path / "none.pdf").write_text("[]")
    (tmp_path / "torn.pdf").write_text('[{"text": "a')

    summary = decode_folder(spark, str(tmp_path), store.root)

    assert collect_sorted(summary.drop("error")) == [
        ("full.pdf", False, "a\nb", 3, 2, 3, 2),
        ("none.pdf", False, "", 0, 0, 0, 0),
        ("torn.pdf", True, None, None, None, None, None),
    ]
    assert store.current().read("decoded_documents").schema == schemas.DOCUMENTS


def test_decode_errors_are_isolated_per_file(spark):
    invalid_contents = [
        *(
            None,
            b"",
            b"null",
            b"{}",
            b'"text"',
            b"[] []",
            b"\xff\xfe[]",
            "[]".encode("utf-16"),
        ),
        *(b"[1]", b"[[]]", b'[{"text": 1}]', b'[{"text": "\\ud800"}]', b"[" * 100_000),
        *(b'[{"tables": "ab"}]', b'[{"tables": [["ab"]]}]', b'[{"tables": [[[3]]]}]'),
    ]
    files = make_files_df(spark, [b'[{"text": "a", "more": 1}]', *invalid_contents])
    documents = decode_files(files, decode_json)

    valid_row, *invalid_rows = documents.orderBy("doc_id").collect()
    assert (valid_row.pages, valid_row.error) == ([("a", None)], None)
    assert [(row.pages, bool(row.error)) for row in invalid_rows] == [
        (None, True)
    ] * len(invalid_contents)


def test_accepts_custom_decoder(spark):
    documents = decode_files(
        make_files_df(spark, [b"abc"]), lambda content: [{"text": content.hex()}]
    )
    assert collect_sorted(documents, "pages.text") == [(["616263"],)]


def test_missing_decoder_fails_job_instead_of_marking_files_corrupt(spark):
    def decode_with_missing_dependency(content):
        raise ModuleNotFoundError("No module named 'absent'")

    files = make_files_df(spark, [b"[]"])
    with pytest.raises(PythonException, match="absent"):
        decode_files(files, decode_with_missing_dependency).collect()
    with pytest.raises(TypeError):
        decode_files(files, None)


def test_files_with_pdf_signature_are_decoded_with_pdfplumber(monkeypatch):
    def open_pdf(file):
        page = SimpleNamespace(
            extract_text=file.read().decode, extract_tables=lambda: [[["a"]]]
        )
        return contextlib.nullcontext(SimpleNamespace(pages=[page]))

    monkeypatch.setitem(sys.modules, "pdfplumber", SimpleNamespace(open=open_pdf))
    assert decode_any(b"%PDF-1.7") == [{"text": "%PDF-1.7", "tables": [[["a"]]]}]
    assert decode_any(b'[{"text": "%PDF-1.7"}]') == [{"text": "%PDF-1.7"}]


def test_corrupt_files_are_quarantined_with_raw_content(spark, tmp_path, store):
    contents = {
        "good.pdf": b'[{"text": "a"}]',
        "bad.pdf": b"\xff",
        "empty.pdf": b"",
        "x.txt": b"",
    }
    files = [(path, content, NEW_YEAR) for path, content in contents.items()]
    data_dir = write_tables(tmp_path, {"transcript_files": files})

    decoded = decode_pdf_transcripts(spark, data_dir, store.root)

    assert collect_sorted(decoded) == [("good.pdf", "a", 1, 0, 0, 0)]
    corrupt = store.current().read("corrupt_files")
    assert collect_sorted(corrupt, "doc_id", "content") == [
        ("bad.pdf", b"\xff"),
        ("empty.pdf", b""),
    ]
