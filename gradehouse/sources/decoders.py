"""Decode binary transcript files into per-page text and tables.

A decoder takes one file's bytes and returns a list of pages, each a dict with ``text`` and
``tables`` (lists of rows of cells). It raises an exception for a file it cannot read.
"""

import functools
import io
import json
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gradehouse import schemas

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pages = list[dict[str, Any] | None]
Decoder = Callable[[bytes], Pages]

PDF_SIGNATURE = b"%PDF-"

FILES_PER_BATCH = 256


def decode_pdf(content: bytes) -> Pages:
    """Decode a PDF. Requires the optional ``pdfplumber`` package on every executor."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as pdf:
        return [
            {"text": page.extract_text(), "tables": page.extract_tables()}
            for page in pdf.pages
        ]


def decode_json(content: bytes) -> Pages:
    """Decode pages exported as a UTF-8 JSON array. Any nested value may be null or missing."""
    pages = json.loads(content.decode("utf-8"))
    if not isinstance(pages, list):
        raise ValueError("expected an array of pages")
    table_lists = _validate_non_null_entries(
        [page.get("tables") for page in _validate_non_null_entries(pages, dict)], list
    )
    for tables in table_lists:
        for rows in _validate_non_null_entries(tables, list):
            _validate_non_null_entries(rows, list)
    return pages


def decode_any(content: bytes) -> Pages:
    """Decode a PDF or a JSON export, detecting the format from the file signature."""
    decoder = decode_pdf if content.lstrip().startswith(PDF_SIGNATURE) else decode_json
    return decoder(content)


def decode_files(
    files: DataFrame,
    decoder: Decoder = decode_any,
    *,
    keep_corrupt_content: bool = False,
) -> DataFrame:
    """Replace ``content`` with ``pages`` and ``error`` in a batch or streaming DataFrame.

    A file that fails to decode gets an error and null pages without affecting other files. With
    ``keep_corrupt_content``, its raw bytes are retained. A missing decoder library or running out
    of memory is an environment error rather than a data error, so it fails the job.
    """
    if not callable(decoder):
        raise TypeError(
            f"The decoder must be a function of a file's bytes, not {decoder!r}"
        )
    decoded_fields = [schemas.DOCUMENTS["pages"], schemas.DOCUMENTS["error"]]
    documents = files.mapInArrow(
        functools.partial(_decode_batches, decoder, to_arrow_type(schemas.PAGES)),
        StructType(
            [*files.drop("content").schema, *decoded_fields, schemas.FILES["content"]]
        ),
    )
    return documents if keep_corrupt_content else documents.drop("content")


def _validate_non_null_entries(entries: list, expected_type: type) -> list:
    """Return the non-null entries, raising ``ValueError`` if any is not of ``expected_type``."""
    non_null_entries = [entry for entry in entries if entry is not None]
    if not all(isinstance(entry, expected_type) for entry in non_null_entries):
        raise ValueError(f"expected a {expected_type.__name__} or null")
    return non_null_entries


def _decode_file(
    decoder: Decoder, pages_type: pa.DataType, content: bytes | None
) -> tuple[pa.Array, str | None]:
    try:
        if content is None:
            raise OSError("the file could not be opened")
        return pa.array([decoder(content)], pages_type), None
    except (ImportError, MemoryError):
        raise
    except Exception as error:
        return pa.nulls(1, pages_type), f"{type(error).__name__}: {error}"


def _decode_batches(
    decoder: Decoder, pages_type: pa.DataType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode = functools.partial(_decode_file, decoder, pages_type)
    for batch in batches:
        for start in range(0, batch.num_rows, FILES_PER_BATCH):
            files = batch.slice(start, FILES_PER_BATCH)
            contents = files["content"].to_pylist()
            pages, errors = zip(*map(decode, contents), strict=True)
            corrupt_contents = [
                contents[i] if error else None for i, error in enumerate(errors)
            ]
            yield (
                files.drop_columns(["content"])
                .append_column("pages", pa.concat_arrays(pages))
                .append_column("error", pa.array(errors, pa.string()))
                .append_column("content", pa.array(corrupt_contents, pa.binary()))
            )
