"""Test every corpus job on empty and all-null tables."""

import pytest

from gradehouse.llm import queries
from tests.builders import run_cases_concurrently
from tests.llm.rows import table, with_clashing_columns

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}

# Expected output row count per job when the input is a single all-null row.
EXPECTED_JOB_COUNTS = {
    queries.nearest_neighbours: 0,
    queries.personal_data: 1,
    queries.leaked_secrets: 1,
    queries.exact_duplicates: 1,
    queries.document_languages: 1,
    queries.document_quality: 1,
    queries.near_duplicate_groups: 1,
    queries.packed_sequences: 1,
    queries.piece_segmentations: 1,
}


@pytest.fixture(scope="module")
def sizes(request, spark, tmp_path_factory):
    folders = [tmp_path_factory.mktemp("corpus") for _ in range(2)]
    for n_rows, folder in enumerate(folders):
        for name, schema in SCHEMAS.items():
            df = table(spark, [[None] * len(schema.split(","))] * n_rows, schema)
            with_clashing_columns(df).write.parquet(str(folder / f"{name}.parquet"))

    def count_rows(job):
        return [len(job(spark, str(folder)).collect()) for folder in folders]

    return run_cases_concurrently(
        request, "test_empty_and_null_tables", "job", count_rows
    )


@pytest.mark.parametrize("job", EXPECTED_JOB_COUNTS)
def test_empty_and_null_tables(sizes, job):
    assert sizes[job].result() == [0, EXPECTED_JOB_COUNTS[job]]
