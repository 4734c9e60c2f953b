import pytest

import corpus_pipeline
from tests.llm.rows import random_text, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = random_text(1, 5000)
    # The token is a dummy value.
    texts = {
        1: "12345 !!!",
        2: None,
        3: random_text(3),
        4: random_text(3),
        5: long_text,
        6: f"{long_text} indeed",
        7: "the token=0123456789abcdef0123 was there",
        8: random_text(8, 60, "de"),
    }
    rows = [
        (n, text, "de" if n == 8 else "en", "web", None) for n, text in texts.items()
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()

    packed = sorted(
        (p.doc_id, p.content) for sequence in sequences for p in sequence.pieces
    )
    assert packed == [
        (4, texts[4]),
        (5, long_text),
        (7, "the [SECRET] was there"),
        (8, texts[8]),
    ]


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 4),
        ("exact_dedup", 4),
        ("simhash_near_dedup", 4),
        ("secret_scan", 6),
    ],
)
def test_stages_preserve_columns_on_edge_case_rows(spark, name, n_kept):
    duplicate_row = (1, random_text(1), "en", None, None)
    rows = [
        duplicate_row,
        duplicate_row,
        (None, random_text(2), None, None, None),
        (3, None, "en", "web", 0),
    ]
    rows += [(4, "", None, "web", 0), (5, random_text(5, 200_000), "en", "web", 1)]
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    result = STAGES[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert [(row.key, row.score) for row in result.collect()] == [
        ("mine", "mine")
    ] * n_kept


def test_redaction_updates_n_chars_only_for_changed_text(spark):
    # The key is a dummy value.
    rows = [(1, "clean", "en", "web", None), (2, "é 0123456789abcdef", "en", "web", 18)]
    redacted = STAGES["secret_scan"](
        spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
    ).collect()
    assert redacted == [rows[0], (2, "é [SECRET]", "en", "web", 10)]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
