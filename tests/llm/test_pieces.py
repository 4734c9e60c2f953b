import base64
import dataclasses
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gradehouse.llm import pieces, queries
from tests.llm.rows import random_text, table, with_clashing_columns


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return pieces.load_piece_model(model_file)


def get_n_best_segmentations(
    spark, model, texts: list[str], n: int
) -> list[list[tuple]]:
    encoded_df = pieces.encode(table(spark, list(enumerate(texts))), model, n)
    alt_ids_col = F.transform(
        "alternatives", lambda alt: pieces.apply_edits(F.col("ids"), alt["edits"])
    )
    rows = encoded_df.select(
        "score", "ids", "alternatives.score", alt_ids_col
    ).collect()
    return [
        [(score, ids), *zip(alt_scores, alt_ids)]
        for score, ids, alt_scores, alt_ids in rows
    ]


def test_n_best_matches_brute_force(spark, model):
    ids = {
        surface: piece_id for piece_id, surface in enumerate(model.surfaces.to_pylist())
    }

    def enumerate_paths(suffix: bytes) -> list[tuple]:
        split_points = [i for i in range(1, len(suffix) + 1) if suffix[:i] in ids]
        return [
            (ids[suffix[:i]], *tail)
            for i in split_points
            for tail in enumerate_paths(suffix[i:])
        ] or [()]

    texts = [
        "a",
        "the the the",
        "unrelated",
        "in  a box.",
        "aaaaaaaa",
        "7",
        "to be or not",
    ]
    for text, n_best in zip(
        texts, get_n_best_segmentations(spark, model, texts, 7), strict=True
    ):
        all_paths = enumerate_paths(f" {text}".encode())
        scores = {path: model.vocabulary.scores[list(path)].sum() for path in all_paths}
        top_scores = sorted(scores.values(), reverse=True)[:7]
        assert [scores[tuple(path)] for _, path in n_best] == top_scores
        assert [score / pieces.SCORE_UNIT for score, _ in n_best] == pytest.approx(
            top_scores
        )
        assert len({tuple(path) for _, path in n_best}) == len(n_best)


def test_splitting_at_safe_boundaries_preserves_results(spark, model):
    blob = base64.b64encode(random.Random(5).randbytes(300)).decode()
    texts = [
        blob,
        "東京都に住んでいます。" * 9,
        "привет,мир",
        "f(x)=a_b[0]->c;//é🧪",
        random_text(2, 30, "de"),
    ]
    no_split_model = dataclasses.replace(model, is_seam=np.zeros_like(model.is_seam))
    for actual, expected in zip(
        *(
            get_n_best_segmentations(spark, m, texts, 6)
            for m in (model, no_split_model)
        ),
        strict=True,
    ):
        assert [score for score, _ in actual] == [score for score, _ in expected]
        assert actual[0] == expected[0]


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    def serialize_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        utf8 = text.encode()
        body = (
            bytes([10, len(utf8)])
            + utf8
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(body)]) + body

    # This synthetic model collapses spaces, has no byte fallback and has one piece spanning a space.
    rng = random.Random(4)
    normal_pieces = [
        serialize_piece(p, -rng.uniform(1, 6))
        for p in "▁ a b c ab bc ▁a ▁ab abc ca c▁a".split()
    ]
    (tmp_path / "toy.model").write_bytes(
        b"".join([serialize_piece("<unk>", 0, piece_type=2), *normal_pieces])
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "toy.model"))

    texts = ["abc", " abcab  bca ", "abc abc", "azb"]
    results = get_n_best_segmentations(
        spark, pieces.load_piece_model(tmp_path / "toy.model"), texts, 3
    )
    for text, paths in zip(texts, results, strict=True):
        assert [path for _, path in paths] == processor.nbest_encode_as_ids(text, 3)


def test_edge_case_rows_round_trip(spark, model, model_file):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "\x00\t\n𝄞🧪 ▁ <s> <0x41>",
        "漢字かな",
        "same",
        "same",
    ]
    texts += ["ab" * 20_000, random_text(1, 250_000)]
    docs_df = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    encoded_df = pieces.encode(docs_df, model)
    assert encoded_df.columns == [*docs_df.columns, "alternatives"]

    rows = encoded_df.withColumn(
        "decoded", pieces.decode(F.col("ids"), model)
    ).collect()
    processor = SentencePieceProcessor(model_file=model_file)
    for text, row in zip(texts, rows, strict=True):
        assert row.decoded == (text or "") == (processor.decode(row.ids) or "")
    assert (rows[0].ids, rows[0].score, rows[0].alternatives) == ([], 0, [])
    assert rows[6] == rows[7]


def test_decode_handles_external_and_invalid_ids(spark, model, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    reference_ids = processor.encode("Héllo\n𝄞", add_bos=True, add_eos=True)
    rows = [(reference_ids,), (None,), ([5, None],), ([-1],), ([10**6],), ([258],)]
    decoded_df = table(spark, rows, "ids array<int>").select(
        pieces.decode(F.col("ids"), model)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "Héllo\n𝄞",
        None,
        None,
        None,
        None,
        "�",
    ]


@pytest.mark.parametrize("texts", [[], [""], ["one"]])
def test_one_best_returns_no_alternatives(spark, model, texts):
    assert [
        len(paths) for paths in get_n_best_segmentations(spark, model, texts, 1)
    ] == [1] * len(texts)


def test_job_round_trips_every_text(spark, sample_dir):
    result_df = queries.piece_segmentations(spark, sample_dir)
    n_docs = queries.read_corpus_table(spark, sample_dir, "documents").count()
    assert (
        result_df.filter("round_trip AND score >= alternatives[0].score").count()
        == n_docs
    )
