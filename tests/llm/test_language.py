import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gradehouse.llm import queries
from gradehouse.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.rows import (
    WORDS,
    get_physical_plan,
    random_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 40, language), language)
        for language in WORDS
        for seed in range(10)
    ]
    return fit_language_model(
        table(spark, [*rows, (None, "xx"), ("unlabelled", None)], LABELLED_SCHEMA)
    )


def ngrams(text: str) -> list[str]:
    padded = f"  {text}  "
    candidates = (
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    return [ngram for ngram in candidates if ngram.strip()]


def test_posterior_matches_reference_naive_bayes(spark):
    rows = [("ab ba", "x"), ("aab", "x"), ("bb ab", "y")]
    counts = {lang: Counter() for lang in "xy"}
    for text, lang in rows:
        counts[lang].update(ngrams(text))
    vocab = counts["x"] + counts["y"]

    def compute_joint_prob(lang: str, prior: float) -> float:
        total = counts[lang].total() + 0.1 * len(vocab)
        likelihoods = (
            (counts[lang][ngram] + 0.1) / total
            for ngram in ngrams("ab")
            if ngram in vocab
        )
        return prior * math.prod(likelihoods)

    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    row = identify_language(table(spark, [(1, "AB!")]), model).first()
    joint_probs = {
        "x": compute_joint_prob("x", 2 / 3),
        "y": compute_joint_prob("y", 1 / 3),
    }
    assert row.lang_pred == max(joint_probs, key=joint_probs.get)
    assert row.score == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-5
    )


def test_handles_edge_case_rows(spark, model):
    mostly_german = random_text(1, 100_000, "en") + " " + random_text(2, 300_000, "de")
    texts = [
        None,
        "",
        "12 ?! ́",
        "très beau château",
        "très beau château",
        mostly_german,
        "漢字",
    ]
    docs_df = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    predictions = [
        (row.lang_pred, round(row.score))
        for row in identify_language(docs_df, model).collect()
    ]
    assert predictions == [("und", 0)] * 3 + [
        ("fr", 1),
        ("fr", 1),
        ("de", 1),
        ("de", 0),
    ]

    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.text for row in filtered_df.collect()] == texts[3:6]
    assert filter_by_language(docs_df, model, languages=["fr"]).count() == 2
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(spark, model):
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs_df = table(spark, [(1, "words"), (2, "123")])
    assert {
        row.lang_pred for row in identify_language(docs_df, untrained_model).collect()
    } == {"und"}
    assert filter_by_language(docs_df, untrained_model).collect() == [(1, "words")]
    assert identify_language(table(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            table(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA), bucket_bits=24
        )


def test_job_is_accurate_and_ignores_held_out_labels(spark, sample_dir, tmp_path):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    result_df = (
        queries.document_languages(spark, sample_dir).join(docs_df, "doc_id").cache()
    )
    assert (
        result_df.filter("held_out")
        .agg(F.expr("avg(int(lang = lang_pred))"))
        .first()[0]
        > 0.98
    )

    mislabelled_df = result_df.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.select(docs_df.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_df = queries.document_languages(spark, str(tmp_path))
    assert sorted(rerun_df.collect()) == sorted(
        result_df.select(rerun_df.columns).collect()
    )
