import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradehouse.llm import queries
from gradehouse.llm.quality import (
    FtrlConfig,
    fit_quality_model,
    sample_labelled_texts,
    score_quality,
)
from tests.llm.rows import random_text, table, with_clashing_columns

EXAMPLES_SCHEMA = "text string, label int"


def make_corrupted_text(seed: int) -> str:
    """Generate corrupted text to use as a low-quality example."""
    return random_text(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(random_text(n), 1) for n in range(60)] + [
        (make_corrupted_text(n), 0) for n in range(30)
    ]
    return table(spark, [*rows, ("unlabelled", None)], EXAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def weights(examples):
    return fit_quality_model(examples)


def scores(spark, weights, *texts) -> list[float]:
    docs = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    scored = score_quality(docs, weights)
    assert scored.columns == docs.columns
    return [row.score for row in scored.collect()]


def test_weights_follow_ftrl_update_rule(spark):
    ftrl = FtrlConfig(alpha=0.3, beta=1.0, l1=0.1, l2=0.2, tolerance=1.0)
    z = n = weight = 0.0
    # An empty text has two features, both of value 1, and this tolerance allows two passes.
    for _ in range(2):
        gradient = 1 / (1 + math.exp(-2 * weight)) - 1
        z += (
            gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / ftrl.alpha * weight
        )
        n += gradient**2
        weight = -(z + ftrl.l1) / ((ftrl.beta + math.sqrt(n)) / ftrl.alpha + ftrl.l2)

    fitted_weights = fit_quality_model(
        table(spark, [(None, 1)], EXAMPLES_SCHEMA), ftrl=ftrl
    )
    assert fitted_weights[fitted_weights != 0] == pytest.approx([weight, weight])


def test_l1_penalty_produces_sparse_weights(examples, weights):
    sparse_weights = fit_quality_model(examples, ftrl=FtrlConfig(l1=0.5))
    assert 0 < np.count_nonzero(sparse_weights) < np.count_nonzero(weights) / 3


def test_word_order_affects_score(spark):
    rows = [("dog bites man", 1), ("man bites dog", 0)]
    weights = fit_quality_model(table(spark, rows * 5, EXAMPLES_SCHEMA))
    good, bad = scores(spark, weights, "a dog bites man", "a man bites dog")
    assert good > 0.7 and bad < 0.3


def test_handles_edge_case_rows(spark, weights):
    mostly_corrupted_text = random_text(1, 2000) + " " + make_corrupted_text(500) * 3000
    null, empty, good, duplicate, bad, long = scores(
        spark,
        weights,
        None,
        "",
        random_text(500),
        random_text(500),
        make_corrupted_text(500),
        mostly_corrupted_text,
    )
    assert 0 < null == empty < 1
    assert good == duplicate > 0.9
    assert bad < 0.1 and long < 0.1


def test_sampling_respects_max_rows_and_skips_invalid_labels(spark):
    docs = with_clashing_columns(table(spark, [(n, str(n)) for n in range(100)] * 2))
    label_rows = [(n, n % 2) for n in range(50)] * 2 + [
        (None, 1),
        (60, None),
        (61, 7),
        (999, 1),
    ]
    labels = with_clashing_columns(table(spark, label_rows, "doc_id long, quality int"))
    assert sorted(
        int(row.text) for row in sample_labelled_texts(docs, labels).collect()
    ) == [*range(50)]
    assert 0 < sample_labelled_texts(docs, labels, max_rows=10).count() <= 10


def test_empty_tables(spark):
    weights = fit_quality_model(table(spark, [], EXAMPLES_SCHEMA))
    assert scores(spark, weights, "anything") == [0.5]
    assert scores(spark, weights) == []


def test_job_is_accurate_and_ignores_held_out_labels(spark, sample_dir, tmp_path):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored = queries.document_quality(spark, sample_dir).cache()
    joined = scored.join(labels, "doc_id")
    assert (
        joined.filter("held_out")
        .agg(F.expr("avg(int(predicted = quality))"))
        .first()[0]
        > 0.93
    )

    flipped = joined.withColumn("quality", F.expr("if(held_out, 1 - quality, quality)"))
    flipped.select(labels.columns).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = queries.document_quality(spark, str(tmp_path))
    assert sorted(rescored.collect()) == sorted(scored.collect())
