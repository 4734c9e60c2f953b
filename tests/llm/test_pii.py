"""All names, addresses and numbers in these tests are synthetic."""

import dataclasses
import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradehouse.llm import pii, queries
from gradehouse.llm.pii_samples import generate_labelled_examples
from gradehouse.llm.skip_chain import Field, Graph
from gradehouse.llm.spans import SPANS_SCHEMA
from tests.llm.rows import random_text, table, with_clashing_columns


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        [(k, *m.span()) for k, m in matches if is_valid(k, m[0])],
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        generate_labelled_examples(
            table(spark, [(n, random_text(n)) for n in range(50)])
        )
    )


def learned(spark, model, *texts: str) -> list[list[tuple]]:
    rows = pii.detect_pii(table(spark, list(enumerate(texts))), model).collect()
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.pii if s.learned]
        for row in rows
    ]


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from("a|@b.c|_|.|.1|.256|00|4242|+1| |-|(|é|٣".split("|")),
        max_size=30,
    )
)
def test_pattern_spans_match_reference(parts):
    text = "".join(parts)
    assert sorted(
        pii.find_pattern_matches(text), key=lambda span: span[1]
    ) == reference_pii_spans(text)


@pytest.mark.parametrize(("skip", "error"), [([], 0.01), ([(0, 4), (1, 5)], 0.05)])
def test_marginals_approximate_exact_enumeration(skip, error):
    rng = np.random.default_rng(2)
    field = Field(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)) / 2, np.eye(3) - 1)
    neighbours = np.array([[-1, 0, 1, 2, 3, 4], [1, 2, 3, 4, 5, -1]])
    group_ids = np.full(6, -1)
    for group_id, mentions in enumerate(skip):
        group_ids[list(mentions)] = group_id

    exact = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        score = (
            field.unary[range(6), labels].sum()
            + field.chain[labels[:-1], labels[1:]].sum()
        )
        score += sum(field.skip[labels[a], labels[b]] for a, b in skip)
        exact[range(6), labels] += np.exp(score)

    zeros = np.zeros(6, int)
    actual = field.marginals(
        Graph(np.arange(6)[None], neighbours, group_ids, zeros), observed=zeros
    )
    assert actual == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=error)


def test_label_propagates_to_distant_mentions_within_document(spark, model):
    uncued_text = f"{random_text(1, 500)} and we asked Okafor about it"
    texts = f"we wrote to Mrs. Okafor today. {uncued_text}", uncued_text
    assert learned(spark, model, *texts) == [[("name", "Okafor")] * 2, []]

    chain_only_field = dataclasses.replace(
        model.field, skip=np.zeros_like(model.field.skip)
    )
    chain_only_model = dataclasses.replace(model, field=chain_only_field)
    assert learned(spark, chain_only_model, *texts) == [[("name", "Okafor")], []]


def test_repeated_names_are_labelled_only_if_one_mention_has_a_cue(spark, model):
    uncued_text = " ".join(
        f"{random_text(n, 8)}. Whitfield saw New York." for n in range(8)
    )
    with_cue, without_cue = learned(
        spark, model, f"{uncued_text} We met Dr. John Whitfield there.", uncued_text
    )
    assert with_cue == [("name", "Whitfield")] * 8 + [("name", "John Whitfield")]
    assert without_cue == []


@pytest.mark.parametrize("n_bare", [8, 100, 2000])
@pytest.mark.parametrize("name", ["Okafor", "John Whitfield"])
def test_label_propagates_regardless_of_mention_count(spark, model, name, n_bare):
    uncued_text = " ".join(
        f"{random_text(n, 8)}. we told {name} about New York City."
        for n in range(n_bare)
    )
    with_cue, without_cue = learned(
        spark, model, f"{uncued_text} We met Dr. {name} there.", uncued_text
    )
    assert with_cue == [("name", name)] * (n_bare + 1)
    assert without_cue == []


@pytest.mark.parametrize(
    ("name", "again"), [("Wu", "Wu"), ("Li", "Li"), ("Ng", "ng"), ("Okafor", "okafor")]
)
def test_label_propagates_to_short_and_lowercase_mentions(spark, model, name, again):
    uncued_text = " ".join(
        f"{random_text(n, 8)}. we told {again} about it." for n in range(3)
    )
    with_cue, without_cue = learned(
        spark, model, f"We met Dr. {name} there. {uncued_text}", uncued_text
    )
    assert with_cue == [("name", name)] + [("name", again)] * 3
    assert without_cue == []


def test_label_does_not_propagate_to_common_words_or_short_numbers(spark, model):
    assert learned(
        spark,
        model,
        f"We met Dr. Will there. {random_text(1, 8)} and we will see.",
        f"We met Dr. Okafor there. {random_text(2, 8)} at okafor@example.org today.",
        f"at +44 20 7946 0958 and {random_text(3, 8)} or 20 later",
    ) == [[("name", "Will")], [("name", "Okafor")], []]


@pytest.mark.parametrize(
    "number", ["555-0142", "1999-2004", "100 000", "250,000", "800-1200"]
)
def test_repeated_number_without_cue_is_not_labelled_as_phone(spark, model, number):
    text = " ".join(f"{random_text(n, 8)} or {number} later." for n in range(20))
    assert learned(spark, model, text) == [[]]


def test_labels_propagate_from_similar_words_and_pattern_matches(spark, model):
    assert learned(
        spark,
        model,
        f"it was signed by Müller and {random_text(2)} we told Mullers about it",
        f"at +1 (202) 555-0142 and {random_text(3)} or 555-0142 later",
        f"{random_text(3)} or 555-0142 later",
    ) == [[("name", "Müller"), ("name", "Mullers")], [("phone", "555-0142")], []]


def test_held_out_precision_and_recall(spark, model):
    held_out = table(spark, [(n, random_text(n, 30)) for n in range(1000, 1300)])
    examples = generate_labelled_examples(held_out).filter("text LIKE '%weather%'")
    rows = pii.detect_pii(examples, model).collect()
    expected = {(row.text, *span[:3]) for row in rows for span in row.spans}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.pii}
    assert len(predicted & expected) >= 0.9 * len(predicted)
    assert len(predicted & expected) >= 0.9 * len(expected) > 100


def test_handles_edge_case_rows(spark, model):
    long_text = "a" * 400_000 + " " + "1" * 400_000 + " the" * 100_000
    texts = [
        None,
        "",
        " ",
        "😀 a@b.org",
        "😀 a@b.org",
        f"{long_text} a@b.org",
        "Word " * 500,
    ]
    docs = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    detected = pii.detect_pii(docs.withColumn("pii", docs.text), model)
    assert detected.columns == [*docs.columns, "pii"]
    spans = [
        [span[:3] for span in row.pii if span.kind != "card"]
        for row in detected.collect()
    ]
    trailing_span = ("email", len(long_text) + 1, len(long_text) + 8)
    assert spans == [
        [],
        [],
        [],
        [("email", 2, 9)],
        [("email", 2, 9)],
        [trailing_span],
        [],
    ]


@pytest.mark.parametrize("examples", [[], [(None, None), ("", None)]])
def test_falls_back_to_patterns_without_training_examples(spark, examples):
    model = pii.fit_pii_model(
        table(spark, examples, f"text string, spans {SPANS_SCHEMA}")
    )
    assert pii.detect_pii(table(spark, []), model).collect() == []
    [row] = pii.detect_pii(table(spark, [(1, "Mr. Ito 10.0.0.1")]), model).collect()
    assert row.pii == [("ip", 8, 16, False)]


def test_job_reports_pattern_matches_and_ignores_plain_prose(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    for row in queries.personal_data(spark, sample_dir).join(docs, "doc_id").collect():
        expected = [":".join(map(str, span)) for span in reference_pii_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))
        assert not row.spans or expected or re.search("[0-9]{4}", row.text)
