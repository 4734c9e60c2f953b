"""All keys and passwords in these tests are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from gradehouse.llm import queries
from gradehouse.llm.secret_samples import generate_labelled_samples
from gradehouse.llm.secret_scan import fit_secret_model, redact_secrets, scan_secrets
from tests.llm.rows import (
    get_physical_plan,
    random_text,
    runs_python,
    table,
    with_clashing_columns,
)

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    ("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    ("hex", r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
]


def reference_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in RULES
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    samples = generate_labelled_samples(
        table(spark, [(n, random_text(n)) for n in range(20)]), max_samples=9000
    )
    assert not runs_python(samples)
    return fit_secret_model(samples)


def test_pattern_spans_match_reference(spark, model):
    parts = "token|PassWord|api_key|ſecret|=|: |'| |😀|\n|AKIA|ABCD1234|deadbeef|0123|x.y".split(
        "|"
    )
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    scanned = scan_secrets(table(spark, list(enumerate(texts))), model).collect()
    for row in scanned:
        assert [
            span[:3] for span in row.secrets if not span.learned
        ] == reference_secret_spans(row.text)
    assert {span.kind for row in scanned for span in row.secrets} > {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(7)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    non_secrets = [
        *(
            "ConcurrentSkipListNavigableMap",
            "internationalization",
            "MAXIMUM_RETRY_ATTEMPTS",
        ),
        *(
            "compute_quarterly_revenue_2024",
            "src/main/java/Example",
            "Donaudampfschifffahrt",
        ),
        *(
            "-" * 40,
            "=" * 40,
            "x" * 40,
            "XMLHttpRequestUpload",
            "utf8_to_utf16_converter",
        ),
    ]
    docs = table(
        spark, [(n, f"é {token} é") for n, token in enumerate(keys + non_secrets)]
    )
    spans = (
        scan_secrets(docs, model)
        .select("text", F.inline("secrets"))
        .filter("learned")
        .collect()
    )
    detected = {span.text[span.start : span.end] for span in spans}
    assert detected <= set(keys)
    assert len(detected) >= 0.98 * len(keys)


def test_redacts_short_keys_without_keyword_match(spark, model):
    keys = ["q7ZxK2vJ9wQ4zXj"[:length] for length in range(12, 16)]
    templates = ["pwd: {} é", "Bearer {}"]
    non_secrets = [
        "getUserByName",
        "MAX_POOL_SIZE",
        "src/main/java",
        "international",
        "report_2024_05",
    ]
    texts = [
        template.format(key) for template in templates for key in keys
    ] + non_secrets
    redacted = redact_secrets(table(spark, list(enumerate(texts))), model, mask="#")
    expected = [
        template.format("#") for template in templates for _ in keys
    ] + non_secrets
    assert [row.text for row in redacted.collect()] == expected


def test_log_likelihood_ratio_reflects_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("a", None),
        ("", False),
    ] * 9
    model = fit_secret_model(table(spark, rows, "value string, is_secret boolean"))
    ratios = [
        model.log_likelihood_ratio(F.lit(token)) for token in ("ababab", "aaabbb")
    ]
    secret_ratio, non_secret_ratio = spark.range(1).select(*ratios).first()
    assert secret_ratio > 0 > non_secret_ratio


def test_redaction_handles_edge_case_rows(spark, model):
    key = "0123456789abcdef"
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        key: "#",
        f"﻿😀 token = '{key}' and {key}é": "﻿😀 #' and #é",
        f"é {key} " * 30_000: "é # " * 30_000,
    }
    docs = with_clashing_columns(table(spark, [(None, text) for text in cases] * 2))
    redacted = redact_secrets(docs, model, mask="#")
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == list(cases.values()) * 2


def test_scan_uses_no_python_udfs_or_shuffles(spark, model, sample_dir):
    redacted = redact_secrets(
        queries.read_corpus_table(spark, sample_dir, "documents"), model
    )
    assert not runs_python(redacted) and "Exchange" not in get_physical_plan(redacted)


def test_empty_tables(spark):
    model = fit_secret_model(table(spark, [], "value string, is_secret boolean"))
    assert not any(model.log_ratios)
    assert scan_secrets(table(spark, []), model).collect() == []
    assert generate_labelled_samples(table(spark, []), max_samples=30).count() == 20


def test_job_matches_reference(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    for row in queries.leaked_secrets(spark, sample_dir).join(docs, "doc_id").collect():
        expected = [
            ":".join(map(str, span)) for span in reference_secret_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert set(expected) <= set(row.spans.split(",")) and bool(expected) == bool(
            row.spans
        )
