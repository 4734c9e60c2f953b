"""Detect keys and passwords in text using only built-in Spark functions.

Regexes match well-known formats. Other tokens are scored with two character-level Markov models,
one trained on random strings and one on ordinary identifiers. A token is flagged as a secret if it
is much more likely under the first. Both these tokens and assigned values must be at least 12
characters long. Scanning and redaction are row-level expressions and require no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.frames import null_to_empty
from gradehouse.llm.spans import concat_sorted_spans, let, find_pattern_spans, redact

# Patterns for credential assignments, cloud access key ids and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
MIN_SECRET_LENGTH = 12
PATTERN_KINDS = ("assign", "access", "hex")

# The models' alphabet, grouped by character class, and the pattern for candidate tokens to score.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+=",
    "/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CANDIDATE_PATTERN = f"[{ALPHABET}]{{{MIN_SECRET_LENGTH},}}"

# State 0 is the start of a token or an unknown character; the rest are in ALPHABET order.
_CLASS_OF_STATE = [
    -1,
    *(class_id for class_id, chars in enumerate(CHARACTER_CLASSES) for _ in chars),
]
_STATES = range(len(_CLASS_OF_STATE))

# Interpolation weight of the character-class probability, which smooths unseen bigrams.
_CLASS_SMOOTHING_WEIGHT = 0.2


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random string vs. identifier) in nats."""
        ratio_table = F.expr(
            f"array({', '.join(f'{ratio}D' for ratio in self.log_ratios)})"
        )

        def make_acc(state: Column, total: Column) -> Column:
            return F.struct(state.alias("state"), total.alias("total"))

        def sum_log_ratios(ratios: Column) -> Column:
            def merge(acc: Column, state: Column) -> Column:
                ratio = F.get(ratios, acc["state"] * len(_STATES) + state)
                return make_acc(state, acc["total"] + ratio)

            return F.aggregate(
                _encode_states(token), make_acc(F.lit(0), F.lit(0.0)), merge
            )["total"]

        return let(ratio_table, sum_log_ratios)


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models on all rows of ``value`` and ``is_secret``.

    Rows containing a null are ignored, and duplicate rows are all counted. Only character bigram
    counts (a few thousand rows) are collected to the driver. With no samples, the two models are
    identical and detect nothing.
    """
    labelled = samples.filter(F.col("is_secret").isNotNull())
    sequences = labelled.select(
        "is_secret", _encode_states(F.col("value")).alias("states")
    )
    prev_states = F.slice(F.array_prepend("states", 0), 1, F.size("states"))
    bigrams = sequences.select(
        "is_secret", F.inline(F.arrays_zip(prev_states.alias("before"), "states"))
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, source, target, count in (
        bigrams.groupBy(*bigrams.columns).count().collect()
    ):
        counts[bool(is_secret)][source, target] = count

    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    ratios = [
        round(math.log(p_secret / p_identifier), 2)
        for p_secret, p_identifier in prob_pairs
    ]
    # Separator lines and placeholders fit neither model, so repeats must not raise the score.
    self_transitions = slice(None, None, len(_STATES) + 1)
    ratios[self_transitions] = [min(ratio, 0.0) for ratio in ratios[self_transitions]]
    return SecretModel(tuple(ratios))


def find_secret_spans(
    text: Column, model: SecretModel, min_evidence: float = 12.0
) -> Column:
    """Find ``assign``, ``access`` and ``hex`` spans by regex, and ``random`` spans by model."""

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_SECRET_LENGTH
        )

    def is_likely_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= min_evidence

    return concat_sorted_spans(
        find_pattern_spans(text, ASSIGNMENT_PATTERN, "assign", is_long_enough),
        find_pattern_spans(text, ACCESS_KEY_PATTERN, "access"),
        find_pattern_spans(text, HEX_PATTERN, "hex"),
        find_pattern_spans(
            text, CANDIDATE_PATTERN, "random", is_likely_random, learned=True
        ),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text_col: str = "text",
    min_evidence: float = 12.0,
) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in each document's full text.

    A token is reported if its log-likelihood ratio is at least ``min_evidence``. Each kind is
    matched independently, so spans may overlap; spans with the same start follow the order in
    ``find_secret_spans``. Null and empty texts have no spans. All rows, including duplicates, and
    all columns are preserved, except that an existing ``secrets`` column is overwritten. Empty
    input produces empty output.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(null_to_empty(text_col), model, min_evidence)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text_col: str = "text",
    min_evidence: float = 12.0,
    mask: str = "[SECRET]",
    length_col: str | None = None,
) -> DataFrame:
    """Replace the spans ``scan_secrets`` detects with ``mask`` and recompute ``length_col``.

    Rows without secrets, including those with null text, and all other columns are unchanged.
    """
    spans = find_secret_spans(null_to_empty(text_col), model, min_evidence)
    scanned = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    redacted = scanned.withColumn(
        "clean", redact(F.col("row")[text_col], F.col("spans"), mask)
    )
    row = F.col("row").withField(text_col, F.col("clean"))
    if length_col:
        length = F.when(F.size("spans") > 0, F.length("clean")).otherwise(
            F.col("row")[length_col]
        )
        row = row.withField(length_col, length)
    return redacted.select(row.alias("row")).select("row.*")


def _encode_states(token: Column) -> Column:
    chars = F.array_remove(F.split(token, ""), "")
    return F.transform(chars, lambda char: F.instr(F.lit(ALPHABET), char))


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the flattened transition matrix, interpolating bigram and class-level estimates."""
    class_sizes = Counter(_CLASS_OF_STATE)
    source_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (source, target), count in counts.items():
        source_totals[source] += count
        class_counts[_CLASS_OF_STATE[source], _CLASS_OF_STATE[target]] += count
        class_totals[_CLASS_OF_STATE[source]] += count

    def estimate_probability(source: int, target: int) -> float:
        source_class = _CLASS_OF_STATE[source]
        target_class = _CLASS_OF_STATE[target]
        p_class = (class_counts[source_class, target_class] + 1) / (
            class_totals[source_class] + len(class_sizes)
        )
        p_backoff = p_class / class_sizes[target_class]
        p_bigram = (counts[source, target] + p_backoff) / (source_totals[source] + 1)
        return (
            _CLASS_SMOOTHING_WEIGHT * p_backoff
            + (1 - _CLASS_SMOOTHING_WEIGHT) * p_bigram
        )

    return [
        estimate_probability(source, target) for source in _STATES for target in _STATES
    ]
