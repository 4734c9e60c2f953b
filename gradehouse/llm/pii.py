"""Detect PII using regex patterns combined with a skip-chain conditional random field (CRF).

Regex matches are treated as observed labels. The CRF labels each remaining token using its shape,
its context, and the labels of other mentions of the same word or number in the document.
"""

import functools
import itertools
import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.frames import train_averaged_weights
from gradehouse.llm.skip_chain import (
    OUTSIDE,
    Field,
    Graph,
    build_connections,
    train_crf,
)
from gradehouse.llm.spans import SPANS_SCHEMA
from gradehouse.llm.texts import (
    DIGIT,
    LETTER,
    SYMBOL,
    Characters,
    Tokens,
    decode_texts,
    find_repeated_words,
    map_texts,
    hash_combine,
    make_span_hasher,
    tokenize,
)
from gradehouse.sources.scratch import materialize_with_metrics

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("outside", *PATTERN_KINDS, "name")
_NAME_LABEL = LABELS.index("name")

# The lookbehinds and possessive quantifiers keep the search linear without changing the matches.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AT_BOUNDARY_PATTERN = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL_PATTERN.pattern)
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ASCII_DIGIT_PATTERN = re.compile(r"[0-9]")

# Each template combines attributes at given offsets from a token: the word, its shape, or its
# coarse class, which acts as a fallback for unseen shapes.
WORD, SHAPE, CLASS = range(3)
FEATURE_TEMPLATES = (
    [(CLASS, 0)],
    [(CLASS, 0), (CLASS, 1)],
    [(SHAPE, 0)],
    [(WORD, 0)],
    [(SHAPE, -1), (SHAPE, 0)],
    [(SHAPE, 0), (SHAPE, 1)],
    [(SHAPE, -2), (SHAPE, -1), (SHAPE, 0)],
    [(SHAPE, 0), (SHAPE, 1), (SHAPE, 2)],
    [(SHAPE, -2), (SHAPE, 0), (SHAPE, 2)],
    [(WORD, -1), (SHAPE, 0)],
    [(WORD, -2), (SHAPE, -1), (SHAPE, 0)],
    [(WORD, -2), (WORD, -1), (SHAPE, 0)],
    [(WORD, -3), (WORD, -2), (SHAPE, -1), (SHAPE, 0)],
)
_CONTEXT_RADIUS = 3
_CURRENT_WORD_TEMPLATE = FEATURE_TEMPLATES.index([(WORD, 0)])

# Capitalised words and numbers of at least this length are mentions. Words are matched by prefix,
# ignoring case and accents, which links a name to its inflected forms. Shorter and lowercase words
# become mentions when they repeat a detected name. Shorter numbers never do; otherwise a country
# code would cause every 1 in the same text to be labelled as a phone number.
MIN_MENTION_LENGTH = 3
STEM_LENGTH = 6

# A feature must occur in at least this many of a shard's examples, to avoid memorising names.
MIN_EXAMPLES = 3
EXAMPLES_PER_STEP = 16
SHARD_BYTES = 512 * 1024

# Each weight is keyed by its feature hash, with the label in the low bits. Pairwise potentials
# are stored as pseudo-features under the smallest keys.
_LABEL_BITS = 3
_TRANSITION_KEYS = np.iinfo(np.int64).min + (np.arange(2 * len(LABELS)) << _LABEL_BITS)

Span = tuple[str, int, int]


@dataclass(frozen=True, eq=False)
class PiiModel:
    """Known feature hashes and a CRF whose last, all-zero unary row is used for unseen features."""

    features: np.ndarray
    field: Field


def fit_pii_model(examples: DataFrame, *, tolerance: float = 0.002) -> PiiModel:
    """Train on all rows of ``text`` and ``spans``. Span kinds must be in ``LABELS``.

    Bounded-size shards are trained in parallel and their weights averaged. The model grows with the
    number of examples, so pass a bounded sample. Rows with null text are ignored, and null spans
    count as empty. With no examples, the model detects only regex matches.
    """
    valid_examples, metrics = materialize_with_metrics(
        examples.select("text", "spans").where(F.col("text").isNotNull()),
        n_bytes=F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(1)),
    )
    train_fn = functools.partial(_train_shard, tolerance)
    keys, weights = train_averaged_weights(
        valid_examples, train_fn, math.ceil(metrics["n_bytes"] / SHARD_BYTES)
    )
    n_labels = len(LABELS)
    weight_matrix = (
        weights.reshape(-1, n_labels)
        if len(keys)
        else np.zeros((2 * n_labels, n_labels))
    )
    weight_matrix = np.vstack([weight_matrix, np.zeros(n_labels)]).astype(np.float32)
    chain, skip, unary = np.split(weight_matrix, [n_labels, 2 * n_labels])
    return PiiModel(keys[::n_labels][2 * n_labels :], Field(unary, chain, skip))


def detect_pii(
    docs: DataFrame,
    model: PiiModel,
    *,
    text_col: str = "text",
    min_probability: float = 0.8,
) -> DataFrame:
    """Add a ``pii`` column with the spans detected in each full text, without a shuffle.

    The result includes all regex matches plus predicted spans: runs of other tokens whose label
    probability is at least ``min_probability``, excluding punctuation-only runs. Spans with the
    same start follow the order of ``LABELS``. Null and empty texts have no spans. All rows,
    including duplicates, and all columns are preserved, except that an existing ``pii`` column is
    overwritten. Empty input produces empty output. Use ``spans.redact`` to mask the detected spans.
    """
    if not 0.5 < min_probability <= 1:
        raise ValueError("min_probability must be above one half and at most 1")
    crf = model.field
    weights = pd.Index(model.features), crf.unary, crf.chain, crf.skip
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def detect_batch(texts: list[bytes]) -> list[list[tuple]]:
        feature_index, *potentials = broadcast_weights.value
        return _find_spans(texts, feature_index, Field(*potentials), min_probability)

    return docs.withColumn(
        "pii", map_texts(F.col(text_col), detect_batch, SPANS_SCHEMA, 128 * 1024)
    )


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches that pass validation."""
    position = 0 if "@" in text else len(text)
    while match := EMAIL_PATTERN.match(
        text, position
    ) or EMAIL_AT_BOUNDARY_PATTERN.search(text, position):
        yield "email", *match.span()
        position = match.end()
    if ASCII_DIGIT_PATTERN.search(text):
        checks = (
            ("ip", IP_PATTERN, _is_ip_address),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            yield from (
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(ASCII_DIGIT_PATTERN.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(ASCII_DIGIT_PATTERN.findall(found)) <= 15


def _find_spans(
    texts: list[bytes], feature_index: pd.Index, crf: Field, min_probability: float
) -> list[list[tuple]]:
    matches = [
        list(find_pattern_matches(text.decode(errors="replace"))) for text in texts
    ]
    chars = decode_texts(texts)
    tokens = tokenize(chars)
    observed = _token_labels(chars, tokens, matches)
    hashed_graph = _build_graph(chars, tokens)
    graph = _index_features(hashed_graph, feature_index)
    marginals = crf.marginals(graph, observed)

    # Iterate because a name detected through a new skip edge may have further mentions to link.
    is_repeat = np.zeros(len(observed), bool)
    while (is_name := marginals[:, _NAME_LABEL] >= min_probability).any():
        word_keys = hash_combine(
            hashed_graph.features[_CURRENT_WORD_TEMPLATE].view(np.uint64),
            tokens.text_no.astype(np.uint64),
        )
        matches_name = is_name | _name_candidate_mask(
            chars, tokens, graph, crf, marginals
        )
        matches_name &= np.isin(word_keys, word_keys[is_name])
        matches_name[matches_name] = pd.Index(word_keys[matches_name]).duplicated(
            keep=False
        )
        if not (matches_name & ~is_repeat & (graph.group < 0)).any():
            break
        is_repeat |= matches_name
        graph = _build_graph(chars, tokens, is_repeat)._replace(features=graph.features)
        marginals = crf.marginals(graph, observed)

    candidates = np.flatnonzero((marginals[:, OUTSIDE] < 0.5) & (observed == OUTSIDE))
    rows, labels = np.nonzero(marginals[candidates] >= min_probability)
    token_indices = candidates[rows]
    run_ids = token_indices - np.arange(len(token_indices))
    spans = [[(*match, False) for match in text_matches] for text_matches in matches]
    predictions = zip(
        tokens.text_no[token_indices], labels, run_ids, token_indices, strict=True
    )
    for (text_no, label, _), run in itertools.groupby(
        predictions, key=lambda prediction: prediction[:3]
    ):
        run_indices = [prediction[3] for prediction in run]
        start, end = (
            tokens.start[run_indices[0]],
            tokens.end[run_indices[-1]],
        ) - chars.starts[text_no]
        if (tokens.kind[run_indices] != SYMBOL).any():
            spans[text_no].append((LABELS[label], start, end, True))
    return [
        sorted(text_spans, key=lambda span: (span[1], LABELS.index(span[0])))
        for text_spans in spans
    ]


def _name_candidate_mask(
    chars: Characters, tokens: Tokens, graph: Graph, crf: Field, marginals: np.ndarray
) -> np.ndarray:
    """Return a mask of words that could repeat a name and are not another kind of PII.

    Words learned as ordinary prose must be capitalised and longer than one character, so that
    "Dr. Will" and "Dr. A. Ito" do not cause every "will" and "a" to be labelled as a name.
    """
    weights = crf.unary.take(graph.features[_CURRENT_WORD_TEMPLATE], axis=0)
    is_prose = weights[:, _NAME_LABEL] < weights[:, OUTSIDE]
    has_name_shape = chars.map(str.isupper, bool).take(tokens.start) & (
        tokens.end - tokens.start > 1
    )
    is_outside_or_name = np.isin(marginals.argmax(axis=1), [OUTSIDE, _NAME_LABEL])
    return (tokens.kind == LETTER) & is_outside_or_name & (has_name_shape | ~is_prose)


def _token_labels(
    chars: Characters, tokens: Tokens, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    labels = np.full(len(tokens.start), OUTSIDE)
    for offset, text_spans in zip(chars.starts, spans, strict=True):
        for kind, start, end in text_spans:
            first_token = np.searchsorted(tokens.end, offset + start, "right")
            labels[first_token : np.searchsorted(tokens.start, offset + end)] = (
                LABELS.index(kind)
            )
    return labels


def _build_graph(
    chars: Characters, tokens: Tokens, is_repeat: np.ndarray | bool = False
) -> Graph:
    """Build token edges and hashed features. ``is_repeat`` marks mentions of any case or length."""
    start, end, kind, _ = tokens
    is_word, is_number = kind == LETTER, kind == DIGIT
    is_upper = chars.map(str.isupper, bool)
    is_capitalised = is_upper.take(start)
    is_adjacent = start == np.roll(end, 1)
    is_continuation = is_adjacent & (kind != SYMBOL) & (np.roll(kind, 1) != SYMBOL)
    in_identifier = is_continuation | np.roll(is_continuation, -1)
    hash_spans = make_span_hasher(chars.map(_strip_accents, np.uint32))
    token_hashes = hash_spans(start, end)

    shape_codes = np.where(
        is_word, is_capitalised + 2 * is_upper.take(end - 1), chars.codes.take(start)
    )
    shape_codes[is_number] = _number_shapes(
        chars.codes, start[is_number], (end - start)[is_number]
    )
    shape_codes[find_repeated_words(tokens, token_hashes)] *= 4
    classes = hash_combine(
        (4 * kind + 2 * in_identifier + is_adjacent).astype(np.uint64)
    )
    shapes = hash_combine(classes, shape_codes.astype(np.uint64))
    words = np.where(is_number, shapes, token_hashes)
    features = _extract_features(tokens, np.stack([words, shapes, classes]))

    is_mention = (is_capitalised | is_number) & (end - start >= MIN_MENTION_LENGTH)
    mentions = np.flatnonzero((is_mention | is_repeat) & ~in_identifier)
    stem_end = np.where(is_word, np.minimum(end, start + STEM_LENGTH), end)
    stems = hash_spans(start[mentions], stem_end[mentions])
    neighbours, group = build_connections(tokens.text_no, mentions, stems)
    shared_label = np.where(is_number, LABELS.index("phone"), _NAME_LABEL)
    return Graph(
        features, neighbours, group, np.where(group >= 0, shared_label, OUTSIDE)
    )


def _extract_features(tokens: Tokens, attributes: np.ndarray) -> np.ndarray:
    """Return a feature hash per template and token. Padding stops context leaking between texts."""
    positions = np.arange(len(tokens.start)) + _CONTEXT_RADIUS * tokens.text_no
    width = positions.max(initial=0) + 1
    padded = np.zeros((len(attributes), width + 2 * _CONTEXT_RADIUS), np.uint64)
    padded[:, positions + _CONTEXT_RADIUS] = attributes
    features = np.empty((len(FEATURE_TEMPLATES), len(positions)), np.int64)
    for template_id, template in enumerate(FEATURE_TEMPLATES):
        first, *rest = (
            padded[attribute, _CONTEXT_RADIUS + offset :][:width]
            for attribute, offset in template
        )
        hashes = hash_combine(first + np.uint64(template_id), *rest).take(positions)
        features[template_id] = hashes.view(np.int64) & (-1 << _LABEL_BITS)
    return features


def _strip_accents(character: str) -> int:
    base, *accents = unicodedata.normalize("NFD", character.lower())
    return ord(base if all(map(unicodedata.combining, accents)) else character)


def _number_shapes(
    codes: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return each number's length, capped at 20, or 0 for three digits too large for an IP octet."""
    digits = codes.take(start[:, None] + np.arange(3), mode="clip") - ord("0")
    return np.where(
        (length == 3) & (digits @ [100, 10, 1] > 255), 0, np.minimum(length, 20)
    )


def _index_features(graph: Graph, feature_index: pd.Index) -> Graph:
    feature_ids = feature_index.get_indexer(graph.features.ravel()).reshape(
        graph.features.shape
    )
    return graph._replace(features=feature_ids)


def _train_shard(tolerance: float, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    batches, occurrences = [], []
    for rows in itertools.batched(shard.to_pylist(), EXAMPLES_PER_STEP):
        chars = decode_texts([row["text"].encode() for row in rows])
        tokens = tokenize(chars)
        spans = [
            [(s["kind"], s["start"], s["end"]) for s in row["spans"] or ()]
            for row in rows
        ]
        graph = _build_graph(chars, tokens)
        batches.append((graph, _token_labels(chars, tokens, spans)))
        occurrences += [
            np.unique(graph.features[:, tokens.text_no == n]) for n in range(len(rows))
        ]

    features, n_examples = np.unique(np.concatenate(occurrences), return_counts=True)
    feature_index = pd.Index(features[n_examples >= MIN_EXAMPLES])
    indexed_batches = [
        (_index_features(graph, feature_index), labels)
        for graph, labels in batches
        if len(labels)
    ]
    crf = train_crf(indexed_batches, len(feature_index), len(LABELS), tolerance)
    keys = np.concatenate([_TRANSITION_KEYS, feature_index])[:, None] + np.arange(
        len(LABELS)
    )
    return keys.ravel(), np.vstack([crf.chain, crf.skip, crf.unary[:-1]]).ravel()
