"""Classify text quality using logistic regression on hashed word n-grams.

Training uses follow-the-regularised-leader updates (FTRL-Proximal; McMahan et al., KDD 2013),
which give each feature its own learning rate and keep uninformative weights at exactly zero.
"""

import functools
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.frames import train_averaged_weights, bounded_sample, null_to_empty
from gradehouse.llm.texts import (
    decode_texts,
    iter_chunks,
    find_repeated_words,
    map_texts,
    hash_combine,
    make_span_hasher,
    tokenize,
)
from gradehouse.operators.skew import lookup_table
from gradehouse.sources.scratch import materialize_with_metrics

# Cap the number of hash buckets, since the weights are collected to the driver and broadcast.
MAX_BUCKET_BITS = 24

# Target text size and row count per shard. Each training task holds its shard's features in memory.
SHARD_BYTES = 8 * 1024 * 1024
SHARD_ROWS = 4000

# Sentinel hashes for the start of a text and for a word that repeats the previous word.
_START, _REPEAT = np.uint64(1), np.uint64(2)

_INTERCEPT = 0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``, and L1/L2 penalties.

    Training stops when an epoch lowers the mean log loss by less than ``tolerance``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    tolerance: float = 0.002


class _SparseRows(NamedTuple):
    starts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of at most ``max_rows`` labels.

    Labels are sampled before the join, so the corpus is only scanned to look up their texts. Labels
    other than 0 and 1, and those with a null or unmatched id, are ignored. Duplicate rows count
    once, and if an id has several texts, the one that sorts last is used.
    """
    numeric_labels = (
        labels.select(id_col, F.col(label_col).try_cast("double"))
        .toDF("id", "label")
        .dropna()
    )
    sample = lookup_table(
        bounded_sample(numeric_labels.filter(F.col("label").isin(0, 1)), max_rows)
    )
    labelled_docs = (
        docs.select(id_col, null_to_empty(text_col))
        .toDF("id", "text")
        .join(sample, "id")
    )
    return (
        labelled_docs.groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )


def fit_quality_model(
    examples: DataFrame, *, bucket_bits: int = 20, ftrl: FtrlConfig = FtrlConfig()
) -> np.ndarray:
    """Train on all rows of ``text`` and ``label`` with a non-null label and return the weights.

    Bounded-size shards are trained in parallel and their weights averaged. With no examples, all
    weights are zero and every text scores 0.5.
    """
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must lie between 1 and {MAX_BUCKET_BITS}")
    valid_examples, metrics = materialize_with_metrics(
        examples.select(
            null_to_empty("text").alias("text"), F.col("label").cast("double")
        ).dropna(),
        n_rows=F.count("*"),
        n_bytes=F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
    )
    n_shards = math.ceil(
        max(metrics["n_bytes"] / SHARD_BYTES, metrics["n_rows"] / SHARD_ROWS, 1)
    )
    train_fn = functools.partial(_train_ftrl, ftrl, bucket_bits)
    buckets, averaged_weights = train_averaged_weights(
        valid_examples, train_fn, n_shards
    )
    weights = np.zeros(1 << bucket_bits, np.float32)
    weights[buckets] = averaged_weights
    return weights


def score_quality(
    docs: DataFrame, weights: np.ndarray, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with each full text's probability of label 1, without a shuffle.

    Texts are scored independently, so identical texts get identical scores. Null counts as empty,
    and empty texts are scored normally. All rows, including duplicates, and all columns are
    preserved, except that an existing ``score`` column is overwritten. Empty input produces empty
    output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    bucket_bits = len(weights).bit_length() - 1

    def score_batch(texts: list[bytes]) -> np.ndarray:
        features = _extract_features(texts, bucket_bits)
        margins = np.add.reduceat(
            broadcast_weights.value.take(features.buckets) * features.values,
            features.starts,
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    return docs.withColumn("score", map_texts(F.col(text_col), score_batch, "double"))


def _extract_features(texts: list[bytes], bucket_bits: int) -> _SparseRows:
    """Return each text's hashed unigrams and bigrams, weighted by sqrt(relative frequency).

    Symbols count as words. Any word that repeats the previous word maps to the same sentinel. Each
    text also gets an end-of-text marker, whose relative frequency encodes the text's length.
    """
    chars = decode_texts(texts)
    tokens = tokenize(chars)
    words = make_span_hasher(chars.codes)(tokens.start, tokens.end)
    words[find_repeated_words(tokens, words)] = _REPEAT
    previous_words = np.where(
        np.diff(tokens.text_no, prepend=-1) == 0, np.roll(words, 1), _START
    )
    bigrams = hash_combine(previous_words, words)

    def make_keys(text_no: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)
        return text_no << bucket_bits | np.maximum(buckets, _INTERCEPT + 1)

    text_indices = np.arange(len(texts))
    intercept_keys = text_indices << bucket_bits | _INTERCEPT
    end_keys = make_keys(text_indices, hash_combine(np.full(len(texts), _START)))
    key_arrays = [
        intercept_keys,
        end_keys,
        make_keys(tokens.text_no, words),
        make_keys(tokens.text_no, bigrams),
    ]
    unique_keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)

    starts = np.searchsorted(unique_keys, intercept_keys)
    values = np.sqrt(
        counts / (np.add.reduceat(counts, starts) - 1).take(unique_keys >> bucket_bits)
    )
    values[starts] = 1.0
    return _SparseRows(starts, unique_keys & ((1 << bucket_bits) - 1), values)


def _train_ftrl(
    ftrl: FtrlConfig, bucket_bits: int, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    examples = []
    for texts in iter_chunks(shard["text"].combine_chunks()):
        features = _extract_features(texts, bucket_bits)
        split_points = features.starts[1:]
        examples += zip(
            np.split(features.buckets, split_points),
            np.split(features.values, split_points),
            strict=True,
        )
    labels = shard["label"].to_pylist()

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the closed-form weights that minimise the cumulative regularised loss."""
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
        )

    all_z, all_sqrt_n = np.zeros((2, 1 << bucket_bits))
    previous_loss = math.inf
    while True:
        loss = 0.0
        for (buckets, values), label in zip(examples, labels, strict=True):
            z, sqrt_n = all_z.take(buckets), all_sqrt_n.take(buckets)
            weights = compute_weights(z, sqrt_n)
            margin = weights @ values
            loss += (np.logaddexp(0, margin) - label * margin) / len(labels)
            gradient = (0.5 + 0.5 * math.tanh(margin / 2) - label) * values
            new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
            all_z[buckets] = z + gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights
            all_sqrt_n[buckets] = new_sqrt_n
        if not previous_loss - loss > ftrl.tolerance:
            break
        previous_loss = loss

    weights = compute_weights(all_z, all_sqrt_n)
    return np.flatnonzero(weights), weights[weights != 0]
