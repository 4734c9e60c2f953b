"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.texts import (
    LETTER,
    Characters,
    character_kind,
    decode_texts,
    iter_chunks,
    map_texts,
)

UNDETERMINED = "und"

# Limit on languages times buckets, since the model is collected to the driver and broadcast.
MAX_MATRIX_CELLS = 2**24

# Odd 32-bit hash multipliers, one per n-gram length starting from 1.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_GAP = len(_MULTIPLIERS) - 1

# N-grams with no letters hash to this bucket, which does not contribute to scores.
_BLANK = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log-probabilities with a row per language and a column per bucket (zero if unseen)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on 1- to 3-gram counts of the full texts, skipping null texts and languages.

    Each task pre-aggregates into a local matrix and shuffles only that, so a dominant language does
    not become a hot key. Duplicate rows are each counted. With no labelled rows the model is empty.
    """
    n_buckets = 1 << bucket_bits
    labelled_df = (
        docs.select(F.col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .dropna()
    )
    max_languages = MAX_MATRIX_CELLS // n_buckets
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    lang_to_row = {language: row for row, language in enumerate(doc_counts)}

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros((len(lang_to_row), n_buckets), np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for buckets in _ngram_buckets(decode_texts(texts, _GAP), n_buckets):
                        local_counts[lang_to_row[language]] += np.bincount(
                            buckets, minlength=n_buckets
                        )
        local_counts[:, _BLANK] = 0
        cells = np.flatnonzero(local_counts)
        yield pa.record_batch({"cell": cells, "n": local_counts.take(cells)})

    partial_counts = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(lang_to_row), n_buckets))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    is_known = counts.any(axis=0)
    smoothed = counts[:, is_known] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_known] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    n_docs = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        tuple(doc_counts), np.log(n_docs / n_docs.sum()), log_probabilities
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed per row from the full text without a shuffle.

    The score is the language's posterior probability times the fraction of the text's letters seen
    in training, so an unknown script scores near 0. Ties go to the language that sorts first. Null
    texts and texts with no letters get ``und`` with score 0, as do all texts if the model is empty.
    All rows (including duplicates) and columns are preserved, except that existing ``lang_pred``
    and ``score`` columns are overwritten. Empty input gives empty output.
    """
    scored_df = docs.withColumn("lang_pred", _predict_language(docs, model, text_col))
    return scored_df.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` for one of ``languages`` (default: any).

    Rows are returned unchanged. An empty model cannot classify, so drops only texts with no letters.
    """
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    scored_df = docs.select(
        F.struct("*").alias("row"),
        _predict_language(docs, model, text_col).alias("guess"),
    )
    is_match = F.col("guess.lang_pred").isin(sorted(allowed)) & (
        F.col("guess.score") >= min_score
    )
    return scored_df.filter(is_match).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    is_known = model.log_probabilities.any(axis=0)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, is_known)
    )
    languages = model.languages
    log_priors = model.log_priors

    def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
        chars = decode_texts(texts, _GAP)
        has_letter = np.logical_or.reduceat(chars.map(str.isalpha, bool), chars.starts)
        logits, coverage = _sparse_scores(chars, *model_bc.value)
        logits += log_priors[:, None]
        scores = coverage / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        return [
            (languages[best], score) if is_scorable else (UNDETERMINED, 0.0)
            for best, score, is_scorable in zip(
                logits.argmax(axis=0), scores.tolist(), has_letter
            )
        ]

    return map_texts(
        F.col(text_col), predict_batch, "struct<lang_pred: string, score: double>"
    )


def _sparse_scores(
    chars: Characters, log_probabilities: np.ndarray, is_known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-likelihood per language and its fraction of known letters."""
    row_starts = chars.starts - _GAP

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, row_starts, dtype=np.float64)

    ngram_buckets = list(_ngram_buckets(chars, len(is_known)))
    log_likelihoods = [
        sum(sum_per_text(lang_log_probs.take(buckets)) for buckets in ngram_buckets)
        for lang_log_probs in log_probabilities
    ]
    n_known = sum_per_text(is_known.take(ngram_buckets[0]))
    n_letters = sum_per_text(ngram_buckets[0] != _BLANK)
    return np.array(log_likelihoods), n_known / n_letters.clip(1)


def _ngram_buckets(chars: Characters, n_buckets: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram starting at each character.

    Letters are lowercased and all other characters are treated as blanks.
    """
    codes = chars.map(
        lambda c: ord(c.lower()[0]) if character_kind(c) == LETTER else 0, np.uint32
    )
    shift = np.uint32(33 - n_buckets.bit_length())
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset, multiplier in enumerate(_MULTIPLIERS):
        hashes = (hashes[:-1] + codes[offset:]) * np.uint32(multiplier)
        yield (hashes >> shift).astype(np.intp)
