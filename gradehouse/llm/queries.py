"""Jobs that each apply one operator to a full table in a directory of ``NAME.parquet`` tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.llm import (
    exact_dedup,
    language,
    neighbours,
    packing,
    pieces,
    pii,
    pii_samples,
    quality,
    secret_samples,
    secret_scan,
    simhash,
)
from gradehouse.llm.frames import null_to_empty
from gradehouse.llm.spans import describe
from gradehouse.sources.scratch import scratch_folder

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find the top five cosine neighbours, excluding itself, of each vector id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    results = neighbours.search_index(
        neighbours.build_index(vectors), queries, k=5, factor=factor
    )
    return results.orderBy("query_id", "rank")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the regex matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = pii.fit_pii_model(pii_samples.generate_labelled_examples(docs))
    return _build_span_report(pii.detect_pii(docs, model), "pii", pii.PATTERN_KINDS)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the regex matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_samples.generate_labelled_samples(docs))
    return _build_span_report(
        secret_scan.scan_secrets(docs, model), "secrets", secret_scan.PATTERN_KINDS
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Flag the copy of each text to keep, using the digest index in ``index_dir`` or a new one."""
    index = exact_dedup.DigestIndex(
        spark, index_dir or scratch_folder(spark, "digest-index")
    )
    results = exact_dedup.deduplicate(
        read_corpus_table(spark, data_dir, "documents"), index
    )
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    weights = quality.fit_quality_model(quality.sample_labelled_texts(docs, labels))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = quality.score_quality(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words."""
    return packing.pack_texts(read_corpus_table(spark, data_dir, "documents"))


def piece_segmentations(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips.

    If ``model_file`` is omitted, the default model is loaded from the TOKENIZER_DIR directory.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    model = pieces.load_piece_model(path)
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode(docs, model, n_best=4).select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        (pieces.decode(F.col("ids"), model) == null_to_empty("text")).alias(
            "round_trip"
        ),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _build_span_report(
    scanned: DataFrame, spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    pattern_spans = F.filter(spans_col, lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(describe(pattern_spans), 256).alias("base_sha256"),
        describe(F.col(spans_col)).alias("spans"),
    )
