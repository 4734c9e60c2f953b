"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. The first stage drops null and empty texts,
and the second drops duplicate rows. See each stage's underlying operator for how it handles these
cases in isolation, as well as null ids, ties and very long texts. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gradehouse.llm import (
    exact_dedup,
    language,
    packing,
    secret_samples,
    secret_scan,
    simhash,
)
from gradehouse.llm.queries import read_corpus_table
from gradehouse.session import build_session
from gradehouse.sources.scratch import scratch_folder, scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the labelled languages with probability above 0.5."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    index = exact_dedup.DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return exact_dedup.drop_exact_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Clusters are connected components of SimHash fingerprints linked by Hamming distance <= 2.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for affected documents. No rows are dropped."""
    model = secret_scan.fit_secret_model(secret_samples.generate_labelled_samples(docs))
    return secret_scan.redact_secrets(docs, model, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 512 to 8,192 words."""
    return packing.pack_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
