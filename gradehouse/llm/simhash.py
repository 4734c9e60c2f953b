"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.frames import select_one_row_per_key, null_to_empty
from gradehouse.llm.gray_index import find_hamming_edges
from gradehouse.llm.texts import map_texts
from gradehouse.operators.components import connected_components
from gradehouse.operators.skew import salted_lookup
from gradehouse.sources.scratch import scratch_table

HASH_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Duplicate shingles are all counted.
    A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words
    has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprint(utf8: bytes) -> int:
        words = utf8.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    return map_texts(
        text, lambda texts: [compute_fingerprint(utf8) for utf8 in texts], "long"
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_rows: int = 250_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id in the
    component) and ``kept`` (true for the one canonical document with that id). Fingerprints are
    deduplicated before the search, and text is never shuffled. ``shard_rows`` controls the size of
    the search tasks and does not affect the result.

    Texts are not truncated. Null and empty texts have fingerprint zero and are matched like any
    other. Rows with the same id and text count as one document; if two texts share the smallest id,
    the smaller ``text_hash`` is kept. Null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprint = simhash(F.col(text_col), shingle_words).alias("fingerprint")
    fingerprinted = scratch_table(
        docs.select(*_identity_columns(id_col, text_col), fingerprint).distinct()
    )

    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash"
    )
    vertices = scratch_table(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_edges(vertices.select("fingerprint"), max_distance, shard_rows)
    labels = connected_components(edges).toDF("fingerprint", "component")

    component = F.coalesce("component", "fingerprint")
    labelled = vertices.join(labels, "fingerprint", "left").withColumn(
        "component", component
    )
    members = scratch_table(labelled)
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = salted_lookup(
        members.select("fingerprint", "component"), canonical_docs, "component"
    )
    return salted_lookup(
        fingerprinted, canonical_lookup.select("fingerprint", "leader"), "fingerprint"
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return one unchanged row per group: the one ``find_near_duplicates`` marks as ``kept``."""
    groups = find_near_duplicates(
        docs,
        id_col=id_col,
        text_col=text_col,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    canonical_keys = groups.filter("kept").select(F.struct("doc_id", "text_hash"))
    return select_one_row_per_key(
        docs, F.struct(_identity_columns(id_col, text_col)), canonical_keys
    )


def _identity_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).alias("doc_id"),
        F.xxhash64(null_to_empty(text_col)).alias("text_hash"),
    ]
