import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradehouse.llm import gray_index, queries
from gradehouse.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.rows import random_text, table, with_clashing_columns


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_connected_components(codes: list[int], edges) -> dict[int, frozenset]:
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(codes: list[int], distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B",
        "a b c",
        "a\x0bb\x0cc\rd",
        "É é\xa0x\x1cy z",
    ]
    texts.append(random_text(1))
    docs = table(spark, list(enumerate(texts)))
    actual = [row[0] % 2**64 for row in docs.select(simhash(F.col("text"))).collect()]
    assert actual == list(map(plain_fingerprint, texts))


def test_gray_rank_inverts_gray_code(spark):
    ranks = table(
        spark, [(n,) for n in (0, 1, 2, 3, 77, -1, -(2**63), 2**62 + 5)], "n long"
    )
    code = F.col("n").bitwiseXOR(F.shiftrightunsigned("n", 1))
    assert ranks.filter(gray_index.gray_rank(code) != F.col("n")).isEmpty()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(-300, 300), unique=True, max_size=80), st.integers(0, 4))
def test_index_search_matches_brute_force(codes, distance):
    leaves = np.array(codes, np.int64)
    levels = gray_index.build_levels(np.full_like(leaves, -1), leaves)
    batches = gray_index.search(levels, leaves, distance)
    actual = [
        pair for probe, leaf in batches for pair in zip(leaves[probe], leaves[leaf])
    ]
    assert sorted(actual) == sorted(find_pairs_within_distance(codes, distance))


def test_sharding_preserves_components_with_few_edges_in_dense_clusters(spark):
    rng = random.Random(3)
    dense_cluster = {(1 << a) | (1 << b) for a in range(30) for b in range(30)}
    random_walk_codes = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(400):
        random_walk_codes.append(
            rng.choice(random_walk_codes)
            ^ sum(1 << b for b in rng.sample(range(64), k=2))
        )
    codes = [code - 2**63 for code in dense_cluster.union(random_walk_codes)]

    fingerprints = table(spark, [(code,) for code in codes], "code long")
    edges = gray_index.find_hamming_edges(fingerprints, 2, shard_rows=20).collect()

    pairs = find_pairs_within_distance(codes, 2)
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, pairs)
    assert len(edges) < len(pairs) / 4


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (7, long_text),
        (3, f"{long_text} end"),
        (1, None),
        (2, ""),
        (4, "a b"),
        (4, "a b"),
        (4, "A  B"),
    ]
    docs = with_clashing_columns(
        table(spark, [*rows, (None, "a b"), (None, "something else")])
    )

    actual = (
        find_near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    )
    expected = [(7, 3, False), (3, 3, True), (1, 1, True), (2, 1, False), (4, 4, True)]
    expected += [(4, 4, False), (None, 4, False), (None, None, True)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "1",
        "3",
        "4",
        "None",
    ]


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_and_single_row_tables(spark, rows):
    assert find_near_duplicates(table(spark, rows)).count() == len(rows)


def test_job_matches_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    codes = {row.doc_id: plain_fingerprint(row.text) for row in docs}
    components = reference_connected_components(
        list(codes.values()), find_pairs_within_distance(list(codes.values()), 2)
    )
    expected = {
        (
            doc_id,
            f"{code:016x}",
            min(other_id for other_id in codes if codes[other_id] in components[code]),
        )
        for doc_id, code in codes.items()
    }
    assert (
        set(map(tuple, queries.near_duplicate_groups(spark, sample_dir).collect()))
        == expected
    )
