from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradehouse.llm import queries
from gradehouse.llm.packing import pack_best_fit, pack_texts, pack_tokens
from tests.llm.rows import random_text, table, with_clashing_columns

# Cost by sequence length. Length 8 has the lowest cost per token.
COSTS = {4: 6.0, 8: 9.0, 16: 24.0}


def reference_best_fit(lengths: list[int]) -> tuple[list[int], list[int]]:
    capacities, loads, assignments = [], [], []
    for length in lengths:
        bins_by_recency = dict.fromkeys(reversed(assignments))
        candidates = [i for i in bins_by_recency if loads[i] + length <= capacities[i]]
        assignments.append(
            min(
                candidates,
                key=lambda i: capacities[i] - loads[i],
                default=len(capacities),
            )
        )
        if not candidates:
            capacities.append(8 if length <= 8 else 16)
            loads.append(0)
        loads[assignments[-1]] += length
    return assignments, [min(size for size in COSTS if size >= load) for load in loads]


def reconstruct_texts(sequences: list) -> dict:
    chunks = defaultdict(set)
    for sequence in sequences:
        assert (
            sequence.n_tokens
            == sum(c.n_tokens for c in sequence.pieces)
            <= sequence.capacity
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in sequence.pieces]
        for chunk in sequence.pieces:
            assert chunk.n_tokens == len(chunk.content.encode().split())
            chunks[chunk.doc_id].add((chunk.start, chunk.content))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    return {
        doc_id: "".join(content for _, content in sorted(parts))
        for doc_id, parts in chunks.items()
    }


def test_best_fit_opens_reuses_and_shrinks_bins():
    assert pack_best_fit([11, 7, 5, 3, 1], COSTS) == ([0, 1, 0, 2, 1], [16, 8, 4])


@settings(deadline=None)
@given(st.lists(st.integers(0, 16), max_size=40))
def test_matches_reference_best_fit(lengths):
    assert pack_best_fit(lengths, COSTS) == reference_best_fit(lengths)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "no id"), (4, "a b"), (4, "a b")]
    rows += [(5, f"\t{random_text(5, 33)} é\xa0é\n"), (6, random_text(6, 32))]
    docs_df = with_clashing_columns(table(spark, rows))
    sequences = pack_texts(docs_df, COSTS, shard_bytes=400).collect()
    assert reconstruct_texts(sequences) == {doc_id: text or "" for doc_id, text in rows}
    chunk_counts = Counter(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    )
    assert chunk_counts == {1: 1, 2: 1, 3: 1, None: 1, 4: 2, 5: 3, 6: 2}

    repartitioned_sequences = pack_texts(
        docs_df.repartition(3), COSTS, shard_bytes=400
    ).collect()
    assert sorted(repartitioned_sequences) == sorted(sequences)


def test_very_long_text_round_trips(spark):
    long_text = random_text(1, 300_000)
    assert reconstruct_texts(pack_texts(table(spark, [(1, long_text)])).collect()) == {
        1: long_text
    }


def test_packs_token_arrays(spark):
    docs_df = table(
        spark,
        [(1, list(range(19))), (2, None), (3, [7])],
        "doc_id long, ids array<int>",
    )
    sequences = pack_tokens(docs_df, COSTS).collect()
    assert [
        (s.capacity, [c.content for c in s.pieces if c.content]) for s in sequences
    ] == [
        (16, [list(range(16))]),
        (4, [[16, 17, 18], [7]]),
    ]


def test_accepts_empty_table_and_rejects_empty_costs(spark):
    assert pack_texts(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack_texts(table(spark, []), {})


def test_job_packs_all_texts_with_high_utilization(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    sequences = queries.packed_sequences(spark, sample_dir).collect()
    assert reconstruct_texts(sequences) == {
        row.doc_id: row.text for row in docs_df.collect()
    }
    assert sum(s.n_tokens for s in sequences) > 0.99 * sum(
        s.capacity for s in sequences
    )
    assert len({sequence.capacity for sequence in sequences}) > 2
