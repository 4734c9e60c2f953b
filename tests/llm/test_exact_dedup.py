import hashlib

import pyarrow.parquet as pq
import pytest

from gradehouse.llm import queries
from gradehouse.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_copies
from gradehouse.llm.queries_sql import EXACT_DUPLICATES
from tests.comparison import assert_matches_sql
from tests.llm.rows import get_physical_plan, runs_python, table, with_clashing_columns


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)


def collect_dedup_results(docs_df, index) -> set[tuple]:
    result_df = deduplicate(docs_df, index)
    assert not runs_python(result_df)
    return set(
        map(
            tuple, result_df.select("doc_id", "keep_id", "kept", "group_size").collect()
        )
    )


def test_deduplicates_new_batches_against_persisted_index(spark, index, tmp_path):
    first_df = table(spark, [(1, "a"), (5, "a"), (2, "b")])
    assert collect_dedup_results(first_df, index) == {
        (1, 5, False, 2),
        (5, 5, True, 2),
        (2, 2, True, 1),
    }
    initial_files = set(tmp_path.glob("*/digests/*.parquet"))

    reopened = DigestIndex(spark, index.path, buckets=7)
    second_df = table(spark, [(9, "a"), (7, "c"), (8, "c")])
    expected = {(9, 5, False, 1), (7, 8, False, 2), (8, 8, True, 2)}
    assert reopened.buckets == 3
    assert collect_dedup_results(second_df, reopened) == expected
    assert collect_dedup_results(second_df, reopened) == expected
    assert reopened.entries().count() == 3
    assert initial_files < set(tmp_path.glob("*/digests/*.parquet"))


def test_index_is_sorted_and_not_shuffled(spark, index, tmp_path):
    deduplicate(table(spark, [(n, str(n)) for n in range(200)]), index)
    files = list(tmp_path.glob("*/digests/*.parquet"))
    assert len(files) == 3
    for digests in (pq.read_table(file)["digest"].to_pylist() for file in files):
        assert digests == sorted(digests)

    plan = get_physical_plan(index.unseen(table(spark, [(b"x",)], "digest binary")))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_edge_case_rows(spark, index):
    long_text = "é" * 1_000_000
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (4, "X"), (None, "X"), (None, "y")]
    docs_df = with_clashing_columns(
        table(spark, [*rows, (5, long_text + "a"), (6, long_text + "b")])
    )
    assert collect_dedup_results(docs_df, index) == {
        *[(1, 2, False, 2), (2, 2, True, 2), (3, 3, True, 1), (4, 4, True, 2)],
        *[(None, 4, False, 2), (None, None, True, 1), (5, 5, True, 1), (6, 6, True, 1)],
    }
    digest = index.entries().filter("keep_id = 5").first().digest
    assert digest == hashlib.sha256(f"{long_text}a".encode()).digest()

    deduped_df = drop_exact_copies(docs_df, index)
    assert deduped_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [*"23456", "None"]


def test_empty_table(spark, index):
    assert drop_exact_copies(table(spark, []), index).collect() == []


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir), EXACT_DUPLICATES, sample_dir
    )
