"""Test the generic operators against plain Python reference results on skewed inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gradehouse import schemas
from gradehouse.operators import skew
from gradehouse.operators.components import connected_components
from gradehouse.operators.numbering import number_rows, number_rows_within_groups
from gradehouse.operators.upsert import Upsert, replace_rows
from gradehouse.sources.tables import local_table
from tests.builders import collect_sorted, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_long_df(spark, rows, *columns):
    return local_table(
        spark, rows, schemas.struct_of(**dict.fromkeys(columns, schemas.LONG))
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_are_numbered_across_partitions(spark):
    rows = [(None if key % 10 == 0 else key % 3, key) for key in range(400)]
    order_by = [F.desc_nulls_last("score"), "key"]
    numbered_df = number_rows(make_long_df(spark, rows, "score", "key"), order_by)

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert numbered_df.collect() == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert get_max_partition_rows(numbered_df) < 200


def test_number_rows_handles_empty_input(spark):
    assert number_rows(make_long_df(spark, [], "key"), ["key"]).collect() == []


def test_skewed_group_is_numbered_across_partitions(spark):
    group_sizes = {1: 400, 2: 17, 3: 16, 4: 1}
    rows = [
        (group, -position)
        for group, size in group_sizes.items()
        for position in range(1, size + 1)
    ]
    numbered_df = number_rows_within_groups(
        make_long_df(spark, rows, "group", "key"), ["group"], [F.desc("key")]
    )

    assert collect_sorted(numbered_df) == sorted(
        (group, key, -key) for group, key in rows
    )
    assert get_max_partition_rows(numbered_df) < 200


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, keep_unmatched):
    left = list(enumerate([1] * 40 + [2, 3, 6] + [None, 4] * 20)) + [(0, 1)]
    # The duplicate rows for key 6 all get the same salt, leaving its other salt buckets empty.
    right = list(enumerate([1] * 40 + [2] * 30 + [None, 5])) + [(0, 6)] * 30
    input_dfs = make_long_df(spark, left, "a", "key"), make_long_df(
        spark, right, "b", "key"
    )

    joined_df = skew.salted_join(*input_dfs, ["key"], keep_unmatched=keep_unmatched)

    expected_df = input_dfs[0].join(
        input_dfs[1], "key", "left" if keep_unmatched else "inner"
    )
    assert collect_sorted(joined_df) == collect_sorted(expected_df)
    assert get_max_partition_rows(joined_df) < 40 * 40 / 2


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    def is_broadcast(df):
        plan = (
            spark.range(9)
            .join(df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return "BroadcastHashJoin" in plan

    monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", 1000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_VALUE_BYTES", 1000)
    for prepare in (skew.broadcast_if_small, skew.lookup_table):
        assert is_broadcast(prepare(spark.range(10)))
        assert not is_broadcast(prepare(spark.range(1000)))
    assert not is_broadcast(
        skew.lookup_table(spark.range(1).withColumn("text", F.lit("x" * 1000)))
    )


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, store):
    columns = ["pk", "name", "changing", "fixed"]
    existing_rows = [
        (2**40, 1, 1, 1),
        (5, 2, 2, None),
        (6, None, 3, 3),
        (7, None, 4, 4),
    ]
    existing_df = make_long_df(spark, existing_rows, *columns)
    incoming_rows = [(2, None, 9), *((name, 8, 9) for name in range(10, 2010))]
    incoming_df = make_long_df(spark, incoming_rows, *columns[1:])

    def run_upsert(batch_df):
        upsert = Upsert(["name"], "pk", update=["changing"])
        return collect_sorted(
            upsert.write(store.draft(), "table", batch_df, initial=existing_df)
        )

    merged = run_upsert(incoming_df)

    assert merged[:4] == [
        (5, 2, None, None),
        (6, None, 3, 3),
        (7, None, 4, 4),
        (2**40, 1, 1, 1),
    ]
    assert sorted(row[1:] for row in merged[4:]) == [
        (name, 8, 9) for name in range(10, 2010)
    ]
    assert len({row[0] for row in merged}) == len(merged)
    assert run_upsert(incoming_df.repartition(7)) == merged


@pytest.mark.parametrize(
    ("batch", "n_rewritten"),
    [([(3, None), (15, 15)], 1), ([(999, 1)], 1), ([(15, 15)], 0), ([], 0)],
)
def test_upsert_rewrites_only_changed_partitions(spark, store, batch, n_rewritten):
    existing_df = spark.range(200).select("id", "id", "id").toDF("pk", "name", "value")
    incoming_df = make_long_df(spark, batch, "name", "value")
    upsert = Upsert(["name"], "pk", ["value"])
    draft = store.draft()
    upsert.write(draft, "table", incoming_df.limit(0), initial=existing_df)
    previous_snapshot = draft.publish()

    draft = store.draft()
    upsert.write(draft, "table", incoming_df, initial=existing_df.limit(0))

    assert collect_sorted(draft.read("table")) == collect_sorted(
        upsert.write(draft, "whole", incoming_df, existing_df)
    )
    assert (
        len(set(previous_snapshot.paths("table")) - set(draft.paths("table")))
        == n_rewritten
    )
    assert collect_sorted(previous_snapshot.read("table")) == collect_sorted(
        existing_df
    )


def test_table_is_repartitioned_as_it_grows(spark, store):
    draft, partition_counts = store.draft(), []
    for n_rows in (10, 90, 100, 400):
        replace_rows(draft, "table", spark.range(n_rows), ["id"])
        assert collect_sorted(draft.read("table")) == collect_sorted(
            spark.range(n_rows)
        )
        partition_counts.append(len(draft.paths("table")))
    assert partition_counts == [1, 4, 4, 17]


@pytest.mark.parametrize("threshold", ["2", "1000"])
def test_slice_groups_returns_same_rows_at_any_threshold(spark, threshold):
    rows = [(1, order) for order in range(10)]
    with session_settings(spark, {skew.MAX_GROUP_ROWS_SETTING: threshold}):
        sliced_df = skew.slice_groups(
            make_long_df(spark, rows * 2, "key", "order"), ["key"], ["order"]
        )
    assert collect_sorted(sliced_df, "key", "order") == rows


def test_salted_lookup_distributes_hot_key(spark):
    skewed_df = make_long_df(
        spark, [(min(n, 3) or None, n) for n in range(400)], "key", "value"
    )
    lookup_df = make_long_df(spark, [(1, 10), (3, 30), (4, 40)], "key", "found")
    joined_df = skew.salted_lookup(skewed_df, lookup_df, "key")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_rows(joined_df) < 300


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *[
            (2000, 2001),
            (2001, 2002),
            (2002, 2000),
            (2001, 2000),
            (2000, 2000),
            (3000, 3000),
        ],
    ]
    labels = collect_sorted(connected_components(make_long_df(spark, edges, "a", "b")))

    component_sizes = Counter((node // 1000, component) for node, component in labels)
    assert [
        (group, label // 1000, size) for (group, label), size in component_sizes.items()
    ] == [
        (0, 0, 100),
        (1, 1, 200),
        (2, 2, 3),
    ]
