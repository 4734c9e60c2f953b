import dataclasses
import os
import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gradehouse import Warehouse, ingest, schemas
from gradehouse.sources import snapshots
from gradehouse.sources.scratch import scratch_folder
from gradehouse.sources.tables import read_table
from tests.builders import (
    GRADES,
    collect_sorted,
    table,
    write_tables,
)


def ids(snapshot, table_name):
    return [row_id for (row_id,) in collect_sorted(snapshot.read(table_name))]


def test_draft_is_not_visible_until_published(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    draft = store.draft()
    draft.write("a", spark.range(2))
    assert ids(store.current(), "a") == [0]

    draft.publish(batch=7)

    assert (ids(store.current(), "a"), ids(store.current(), "b")) == ([0, 1], [0])
    assert store.current().notes == {"batch": 7}
    assert ids(store.snapshot(1), "a") == [0]


def test_concurrent_publish_rejects_second_writer(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish(writer="first")
    with pytest.raises(snapshots.ConcurrentPublishError):
        second_draft.publish(writer="second")
    assert store.current().notes == {"writer": "first"}


def test_latest_version_increments_on_each_publish(store):
    for version in range(12):
        assert store.latest_version() == version
        store.draft().publish()


def test_append_preserves_earlier_snapshots(spark, store):
    for row_id in range(5):
        draft = store.draft()
        assert collect_sorted(draft.append("log", spark.range(row_id, row_id + 1))) == [
            (row_id,)
        ]
        draft.publish()
    assert ids(store.current(), "log") == [0, 1, 2, 3, 4]
    assert ids(store.snapshot(2), "log") == [0, 1]


def test_superseded_paths_are_safe_to_delete(spark, store, tmp_path):
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    store.publish({"a": spark.range(3)})
    superseded_names = [path.split("/")[1] for path in store.superseded()]
    assert len(superseded_names) == 2

    pruned_root = shutil.copytree(
        store.root, tmp_path / "thin", ignore=shutil.ignore_patterns(*superseded_names)
    )
    latest = snapshots.SnapshotStore(spark, str(pruned_root)).draft().publish()

    assert (latest.version, ids(latest, "a"), ids(latest, "b")) == (
        3,
        [0, 1, 2],
        [0, 1],
    )


def test_read_table_reads_from_snapshot_store(spark, store):
    ingest.reset_warehouse(store)
    assert read_table(spark, store.root, "dim_grade").count() == 7


def test_reset_recreates_tables_and_seeds_only_grade_scale(spark, awkward_dir, store):
    store.publish(
        {**Warehouse.read(spark, awkward_dir).tables(), "leftover": spark.range(1)}
    )
    store.draft().publish(finished_batches={"2025-Q1": 1})

    snapshot = ingest.reset_warehouse(
        store, [("P", Decimal(1), True), ("F", Decimal(0), False)]
    )

    assert {
        name: snapshot.read(name).schema for name in snapshot.tables
    } == schemas.WAREHOUSE_TABLES
    assert [snapshot.read(name).count() for name in schemas.WAREHOUSE_TABLES] == [
        0,
        0,
        0,
        2,
        0,
    ]
    assert collect_sorted(snapshot.read("dim_grade")) == [
        (1, "P", 1, True),
        (2, "F", 0, False),
    ]
    assert snapshot.notes == {}
    tables_on_disk = sorted(
        table_dir.name for table_dir in Path(store.root).glob("data/*/*")
    )
    assert tables_on_disk == sorted(schemas.WAREHOUSE_TABLES)
    [archive_dir] = Path(store.root).glob("_replaced/*")
    assert not Warehouse.read(spark, str(archive_dir)).dim_student.isEmpty()


def test_reset_rejects_directory_with_unmanaged_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"dim_grade": GRADES})
    with pytest.raises(ValueError, match="dim_grade.parquet"):
        ingest.reset_warehouse(snapshots.SnapshotStore(spark, data_dir))
    assert os.listdir(data_dir) == ["dim_grade.parquet"]


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
