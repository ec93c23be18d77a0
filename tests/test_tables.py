"""Tests for output tables under retried and failed writes, and for the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, values
from tunelens.schemas import LONG, TEXT, build_schema
from tunelens.session import make_workspace_path, get_shared_dir
from tunelens.sources.keyed_table import KeyedTable
from tunelens.sources.tables import (
    RETAINED_VERSIONS,
    AppendTable,
    PartitionedTable,
    SnapshotTable,
)

SCHEMA = build_schema(key=LONG, text=TEXT)


@pytest.fixture
def rows(spark):
    return lambda text_by_key: make_df(
        spark, SCHEMA, ({"key": k, "text": v} for k, v in text_by_key.items())
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    table.append(rows({1: "a"}), 0)
    table.append(rows({1: "again"}), 0)
    with pytest.raises(Exception, match="broken"):
        table.append(
            rows({2: "broken"}).withColumn("text", F.raise_error(F.col("text"))), 1
        )
    table.append(rows({2: "b"}), 1)
    assert values(table.read(), "text") == ["a", "b"]
    parquet_df = spark.read.parquet(str(tmp_path / "table"))
    assert values(parquet_df, "batch", "text") == [(0, "a"), (1, "b")]


def test_snapshot_table_reads_state_before_given_version(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows({1: "a", None: "b"}), 2)
    table.upsert(rows({None: "c", 3: "d"}), ["key"], 5)
    table.replace(rows({1: "outdated"}), 4)
    assert table.read(before=2).isEmpty()
    assert values(table.read(before=5), "text") == ["a", "b"]
    assert values(table.read(), "text") == ["a", "c", "d"]


def test_prunes_only_versions_written_by_current_run(spark, tmp_path, rows):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        rows({0: "from an earlier run"})
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for key in range(RETAINED_VERSIONS + 2):
        table.replace(rows({key: "new"}))
    assert table.versions.numbers() == [0, *range(3, RETAINED_VERSIONS + 3)]


def test_partitioned_table_rewrites_only_changed_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, F.col("key") % 3)
    table.upsert(rows({0: "kept", 1: "emptied", 2: "old", 5: "beside"}), ["key"])
    table.replace(rows({}), ["1"])
    for _ in range(RETAINED_VERSIONS + 1):
        table.upsert(rows({2: "new"}), ["key"])
    assert values(table.read(), "text") == ["beside", "kept", "new"]
    assert table.partition_versions() == {"0": 0, "2": RETAINED_VERSIONS + 2}
    assert 2 not in table.versions.numbers()


def test_keyed_table_matches_dict_semantics_with_bounded_versions(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], changes_per_full_copy=2)
    expected_states = [{}]
    for version in range(10):
        changes = {
            version % 3: f"v{version}",
            version % 4 + 3: None if version % 3 else "back",
        }
        table.upsert(rows(changes), version, deleted=F.isnull("text"))
        table.upsert(rows({0: "repeated"}), version)
        expected_states.append(
            {key: text for key, text in (expected_states[-1] | changes).items() if text}
        )
        assert dict(values(table.read(), "key", "text")) == expected_states[-1]
    assert dict(values(table.read(before=9), "key", "text")) == expected_states[-2]
    assert len(table.versions.numbers()) == RETAINED_VERSIONS


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert make_workspace_path(spark, "job").startswith(checkpoint_dir)
    assert make_workspace_path(spark, "job") != make_workspace_path(spark, "job")


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
