"""Plays table compaction, which must preserve rows across interruptions and concurrent appends."""

from itertools import pairwise

import pytest

from tests.support import (
    as_dicts,
    assert_same_rows,
    at,
    make_df,
    make_play,
    read_stored_rows,
    values,
)
from tunelens.plans.upkeep.queries import compact_plays_table
from tunelens.schemas import TRACKS_SCHEMA
from tunelens.sources import compaction
from tunelens.sources.compaction import CompactableTable


@pytest.fixture
def table(spark, tmp_path):
    plays_table = CompactableTable(spark, str(tmp_path), TRACKS_SCHEMA)
    for batch_id in range(3):
        plays_table.append(
            make_df(spark, "tracks", [make_play(batch_id)]).coalesce(1), batch_id
        )
    return plays_table


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_compaction_limits_file_count_and_size_and_sorts_by_time(
    spark, request, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    tracks = read_stored_rows(data_dir, "tracks")
    monkeypatch.setattr(compaction, "USUAL_FILE_ROWS", len(tracks) // 3)
    monkeypatch.setattr(compaction, "MOST_FILE_ROWS", len(tracks) // 5)
    rows = as_dicts(compact_plays_table(spark, data_dir))
    times_by_file = {}
    for row in rows:
        times_by_file.setdefault(row.pop("file_no"), []).append(
            row["played_at"] or at(10**9)
        )
    assert_same_rows(rows, tracks)
    assert (
        sorted(times_by_file) == list(range(1, len(times_by_file) + 1))
        and len(times_by_file) <= 8
    )
    assert all(len(times) <= len(tracks) // 5 for times in times_by_file.values())
    assert all(
        max(times_by_file[a]) <= min(times_by_file[b])
        for a, b in pairwise(sorted(times_by_file))
    )


def test_compaction_removes_replaced_files_and_is_idempotent(spark, tmp_path, table):
    assert table.compact() == (3, 3, 1, 3)
    files = list(tmp_path.rglob("*.parquet"))
    table.append(make_df(spark, "tracks", [make_play(2)]), 2)
    assert table.compact() == (1, 3, 1, 3)
    assert list(tmp_path.rglob("*.parquet")) == files and len(files) == 1


def test_compaction_preserves_concurrently_appended_batch(spark, table, monkeypatch):
    original_commit = table.merged.commit

    def append_then_commit(*args):
        table.append(make_df(spark, "tracks", [make_play(3)]))
        original_commit(*args)

    monkeypatch.setattr(table.merged, "commit", append_then_commit)
    table.compact()
    assert values(table.read(), "id") == [0, 1, 2, 3]


@pytest.mark.parametrize("folders, step", [("merged", "commit"), ("batches", "retire")])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, table, folders, step
):
    def interrupt(*args):
        raise InterruptedError

    setattr(getattr(table, folders), step, interrupt)
    with pytest.raises(InterruptedError):
        table.compact()
    reopened_table = CompactableTable(spark, str(tmp_path), TRACKS_SCHEMA)
    assert values(reopened_table.read(), "id") == [0, 1, 2]
    reopened_table.compact()
    assert values(spark.read.parquet(str(tmp_path)), "id") == [0, 1, 2]
    assert len(list(tmp_path.glob("_retired-*"))) == 3
