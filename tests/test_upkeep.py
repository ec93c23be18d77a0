"""Table maintenance jobs are idempotent and leave unrelated rows unchanged."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    as_dicts,
    assert_same_rows,
    expected_rows,
    make_df,
    make_play,
    values,
)
from tunelens.plans.upkeep import cleaning, spellings
from tunelens.plans.upkeep.archive import DayArchive
from tunelens.plans.upkeep.catch_up import TracksTable
from tunelens.plans.upkeep.repair import RepairableTracks
from tunelens.plans.upkeep.rollup import DailyRollup, backfill_rollup
from tunelens.schemas import PLAY_MESSAGES_SCHEMA, TRACKS_SCHEMA
from tunelens.sources.inputs import read_table, read_tables
from tunelens.sources.tables import SnapshotTable

DAY = 86_400


def test_merge_assigns_new_ids_and_is_idempotent(spark, rough_dir, tmp_path):
    tracks, messages = read_tables(spark, rough_dir, "tracks", "play_messages")
    table = TracksTable(spark, str(tmp_path / "tracks"))
    undated_table = SnapshotTable(
        spark, str(tmp_path / "undated"), PLAY_MESSAGES_SCHEMA
    )
    table.load(tracks)
    table.merge(messages, undated_table)
    first_result = as_dicts(table.read())
    table.merge(messages, undated_table)

    assert_same_rows(table.read(), first_result)
    assert len(set(values(first_result, "id"))) == len(first_result) > tracks.count()
    decoded = as_dicts(expected_rows("parse_play_messages", rough_dir))
    undated_rows = [row for row in decoded if row["played_at"] is None]
    assert values(undated_table.read(), "message_id") == values(
        undated_rows, "message_id"
    )


def test_cleaning_is_idempotent(spark, rough_dir):
    tracks = read_table(spark, rough_dir, "tracks")
    deduplicated_df = cleaning.deduplicate_plays(tracks)
    assert sum(values(deduplicated_df, "copies")) == tracks.count()
    assert_same_rows(
        cleaning.deduplicate_plays(deduplicated_df),
        deduplicated_df.withColumn("copies", F.lit(1)),
    )
    no_repeats_df = cleaning.remove_consecutive_repeats(tracks)
    assert_same_rows(cleaning.remove_consecutive_repeats(no_repeats_df), no_repeats_df)


def test_repair_preserves_other_rows_and_is_idempotent(spark, rough_dir, tmp_path):
    tracks, features = read_tables(spark, rough_dir, "tracks", "song_features")
    table = RepairableTracks(spark, str(tmp_path))
    table.load(tracks)
    table.repair(features)
    result_df = table.read()
    unchanged_df = tracks.join(result_df.filter("repaired"), "id", "left_anti")
    assert values(result_df, "id") == values(tracks, "id")
    assert_same_rows(
        result_df.filter("NOT repaired").select(TRACKS_SCHEMA.names), unchanged_df
    )
    table.repair(features)
    assert_same_rows(table.read(), result_df.withColumn("repaired", F.lit(False)))


def test_archive_preserves_all_rows(spark, rough_dir, tmp_path):
    tracks = read_table(spark, rough_dir, "tracks")
    archive = DayArchive(spark, str(tmp_path))
    archive.write(tracks)
    assert_same_rows(archive.read().drop("play_date"), tracks)


def test_archive_overwrites_and_reads_individual_date_partitions(spark, tmp_path):
    archive = DayArchive(spark, str(tmp_path))
    archive.write(
        make_df(
            spark,
            "tracks",
            [
                make_play(1, DAY - 1),
                make_play(2, DAY),
                make_play(3, 2 * DAY),
                make_play(4, None),
            ],
        )
    )
    archive.write(make_df(spark, "tracks", [make_play(5, DAY + 1)]))
    assert values(archive.read(), "id") == [1, 3, 4, 5]
    assert values(archive.read(date(2026, 4, 9), date(2026, 4, 9)), "id") == [5]
    assert values(archive.read(first=date(2026, 4, 9)), "id") == [3, 5]
    (input_file,) = archive.read(last=date(2026, 4, 8)).inputFiles()
    assert "/play_date=2026-04-08/" in input_file


def test_rollup_increment_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    rollup = DailyRollup(spark, str(tmp_path))
    rollup.add(
        make_df(spark, "tracks", [make_play(1, 0), make_play(2, DAY)]), increment=0
    )
    for _ in range(2):
        rollup.add(
            make_df(spark, "tracks", [make_play(3, 5, valence=1.0)]), increment=1
        )
    expected = [(date(2026, 4, 8), 2, 0.875), (date(2026, 4, 9), 1, 0.75)]
    assert values(rollup.read(), "day", "plays", "avg_valence") == expected
    assert rollup.table.partition_versions() == {"2026-04-08": 1, "2026-04-09": 0}


def test_rollup_backfill_is_idempotent(spark, rough_dir, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path))
    for _ in range(2):
        backfill_rollup(
            rollup, *read_tables(spark, rough_dir, "tracks", "play_messages")
        )
    assert_same_rows(rollup.read(), expected_rows("update_daily_rollup", rough_dir))


def test_artist_matching_normalizes_case_unicode_and_whitespace_but_keeps_accents(
    spark,
):
    names = ["Zo\u00eb", "Zo\u00eb", "Zoe\u0308", "ZO\u00cb", "Zo\u00eb\t", "Zoe", None]
    tracks = make_df(
        spark, "tracks", [make_play(n, artist=name) for n, name in enumerate(names)]
    )
    variants = spellings.find_artist_variants(tracks)
    assert values(variants, "artist") == sorted(names[2:5])
    assert set(values(variants, "usual_artist", "usual_plays")) == {(names[0], 2)}
