"""Streaming jobs match batch results regardless of micro-batch boundaries, crashes and restarts."""

import logging
import os
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    as_dicts,
    assert_same_rows,
    at,
    expected_rows,
    make_df,
    make_history_poll,
    make_message,
    make_player_poll,
    make_raw_message,
    run_sql,
    read_stored_rows,
    make_track,
    values,
)
from tunelens.plans.polls.producer import read_published_plays
from tunelens.plans.scoring.answers import get_latest_scores
from tunelens.schemas import INPUT_SCHEMAS, PLAY_KEY, POLL_TABLES
from tunelens.sources.inputs import read_table, read_tables, stream_files
from tunelens.sources.log import FileLog
from tunelens.sql_specs import load_sql_spec
from tunelens.streaming import queries, reports, sessions
from tunelens.streaming.dashboard import LiveDashboard
from tunelens.streaming.dedup import UNIQUE_PLAY_SCHEMA, Deduplicator
from tunelens.streaming.producer import LiveProducer, TrackChangeJob
from tunelens.streaming.watchdog import PollerWatchdog


class FileStreamFeed:
    """A directory-backed streaming source that tests write input table rows to."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        table: str = "play_messages",
        name: str | None = None,
    ):
        self._spark = spark
        self._table = table
        self._folder = base_dir / (name or table)
        self._folder.mkdir()

    def land(self, rows):
        """Write the rows to a new Parquet file."""
        file_index = len(list(self._folder.iterdir()))
        path = self._folder / f"{file_index}.parquet"
        pq.write_table(
            make_arrow_table(self._table, rows),
            staging_path := path.with_name("_landing"),
        )
        # The file source orders files by modification time, so set distinct times to avoid ties.
        os.utime(staging_path, (file_index + 1, file_index + 1))
        staging_path.rename(path)

    def deliver(self, rows):
        """Write the rows and return a streaming DataFrame over the directory."""
        self.land(rows)
        return self.stream()

    def stream(self, files_per_batch=None):
        schema = INPUT_SCHEMAS[self._table]
        return stream_files(
            self._spark, str(self._folder), schema, "parquet", files_per_batch
        )

    def backlog(self, batches):
        """Write one file per batch and return a stream that reads one file per trigger."""
        for rows in batches:
            self.land(rows)
        return self.stream(files_per_batch=1)


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path)


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


def delete_last_commit(job_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    commit_dirs = list(Path(job_dir).glob("**/checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash_recovery(make_job, job_dir, feeds, batches):
    """Restart the job for each batch (rows per feed), forcing a replay of the second batch."""
    for batch_index, batch in enumerate(batches):
        make_job().catch_up(*(feed.deliver(rows) for feed, rows in zip(feeds, batch)))
        if batch_index == 1:
            delete_last_commit(job_dir)


def shuffled_batches(rows, count=3):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::count] for start in range(count)]


def in_row_order(rows, count=4):
    return [
        rows[n * len(rows) // count : (n + 1) * len(rows) // count]
        for n in range(count)
    ]


def time_ordered_batches(rows, column, count=3):
    return in_row_order(sorted(rows, key=lambda row: row[column]), count)


def by_partition(rows):
    return in_row_order(
        sorted(rows, key=lambda row: row.get("log_partition", row["listener"]))
    )


def alternately(rows):
    return [rows[::2], rows[1::2]]


@contextmanager
def running(job, *feeds):
    """Start the job and yield a function that writes rows to a feed and waits for processing."""
    (query,) = job.start(
        *(feed.stream() for feed in feeds), every=timedelta(seconds=0.1)
    )

    def send(rows, feed=feeds[0]):
        feed.land(rows)
        query.processAllAvailable()

    try:
        yield send
    finally:
        query.stop()


BACKLOGS = [
    (in_row_order, "sample_dir"),
    (by_partition, "rough_dir"),
    (alternately, "rough_dir"),
]


@pytest.mark.parametrize("cut, folder", BACKLOGS)
@pytest.mark.parametrize(
    "make_job, name",
    [
        (sessions.LiveSessionIds, "stream_session_ids"),
        (sessions.ClosedSessionEmitter, "stream_closed_sessions"),
    ],
)
def test_sessionizes_out_of_order_backlog(
    spark, request, log, home, make_job, name, cut, folder
):
    data_dir = request.getfixturevalue(folder)
    job = make_job(spark, home)
    job.catch_up(log.backlog(cut(read_stored_rows(data_dir, "play_messages"))))
    assert_same_rows(job.result(), expected_rows(name, data_dir))


@pytest.mark.parametrize("cut, folder", BACKLOGS)
def test_extracts_plays_from_out_of_order_backlog(
    spark, request, tmp_path, home, cut, folder
):
    data_dir = request.getfixturevalue(folder)
    output_log = FileLog(spark, str(tmp_path / "log"))
    initial_state, answers = read_tables(
        spark, data_dir, "poller_state", "mood_answers"
    )
    player, history = (
        FileStreamFeed(spark, tmp_path, name).backlog(
            cut(read_stored_rows(data_dir, name))
        )
        for name in POLL_TABLES
    )
    producer = LiveProducer(
        spark, f"{home}/producer", initial_state, get_latest_scores(answers), output_log
    )
    producer.catch_up(player, history)
    assert_same_rows(
        read_published_plays(output_log), expected_rows("ingest_polls", data_dir)
    )
    track_change_job = TrackChangeJob(spark, f"{home}/dropper", initial_state)
    track_change_job.catch_up(player)
    assert_same_rows(
        track_change_job.changes.read(), expected_rows("stream_drop_repeats", data_dir)
    )
    assert producer.held.read().isEmpty() and track_change_job.held.read().isEmpty()


def test_closed_sessions_in_log_order_recover_after_crash(spark, rough_dir, log, home):
    job_class = sessions.ClosedSessionEmitter
    batches = time_ordered_batches(
        read_stored_rows(rough_dir, "play_messages"), "appended_at", count=5
    )
    run_with_crash_recovery(lambda: job_class(spark, home), home, [log], zip(batches))
    finished_job = job_class(spark, home)
    assert_same_rows(
        finished_job.result(), expected_rows("stream_closed_sessions", rough_dir)
    )
    assert finished_job.open.read().count() < 30


def test_delayed_message_merges_sessions_and_late_message_is_quarantined(
    spark, log, home
):
    job = sessions.LiveSessionIds(spark, home)
    job.catch_up(log.deliver([make_message(1, 0), make_message(2, 3600)]))
    first_id, second_id = values(job.result(), "session_id")
    assert (first_id, second_id) == ("2026-04-08 00:00:00", "2026-04-08 01:00:00")
    job.catch_up(
        log.deliver(
            [make_message(3, 1800, delay=3600), make_message(4, -60, delay=5460)]
        )
    )
    assert values(job.result(), "session_id") == [None, first_id, first_id, first_id]
    assert values(job.renamed.read(), "session_id", "new_session_id") == [
        (second_id, first_id)
    ]
    assert values(job.late.read(), "message_id") == [4]


def test_late_plays_for_emitted_session_are_counted_but_not_emitted(spark, log, home):
    job = sessions.ClosedSessionEmitter(spark, home)
    job.catch_up(log.deliver([make_message(1, 0), make_raw_message(90_000, None)]))
    job.catch_up(
        log.deliver(
            [
                make_message(2, 1800),
                make_message(3, 3000),
                make_message(4, 0, listener=2),
            ]
        )
    )
    assert values(job.result(), "listener", "plays") == [(1, 1), (2, 1)]
    assert values(job.fragments.read(), "listener", "session_start", "plays") == [
        (1, at(1800), 2)
    ]


def test_lagging_partition_holds_back_watermark_until_idle(spark, log, home):
    job = sessions.ClosedSessionEmitter(spark, home)
    with running(job, log) as send:
        send(
            [make_message(1, 0), make_raw_message(90_000, None) | {"log_partition": 1}]
        )
        assert job.result().isEmpty()
        send([make_raw_message(90_001, None) | {"log_partition": 1}])
        assert values(job.result(), "plays") == [1]


def test_session_closes_on_log_append_time_despite_clock_skew(spark, log, home):
    job = sessions.ClosedSessionEmitter(spark, home)
    job.catch_up(
        log.deliver(
            [make_message(1, 0), make_message(2, 90_000, delay=-84_600, listener=2)]
        )
    )
    assert job.result().isEmpty()
    job.catch_up(log.deliver([make_raw_message(5401, None)]))
    assert values(job.result(), "listener", "session_end") == [(1, at(0))]


def test_session_table_merges_across_days_and_writes_only_changes(spark, log, home):
    job = sessions.LiveSessionTable(spark, home)
    day = 86_400
    messages = [make_message(n, n * 1800) for n in range(145)]
    gap_messages = [messages.pop(120), messages.pop(47)]
    job.catch_up(
        log.deliver(
            [*messages, make_message(200, 10 * day), make_message(201, 20 * day - 1)]
        )
    )
    job.catch_up(
        log.deliver(
            [*gap_messages, make_message(202, 20 * day), make_message(203, -9000 * day)]
        )
    )
    assert values(job.result(), "plays") == [1, 1, 2, 145]
    assert values(job.sessions.table.changes(1), "plays") == [1, 2, 145]


def row_counts_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    "make_job, most_rows",
    [
        (reports.LiveLatestPlays, 10),
        (reports.LiveMoodWindows, 10),
        (sessions.LiveSessionTable, 10),
        (sessions.LiveSessionIds, 20),
        # The panels account for about 100 rows and the mood curve for about 60.
        (LiveDashboard, 250),
    ],
)
def test_small_message_batch_does_not_rewrite_large_state(
    spark, log, home, make_job, most_rows
):
    messages = [
        make_message(n, 10 * n, listener=n, artist=f"a{n}") for n in range(5_000)
    ]
    make_job(spark, home).catch_up(log.deliver(messages))
    existing_files = row_counts_by_file(home)
    make_job(spark, home).catch_up(
        log.deliver([row | {"message_id": -1} for row in messages[:10]])
    )
    assert (
        sum(
            count
            for path, count in row_counts_by_file(home).items()
            if path not in existing_files
        )
        <= most_rows
    )


def test_small_poll_batch_does_not_rewrite_large_state(spark, tmp_path, home):
    job = TrackChangeJob(spark, home, make_df(spark, "poller_state", []))
    polls = FileStreamFeed(spark, tmp_path, "player_polls")
    job.catch_up(
        polls.deliver(
            [make_player_poll(0, make_track("a"), listener=n) for n in range(5_000)]
        )
    )
    existing_files = row_counts_by_file(home)
    job.catch_up(
        polls.deliver(
            [make_player_poll(30, make_track("b"), listener=n) for n in range(10)]
        )
    )
    assert (
        max(
            count
            for path, count in row_counts_by_file(home).items()
            if path not in existing_files
        )
        <= 10
    )


def test_live_dashboard_has_all_time_mood_curve_and_refresh_timestamp(spark, log, home):
    job = LiveDashboard(spark, home)
    started_at = datetime.now(UTC)
    job.catch_up(
        log.deliver([make_message(n, 900 * n, valence=n) for n in range(1_000)])
    )
    curve = values(job.dashboard.panel("mood_curve"), "position", "plays", "valence")
    assert curve == [(point + 1, 4, 4 * point + 1.5) for point in range(250)]
    (refreshed_at,) = values(job.dashboard.panel("refreshed"), "refreshed_at")
    assert started_at <= refreshed_at <= datetime.now(UTC)


def test_mood_windows_track_late_messages_separately(spark, log, home):
    job = reports.LiveMoodWindows(spark, home)
    job.catch_up(
        log.deliver(
            [
                make_message(1, delay=3600, valence=1),
                make_message(2, delay=3601, valence=0),
            ]
        )
    )
    assert (
        values(job.result(), "plays", "late_plays", "avg_valence") == [(1, 1, 1.0)] * 4
    )
    assert values(job.late.read(), "message_id") == [2]


def assert_totals(actual_df, data_dir):
    expected = run_sql(
        f"""SELECT count(*), count(DISTINCT artist), avg(valence) FILTER (isfinite(valence)),
            avg(energy) FILTER (isfinite(energy)) FROM ({load_sql_spec("decoded_messages")})""",
        data_dir,
    )
    message_count, artist_count, valence, energy = as_dicts(expected)[0].values()
    approx = pytest.approx
    assert actual_df.collect() == [
        (message_count, approx(artist_count, rel=0.03), approx(valence), approx(energy))
    ]


def test_live_totals(spark, rough_dir, sample_dir, log, home):
    batches = shuffled_batches(read_stored_rows(rough_dir, "play_messages"))
    run_with_crash_recovery(
        lambda: reports.LiveTotals(spark, home), home, [log], zip(batches)
    )
    assert_totals(reports.LiveTotals(spark, home).result(), rough_dir)
    assert_totals(queries.stream_overall_stats(spark, sample_dir), sample_dir)


def assert_plays_deduplicated(actual_df, data_dir):
    decoded = expected_rows("parse_play_messages", data_dir).select(
        UNIQUE_PLAY_SCHEMA.names
    )
    plays_by_id = {
        row["message_id"]: row for row in as_dicts(decoded) if row["played_at"]
    }
    play_keys = values(list(plays_by_id.values()), *PLAY_KEY)
    assert values(actual_df, *PLAY_KEY) == list(dict.fromkeys(play_keys))
    assert_same_rows(
        actual_df,
        [plays_by_id[message_id] for message_id in values(actual_df, "message_id")],
    )


def test_deduplicator_emits_each_play_once(spark, rough_dir, sample_dir, log, home):
    batches = shuffled_batches(read_stored_rows(rough_dir, "play_messages"))
    run_with_crash_recovery(
        lambda: Deduplicator(spark, home), home, [log], zip(batches)
    )
    assert_plays_deduplicated(Deduplicator(spark, home).result(), rough_dir)
    assert_plays_deduplicated(
        queries.stream_dedup_messages(spark, sample_dir), sample_dir
    )


def test_deduplicator_evicts_state_after_retention_period(spark, log, home):
    job = Deduplicator(spark, home, memory=timedelta(minutes=10))
    for rows in (
        [make_message(1)],
        [make_message(2, delay=300), make_message(3, 5000)],
        [make_message(4, delay=6000)],
    ):
        job.catch_up(log.deliver(rows))
    assert values(job.result(), "message_id") == [1, 3, 4]


def test_watchdog_reports_inactive_poller_once_after_timeout(spark, tmp_path, home):
    job = PollerWatchdog(spark, home)
    polls = FileStreamFeed(spark, tmp_path, "player_polls")
    job.catch_up(
        polls.deliver(
            [make_player_poll(0, None), make_player_poll(90, make_track("A"))]
        )
    )
    job.catch_up(polls.deliver([make_player_poll(239, None, listener=2)]))
    assert job.result().isEmpty()
    job.catch_up(polls.deliver([make_player_poll(241, None, listener=2)]))
    delete_last_commit(home)
    job.catch_up(polls.deliver([make_player_poll(270, None, listener=2)]))
    outages = values(
        job.result(), "listener", "running_since", "last_poll_at", "was_playing"
    )
    assert outages == [(1, at(0), at(90), True)]
    job.catch_up(polls.deliver([make_player_poll(120, None)]))
    assert values(job.overdue.read(), "poll_ts") == [at(120)]


def test_watchdog_detects_outages_in_out_of_order_backlog(
    spark, rough_dir, tmp_path, home
):
    job = PollerWatchdog(spark, home)
    polls = FileStreamFeed(spark, tmp_path, "player_polls")
    job.catch_up(
        polls.backlog(alternately(read_stored_rows(rough_dir, "player_polls")))
    )
    assert_same_rows(job.result(), expected_rows("stream_silent_pollers", rough_dir))


def test_live_producer_appends_to_existing_log_without_duplicates_after_crash(
    spark, tmp_path
):
    output_log = FileLog(spark, str(tmp_path / "log"))
    initial_state = make_df(spark, "poller_state", [])
    scores = make_df(spark, "song_features", [])
    for name in ("first", "second"):
        job_dir = tmp_path / name
        job_dir.mkdir()
        player, history = (
            FileStreamFeed(spark, job_dir, table) for table in POLL_TABLES
        )
        job = LiveProducer(spark, str(job_dir), initial_state, scores, output_log)
        job.catch_up(
            player.deliver([make_player_poll(0, make_track(name))]), history.stream()
        )
        delete_last_commit(job_dir)
        job.catch_up(player.stream(), history.stream())
    assert values(read_published_plays(output_log), "track_id") == ["first", "second"]


def test_live_producer_recovers_from_mid_backlog_and_mid_step_failures(
    spark, rough_dir, tmp_path, home
):
    output_log = FileLog(spark, str(tmp_path / "log"))
    initial_state = read_table(spark, rough_dir, "poller_state")
    scores = get_latest_scores(read_table(spark, rough_dir, "mood_answers"))
    streams = [
        FileStreamFeed(spark, tmp_path, table).backlog(
            shuffled_batches(read_stored_rows(rough_dir, table))
        )
        for table in POLL_TABLES
    ]
    first_job, second_job, third_job = (
        LiveProducer(spark, home, initial_state, scores, output_log) for _ in range(3)
    )

    def simulate_crash(*args):
        raise InterruptedError("stopped")

    original_append = first_job.inbox.append
    first_job.inbox.append = lambda rows, batch: (
        simulate_crash() if batch else original_append(rows, batch)
    )
    second_job.held.replace = simulate_crash
    for job in (first_job, second_job):
        with pytest.raises(Exception, match="stopped"):
            job.catch_up(*streams)
    third_job.catch_up(*streams)
    assert_same_rows(
        read_published_plays(output_log), expected_rows("ingest_polls", rough_dir)
    )


def test_track_changes_are_emitted_exactly_once_after_crash(
    spark, rough_dir, tmp_path, home
):
    job = TrackChangeJob(spark, home, read_table(spark, rough_dir, "poller_state"))
    batches = time_ordered_batches(
        read_stored_rows(rough_dir, "player_polls"), "poll_ts"
    )
    batches[2] += batches[0]
    run_with_crash_recovery(
        lambda: job,
        home,
        [FileStreamFeed(spark, tmp_path, "player_polls")],
        zip(batches),
    )
    assert_same_rows(
        job.changes.read(), expected_rows("stream_drop_repeats", rough_dir)
    )


def test_live_producer_waits_for_matching_snapshot_until_timeout(spark, tmp_path, home):
    output_log = FileLog(spark, str(tmp_path / "log"))
    job = LiveProducer(
        spark,
        home,
        make_df(spark, "poller_state", []),
        make_df(spark, "song_features", []),
        output_log,
    )
    player, history = (FileStreamFeed(spark, tmp_path, table) for table in POLL_TABLES)
    with running(job, player, history) as send:
        send([make_history_poll(30, (0, make_track("past")))], history)
        send([make_player_poll(30, make_track("now")), make_player_poll(90, None)])
        send(
            [
                make_player_poll(0, make_track("missed")),
                make_player_poll(30, make_track("now")),
            ]
        )
    assert values(read_published_plays(output_log), "track_id") == ["now"]
    assert values(job.ledger.overdue.read(), "track_id") == ["missed"]


@pytest.fixture
def many_files_dir(spark, rough_dir, tmp_path):
    """Return a data directory whose log has enough files for three micro-batches."""
    log = FileStreamFeed(spark, tmp_path, name="play_messages.parquet")
    num_files = 3 * queries.BATCH_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    for rows in shuffled_batches(
        read_stored_rows(rough_dir, "play_messages"), num_files
    ):
        log.land(rows)
    return str(tmp_path)


def test_job_rejects_existing_tables_without_checkpoint(spark, log, home):
    job = reports.LivePeakHours(spark, home)
    job.table.replace(job.result())
    with pytest.raises(FileExistsError, match="no checkpoint"):
        job.catch_up(log.deliver([make_message(1)]))


@pytest.mark.parametrize("job", [reports.LivePeakHours, reports.LiveTopArtists])
def test_job_preserves_spark_session_config(spark, log, home, job):
    original_conf = spark.conf.getAll
    job(spark, home).catch_up(log.stream())
    assert spark.conf.getAll == original_conf


def test_running_job_processes_new_messages_automatically(spark, log, home):
    job = reports.LiveMoodDistribution(spark, home)
    (query,) = job.start(log.stream(), every=timedelta(seconds=0.2))
    try:
        for number in (1, 2):
            log.deliver([make_message(number)])
            query.processAllAvailable()
            assert values(job.result(), "plays") == [number]
    finally:
        query.stop()
