WITH plays AS (
    SELECT listener, ${entry_time} AS played_at, entry.track.id AS track_id,
        count(DISTINCT poll_ts) AS snapshots, min(poll_ts) AS first_seen_at
    FROM (SELECT listener, poll_ts, unnest(items) AS entry FROM history_polls)
    GROUP BY ALL
)
SELECT *, EXISTS (
        SELECT 1 FROM player_polls AS poll
        WHERE poll.listener = plays.listener AND poll.is_playing AND poll.item.id = plays.track_id
            AND abs(epoch_us(poll.poll_ts) - epoch_us(plays.played_at)) <= 600000000
    ) AS seen_live
FROM plays
WHERE played_at IS NOT NULL AND track_id IS NOT NULL
