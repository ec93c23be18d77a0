SELECT listener, item AS track FROM player_polls
UNION ALL
SELECT listener, unnest(items).track FROM history_polls
