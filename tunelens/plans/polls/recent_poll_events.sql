SELECT * FROM (${newest_history_entries}) WHERE minutes_ago <= 10
