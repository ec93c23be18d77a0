SELECT row_number() OVER (ORDER BY played_at DESC NULLS FIRST, id DESC)::INT AS position, id,
    strftime(${local_play_time}, '%d %b %H:%M IST') AS time_ist, track_name AS track, artist, album,
    ${mood_label} AS mood_label,
    printf('%.2f', valence)::DOUBLE AS valence, printf('%.2f', energy)::DOUBLE AS energy, source
FROM tracks
QUALIFY position <= 20
