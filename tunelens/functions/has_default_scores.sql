coalesce(valence = 0.5 AND energy = 0.5 AND danceability = 0.5 AND tempo = 100, false)
