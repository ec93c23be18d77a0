"""Discovery reports that find related tracks, artists, songs and listeners."""
