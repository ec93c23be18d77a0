"""Models trained on plays and scored songs, and evaluated on the most recent data."""
