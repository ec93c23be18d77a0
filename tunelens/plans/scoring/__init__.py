"""Mood scoring: calling a model, parsing its responses and maintaining the song feature table."""
