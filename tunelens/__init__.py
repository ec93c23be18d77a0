"""Mood-aware analytics for music listening events, on Apache Spark."""

__version__ = "0.1.0"
