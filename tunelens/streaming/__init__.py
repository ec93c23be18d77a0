"""Structured Streaming jobs: the live producer, the consumers and the live reports."""
