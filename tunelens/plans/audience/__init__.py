"""Audience analytics over time: retention, discovery and mood trends."""
