"""Sessionization of stored plays by artist and by listener."""
