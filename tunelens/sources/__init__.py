"""Data sources and sinks: input tables, the play log, output tables and SQL."""
