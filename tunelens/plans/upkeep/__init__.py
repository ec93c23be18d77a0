"""Table maintenance for stored plays: backfills, cleanup and read optimization."""
