"""Reports on the stored plays: the seven panels, per-listener views, trends and sketches."""
