"""Models that are trained on ratings, persisted, and reloaded for scoring."""
