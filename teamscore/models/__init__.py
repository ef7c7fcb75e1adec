"""Models that are trained on an archive and applied to it."""
