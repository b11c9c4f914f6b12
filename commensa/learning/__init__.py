"""Models that are trained on a cohort, saved, and applied to new data."""
