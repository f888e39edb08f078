"""Statistical fits and trained models."""
