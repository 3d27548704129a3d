"""Data-quality checks, estimates and minor repairs for the stored tables."""
