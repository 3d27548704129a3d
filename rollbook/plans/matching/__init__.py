"""Detect duplicates that have no merge request yet, and train matching models on existing requests."""
