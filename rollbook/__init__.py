"""Spark jobs for bulk imports, duplicate merges and audits on a workout attendance database."""

__version__ = "0.1.0"
