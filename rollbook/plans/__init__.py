"""Batch jobs and reports, with one package per database domain."""
