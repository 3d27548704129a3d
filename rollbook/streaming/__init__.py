"""Structured Streaming jobs that apply uploads and requests to a store, including arbitrarily late data."""
