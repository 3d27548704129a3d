"""Validate uploaded user files and upsert them into the users table by email."""
