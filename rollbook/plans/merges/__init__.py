"""Validate merge requests and merge duplicate users, orgs, event types and workouts into their surviving records."""
