"""Pre-import and post-import jobs for raw attendance and user uploads."""
