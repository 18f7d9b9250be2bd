"""Jobs that modify stored tables. Each commits atomically and is safe to rerun."""
