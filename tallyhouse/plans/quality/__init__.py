"""Read-only data quality checks that report constraint violations in exported tables."""
