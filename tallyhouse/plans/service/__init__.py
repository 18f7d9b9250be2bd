"""Validation of the dietician service's intake records and API calls captured from its tests."""
