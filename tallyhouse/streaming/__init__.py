"""Structured Streaming jobs that keep warehouse tables up to date.

No job uses a watermark, so late data is never dropped. Unbounded state is kept in warehouse tables
rather than in the state store, and is committed with each micro-batch.
"""
