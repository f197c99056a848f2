"""Structured Streaming jobs: the reservation feed into a keyed table, running per-day
counts, and product documents kept current as page fetches arrive."""
