"""Composed plans: the arrivals preset, analytics, the end-to-end load and named jobs."""
