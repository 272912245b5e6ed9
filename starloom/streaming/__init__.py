"""Structured Streaming loads: batch files conformed as they arrive."""
