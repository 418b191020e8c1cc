"""Structured Streaming ingests and live counts over a message log."""
