"""Structured Streaming jobs for the live feeds."""
