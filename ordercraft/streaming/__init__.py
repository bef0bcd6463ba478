"""Structured Streaming jobs that keep report tables current as rows arrive."""
