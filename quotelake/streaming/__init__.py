"""Structured Streaming jobs that keep store tables current as files land."""
