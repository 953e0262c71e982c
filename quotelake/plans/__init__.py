"""Batch jobs: each reads its input, applies operators and publishes the result."""
