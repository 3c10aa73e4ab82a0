"""Structured Streaming jobs: incremental model fits and incremental token tables."""
