"""Structured Streaming jobs: stream landing and scoring, and run pruning as logs arrive."""
