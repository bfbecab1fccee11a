"""Structured Streaming jobs that process available data and resume from checkpoints."""
