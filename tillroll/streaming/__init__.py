"""Structured Streaming jobs that update reports incrementally and resume from their checkpoints."""
