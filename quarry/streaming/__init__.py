"""Structured Streaming jobs: running counts kept in checkpointed state."""
