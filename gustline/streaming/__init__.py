"""Streaming jobs that update tables incrementally. Rows are never dropped for arriving late."""
