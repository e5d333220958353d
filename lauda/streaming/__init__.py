"""Streaming jobs that incrementally update tables as pages arrive."""
