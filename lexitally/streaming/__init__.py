"""Structured Streaming jobs that incrementally update stored results and recover from restarts."""
