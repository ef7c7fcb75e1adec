"""Structured Streaming jobs that update published tables as scores and edits arrive."""
