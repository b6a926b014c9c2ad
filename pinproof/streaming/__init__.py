"""Structured Streaming jobs that process incoming downloads and field checks."""
