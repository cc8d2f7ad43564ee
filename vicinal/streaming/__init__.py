"""Structured Streaming jobs whose results persist across restarts."""
