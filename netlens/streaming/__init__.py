"""Structured Streaming jobs that keep the hourly marts current."""
