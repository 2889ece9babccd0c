"""Structured Streaming jobs that keep register tables up to date as files land."""
