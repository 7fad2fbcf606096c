"""Structured Streaming jobs for files and records that keep arriving."""
