"""Structured Streaming jobs that keep trip tables up to date as data arrives."""
