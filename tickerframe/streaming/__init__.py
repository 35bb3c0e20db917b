"""Structured Streaming jobs that keep published tables current as downloads land."""
