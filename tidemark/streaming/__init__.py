"""Structured Streaming jobs that keep the purchase tables current as files land."""
