"""Structured Streaming jobs that keep order tables current as export lines arrive."""
