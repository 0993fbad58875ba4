"""Structured Streaming versions of the builds and reports."""
